"""SQL expressions that format screened records as output lines for the file jobs."""

from __future__ import annotations

from namesieve.settings import ONLY_SYMBOLS, PATTERN

DETAIL_TAG = "detail"
VERDICT_TAG = "output"
# Separates the name from the reason in a detail message.
MESSAGE_TEXT = " contains profanity "

# The part of the message that precedes the matched pattern.
MESSAGE_PREFIX = f"""concat(norm, '{MESSAGE_TEXT}( ', reason, ' )', CASE reason
    WHEN '{ONLY_SYMBOLS}' THEN concat(': ', norm) WHEN '{PATTERN}' THEN ':' ELSE '' END)"""

# ``detail,MESSAGE,1`` for a flagged record, otherwise null.
DETAIL_LINE = f"concat('{DETAIL_TAG},', {MESSAGE_PREFIX}, coalesce(pattern, ''), ',1')"

# ``KEY,FLAG``.
VERDICT_LINE = "concat(coalesce(record_key, ''), ',', flag)"

# A record's lines in a tagged dataset: the detail line, if any, followed by ``output,KEY,FLAG``.
TAGGED_LINES = (
    f"array_compact(array({DETAIL_LINE}, concat('{VERDICT_TAG},', {VERDICT_LINE})))"
)
