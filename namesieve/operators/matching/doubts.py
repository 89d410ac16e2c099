"""Warnings, logged before screening, for terms with invalid or slow patterns."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from itertools import batched, groupby
from operator import itemgetter

from namesieve.operators.matching.engines import PYTHON

log = logging.getLogger(__name__)

# The kind of warning for a compiled rule, or null if there is none.
WARNING_KIND_EXPR = (
    f"CASE WHEN NOT valid THEN 'invalid' WHEN engine = '{PYTHON}' THEN 'slow' END"
)

_WARNINGS = {
    "invalid": "Terms with an invalid pattern, which will match nothing: %s",
    "slow": "Terms whose pattern runs in Python, and needs its regex package on the executors: %s",
}
_TERMS_PER_LINE = 50


def log_rule_warnings(rule_warnings: Iterable[tuple[str, str]]) -> None:
    """Log every term in batches, without truncation. Expects sorted (warning kind, term) pairs."""
    for kind, pairs in groupby(rule_warnings, itemgetter(0)):
        for batch in batched(pairs, _TERMS_PER_LINE):
            log.warning(_WARNINGS[kind], [term for _, term in batch])
