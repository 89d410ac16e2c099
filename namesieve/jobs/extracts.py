"""Jobs that partition or rewrite records: validation, redaction and suppression of flagged keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from namesieve.operators.extracts import line_statuses, redact_lines, validate_lines
from namesieve.operators.keys import mark_suppressed
from namesieve.operators.screen import Screen
from namesieve.sources.folders import create_writer
from namesieve.sources.records import STANDARD_LAYOUT, RecordLayout
from namesieve.sources.text import write_lines, write_partitioned_lines


def validate_extract(
    lines: DataFrame, output: str, layout: RecordLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Validate lines against the layout and write them unchanged, in a single pass.

    Creates ``output/lines`` with the partitions ``disposition=accepted/status=ok`` and
    ``disposition=quarantine/status=FAULT``, omitting empty ones. Returns the lines with their
    status; they are parsed again only if the returned DataFrame is evaluated.
    """
    validated = validate_lines(lines, layout)
    labeled = validated.selectExpr(
        "*", "if(status = 'ok', 'accepted', 'quarantine') AS disposition"
    )
    statuses = list(line_statuses(layout))
    write_partitioned_lines(
        labeled, "line", f"{output}/lines", ["disposition", "status"], statuses
    )
    return validated


def redact_extract(
    lines: DataFrame,
    screen: Screen,
    output: str,
    layout: RecordLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Redact flagged names and overwrite ``output/redacted`` in a single pass.

    Returns the redacted lines. They are not cached, so evaluating them screens the input again.
    """
    redacted = redact_lines(lines, screen, layout)
    write_lines(redacted, "line", f"{output}/redacted", replace=True)
    return redacted


def suppress_flagged_keys(
    feed: DataFrame, verdicts: DataFrame, output: str
) -> DataFrame:
    """Partition the feed in a single pass by whether each row's key is flagged in ``verdicts``.

    Creates ``output/entries`` with the partitions ``disposition=kept`` and
    ``disposition=held_back``. Returns the rows that were not suppressed.
    """
    entries_path = f"{output}/entries"
    labeled = mark_suppressed(feed, verdicts).selectExpr(
        "* EXCEPT (suppressed)", "if(suppressed, 'held_back', 'kept') AS disposition"
    )
    create_writer(labeled).partitionBy("disposition").parquet(entries_path)
    stored = feed.sparkSession.read.schema(labeled.schema).parquet(entries_path)
    return stored.where("disposition = 'kept'").drop("disposition")
