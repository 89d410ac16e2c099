"""Parse and audit the tagged lines of a previous run, identified by ``file_name`` and ``line_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import quote
from namesieve.functions.lines import DETAIL_TAG, MESSAGE_TEXT, VERDICT_TAG
from namesieve.operators.ordered import with_next_value
from namesieve.settings import PATTERN, REASONS
from namesieve.sources.tagged import parse_tagged, select_verdict_rows

_DETAIL_PATTERN = (
    rf"(?s)\A{DETAIL_TAG},(.*?){MESSAGE_TEXT}\( ({'|'.join(REASONS)}) \):?(.*),1\z"
)
_FLAGGED_VERDICT_PATTERN = rf"\A{VERDICT_TAG},[^,]*,1\z"


def parse_valid_verdicts(lines: DataFrame) -> DataFrame:
    """Parse ``record_key`` and an integer ``flag`` from the verdict lines whose code is 0 or 1."""
    verdicts = select_verdict_rows(parse_tagged(lines)).where("flag IN ('0', '1')")
    return verdicts.selectExpr("record_key", "if(flag = '1', 1, 0) AS flag")


def audit_line_counts(lines: DataFrame) -> DataFrame:
    """Count each file's lines by type. A file is ``balanced`` if detail and flag counts match."""
    is_detail = f"tag = '{DETAIL_TAG}'"
    is_verdict = f"tag = '{VERDICT_TAG}'"
    is_well_formed = f"n_fields = 3 AND (code = '1' OR {is_verdict} AND code = '0')"
    conditions = {
        "n_lines": "true",
        "n_details": is_detail,
        "n_verdicts": is_verdict,
        "n_other": f"NOT ({is_detail} OR {is_verdict})",
        "n_flagged": f"{is_verdict} AND code = '1'",
        "n_misshapen": f"({is_detail} OR {is_verdict}) AND NOT ({is_well_formed})",
    }
    return (
        parse_tagged(lines)
        .groupBy("file_name")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .selectExpr("*", "n_details = n_flagged AS balanced")
    )


def parse_details_with_keys(lines: DataFrame) -> DataFrame:
    """Parse each detail line's ``norm``, ``reason`` and ``pattern`` (null if malformed) and add its key.

    Detail lines don't contain a ``record_key``, so it is taken from the next line in the file if
    that line is a flagged verdict.
    """
    key_expr = f"if(regexp_like(line, {quote(_FLAGGED_VERDICT_PATTERN)}), split_part(line, ',', 2), NULL)"
    projected = lines.selectExpr(
        "file_name",
        "line_id",
        f"if(startswith(line, '{DETAIL_TAG},'), line, NULL) AS detail",
        f"{key_expr} AS flagged_key",
    )
    with_next = with_next_value(
        projected, "file_name", ["line_id"], "flagged_key", "detail IS NOT NULL"
    )
    norm, reason, pattern = (
        f"regexp_extract(sound, {quote(_DETAIL_PATTERN)}, {n})" for n in (1, 2, 3)
    )
    return with_next.selectExpr(
        "*", f"regexp_substr(detail, {quote(_DETAIL_PATTERN)}) AS sound"
    ).selectExpr(
        "line_id",
        "next AS record_key",
        f"{norm} AS norm",
        f"{reason} AS reason",
        f"if({reason} = '{PATTERN}', {pattern}, NULL) AS pattern",
    )
