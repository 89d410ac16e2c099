"""Tagged datasets: files that mix verdicts and details, with the record type in the first field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.functions.lines import DETAIL_TAG, TAGGED_LINES, VERDICT_TAG
from namesieve.sources.text import read_lines, write_lines

TAGGED_COLUMNS = ("tag", "payload", "code")


def parse_tagged(lines_df: DataFrame) -> DataFrame:
    """Parse each line's first three fields into ``tag``, ``payload`` and ``code``; add ``n_fields``.

    Missing fields become empty strings and extras are dropped, so a comma truncates a message.
    """
    return lines_df.selectExpr("*", "split(line, ',', -1) AS _fields").selectExpr(
        "* EXCEPT (_fields)",
        *(
            f"coalesce(get(_fields, {i}), '') AS {name}"
            for i, name in enumerate(TAGGED_COLUMNS)
        ),
        "size(_fields) AS n_fields",
    )


def read_tagged(spark: SparkSession, path: str) -> DataFrame:
    """Read tagged files from a path or glob into ``tag``, ``payload`` and ``code`` columns."""
    return parse_tagged(read_lines(spark, path)).select(*TAGGED_COLUMNS)


def write_tagged(screened_df: DataFrame, path: str, replace: bool = False) -> None:
    """Write records screened ``with_pattern`` as gzip text, each detail before its verdict."""
    write_lines(screened_df, f"explode({TAGGED_LINES})", path, replace=replace)


def select_detail_rows(df: DataFrame) -> DataFrame:
    """Return the detail rows, which explain each match."""
    return df.where(f"tag = '{DETAIL_TAG}'")


def select_verdict_rows(df: DataFrame) -> DataFrame:
    """Return the verdict rows as ``record_key`` and an unvalidated string ``flag``."""
    return df.where(f"tag = '{VERDICT_TAG}'").selectExpr(
        "payload record_key", "code AS flag"
    )
