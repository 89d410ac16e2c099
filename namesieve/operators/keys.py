"""Verdicts by record key. One key, such as a placeholder, may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import string_array_literal
from namesieve.operators.joins import Lookup
from namesieve.settings import REASONS


def key_verdicts(screened: DataFrame, order: str = "line_id") -> DataFrame:
    """Per non-empty ``record_key``: ``n_lines``, ``n_flagged``, ``flag`` and first ``reason``."""
    # The reason travels as a number, which keeps the aggregate hash-based rather than sorted.
    first = f"min_by(array_position({string_array_literal(REASONS)}, reason), {order}) FILTER (WHERE flag = 1)"
    return (
        screened.where("record_key != ''")
        .groupBy("record_key")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("flag").alias("n_flagged"),
            F.max("flag").alias("flag"),
            F.expr(
                f"get({string_array_literal(REASONS)}, CAST({first} AS int) - 1) AS reason"
            ),
        )
    )


def mark_suppressed(frame: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add ``suppressed``: whether some verdict flags the row's non-empty ``record_key``."""
    flagged = (
        verdicts.where("flag = 1 AND record_key != ''").select("record_key").distinct()
    )
    marked = Lookup(flagged, ["record_key"]).attach(frame, ["record_key"], "_flagged")
    return marked.selectExpr(
        "* EXCEPT (_flagged)", "_flagged IS NOT NULL AS suppressed"
    )


def verdict_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The keys whose greatest ``flag`` differs between two runs: both flags, and the ``effect``."""
    flags = old.selectExpr("record_key", "flag AS old_flag").unionByName(
        new.selectExpr("record_key", "flag AS new_flag"), allowMissingColumns=True
    )
    effect = """CASE WHEN old_flag IS NULL THEN 'new_key'
                     WHEN new_flag IS NULL THEN 'gone_key'
                     WHEN new_flag = 1 THEN 'flagged'
                     ELSE 'cleared' END"""
    return (
        flags.where("record_key != ''")
        .groupBy("record_key")
        .agg(F.max("old_flag").alias("old_flag"), F.max("new_flag").alias("new_flag"))
        .where("NOT old_flag <=> new_flag")
        .selectExpr("*", f"{effect} AS effect")
    )
