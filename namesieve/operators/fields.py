"""Build and summarize long-format tables, which have one row per text column value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import identifier, quote
from namesieve.functions.text import normalize_case, strip_separators, tokenize
from namesieve.settings import NAME_COLUMNS


def field_values(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``field_pos``, ``field_name`` and ``norm``, dropping null and empty values."""
    field_structs = ", ".join(
        f"({position}, {quote(column)}, {normalize_case(identifier(column))})"
        for position, column in enumerate(columns)
    )
    unpivot_expr = f"inline(array({field_structs})) AS (field_pos, field_name, norm)"
    return df.selectExpr(*map(identifier, keep), unpivot_expr).where("norm != ''")


def with_normalized_forms(values: DataFrame) -> DataFrame:
    """Add the other forms of ``norm`` detectors use: ``squeezed`` (no separators) and ``tokens``."""
    return values.selectExpr(
        "*", f"{strip_separators('norm')} AS squeezed", f"{tokenize('norm')} AS tokens"
    )


def norm_counts(values: DataFrame) -> DataFrame:
    """Return each distinct ``norm`` with its row count as ``n_names``."""
    return values.groupBy("norm").agg(F.count("*").alias("n_names"))


def distinct_tokens(values: DataFrame, min_length: int) -> DataFrame:
    """Tokenize ``norm`` and return each distinct ``token`` of at least ``min_length`` characters."""
    tokens = values.selectExpr(f"explode({tokenize('norm')}) AS token")
    return tokens.where(f"length(token) >= {min_length}").distinct()
