"""Load user-defined obfuscation alphabets from tables. Values are lowercased but not trimmed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.text import normalize_case

# Predicates for the valid rows of each table, applied after lowercasing.
IS_LEET_GLYPH = "length(letter) = 1 AND glyph != ''"
IS_LOOKALIKE = "length(glyph) = 1 AND plain IS NOT NULL"


def leet_alphabet_from(df: DataFrame) -> dict[str, list[str]]:
    """Map each single-character ``letter`` to its distinct non-empty ``glyph`` values."""
    valid_df = lowercase_columns(df, "letter", "glyph").where(IS_LEET_GLYPH)
    return dict(
        valid_df.groupBy("letter").agg(F.sort_array(F.collect_set("glyph"))).collect()
    )


def lookalikes_from(df: DataFrame) -> dict[str, str]:
    """Map each single-character ``glyph`` to its ``plain`` replacement, which may be empty.

    For duplicate glyphs, use the non-null replacement with the highest ``char_id``.
    """
    valid_df = lowercase_columns(df, "glyph", "plain").where(IS_LOOKALIKE)
    return dict(valid_df.groupBy("glyph").agg(F.max_by("plain", "char_id")).collect())


def lowercase_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Lowercase ``columns`` using the same case normalization as for names."""
    return df.withColumns(
        {column: F.expr(normalize_case(column)) for column in columns}
    )
