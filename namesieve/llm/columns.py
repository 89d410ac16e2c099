"""Column helpers for input DataFrames with arbitrary column names and schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import identifier


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or spaces."""
    return F.col(identifier(name))


def text_or_empty(name: str) -> Column:
    """Return a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name)), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def unpack(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields as top-level columns."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: named(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def nulls_last(key: Column, *extra_cols: Column) -> Column:
    """Build a struct that sorts by ``key`` with nulls last, so ``min`` prefers non-null keys."""
    return F.struct(key.isNull().alias("missing"), key.alias("key"), *extra_cols)
