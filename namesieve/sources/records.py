"""Parse delimited records with positional fields."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from namesieve.functions.constants import identifier, quote
from namesieve.functions.regexes import escape_string
from namesieve.sources.text import read_lines


@dataclass(frozen=True)
class RecordLayout:
    """Zero-based positions of the record key and the fields to screen.

    The format has no header or quoting. ``n_fields`` and ``key_pattern`` are for validation only.
    """

    separator: str = ","
    key: int = 0
    names: Mapping[str, int] = field(
        default_factory=lambda: {"first_name": 5, "last_name": 7}
    )
    n_fields: int = 81
    key_pattern: str = "[0-9]{10}"

    def split(self, line_expr: str) -> str:
        """Return a SQL expression that splits a line into fields, keeping trailing empty ones."""
        return f"split({line_expr}, {quote(escape_string(self.separator))}, -1)"


STANDARD_LAYOUT = RecordLayout()


def parse_records(
    lines_df: DataFrame, layout: RecordLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Parse ``line``, adding ``n_fields``, ``record_key`` and the layout's name columns.

    Fields remain strings, preserving leading zeros. Missing fields and fields equal to ``0``
    (the format's null sentinel) become empty strings.
    """
    separator = quote(layout.separator)
    positions = {"record_key": layout.key, **layout.names}
    prefix_expr = f"substring_index(line, {separator}, {max(positions.values()) + 1})"
    separator_bytes = f"octet_length(line) - octet_length(replace(line, {separator}))"
    return lines_df.selectExpr(
        "*", f"{layout.split(prefix_expr)} AS _fields"
    ).selectExpr(
        "* EXCEPT (_fields)",
        f"CAST(({separator_bytes}) DIV octet_length({separator}) + 1 AS int) AS n_fields",
        *(
            f"coalesce(nullif(get(_fields, {position}), '0'), '') AS {identifier(name)}"
            for name, position in positions.items()
        ),
    )


def read_records(
    spark: SparkSession, path: str, layout: RecordLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Read files from a path or glob into one parsed row per line, including blank lines."""
    return parse_records(read_lines(spark, path), layout).drop("line")
