"""Read and write plain or gzip text, one row per line, without quoting, escaping or trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from namesieve.functions.constants import quote
from namesieve.operators.lexicon import split_terms
from namesieve.sources.folders import create_writer

_BOM = "\ufeff"
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files from a path or glob into a ``line`` column.

    LF is the only line separator, so a stray CR in a name doesn't split its record. A single U+FEFF
    at the start of a file is treated as a byte order mark (BOM) and stripped.
    """
    try:
        return spark.read.text(path, lineSep="\n").selectExpr("value AS line")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no such file or folder: {path}") from error
        raise


def write_lines(
    df: DataFrame,
    line_expr: str,
    path: str,
    compression: str = "gzip",
    replace: bool = False,
) -> None:
    """Evaluate the SQL expression ``line_expr`` for each row and write one text file per task."""
    writer = create_writer(as_file_lines(df, line_expr), replace).option(
        "maxRecordsPerFile", 0
    )
    writer.text(path, compression=compression)


def write_partitioned_lines(
    df: DataFrame,
    line_expr: str,
    path: str,
    columns: Sequence[str],
    partition_values: Sequence[str],
) -> None:
    """Write gzip text to a new directory in one pass, partitioned by ``columns``.

    Line order is preserved. ``partition_values`` lists the values of the last partition column,
    which must functionally determine the others.
    """
    # Each monotonically_increasing_id() call only counts rows that reach its CASE branch, so each
    # partition value gets its own row index.
    branches = " ".join(
        f"WHEN {quote(value)} THEN {_ROW_INDEX_IN_PARTITION}"
        for value in partition_values
    )
    indexed_df = df.selectExpr("*", f"CASE {columns[-1]} {branches} END AS _place")
    lines_df = indexed_df.selectExpr(
        *columns, "_place", f"{_escape_leading_bom(line_expr, '_place')} AS line"
    )
    sorted_df = lines_df.sortWithinPartitions(*columns, "_place").drop("_place")
    writer = (
        create_writer(sorted_df).option("maxRecordsPerFile", 0).partitionBy(*columns)
    )
    writer.text(path, compression="gzip")


def as_file_lines(df: DataFrame, line_expr: str) -> DataFrame:
    """Build output lines, escaping a BOM at the start of a file. Assumes one file per task."""
    indexed_df = df.selectExpr(f"{line_expr} AS line").selectExpr(
        "*", f"{_ROW_INDEX_IN_PARTITION} AS place"
    )
    return indexed_df.selectExpr(f"{_escape_leading_bom('line', 'place')} AS line")


def _escape_leading_bom(line_expr: str, index_expr: str) -> str:
    """Return SQL that prepends a BOM to a first line starting with U+FEFF, so reads preserve it."""
    needs_escape = f"{index_expr} = 0 AND startswith({line_expr}, '{_BOM}')"
    return f"concat(if({needs_escape}, '{_BOM}', ''), {line_expr})"


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read terms from a word-list file. Raises ``FileNotFoundError`` if it doesn't exist."""
    return split_terms(read_lines(spark, path))


def write_word_list(terms_df: DataFrame, path: str) -> None:
    """Write terms to a new directory as plain text, one per line, for :func:`read_word_list`."""
    write_lines(terms_df.sortWithinPartitions("term"), "term", path, compression="none")
