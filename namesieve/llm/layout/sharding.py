"""Deterministically shuffle a table into equally sized shards, using only built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.llm.columns import named, unique_column_name
from namesieve.llm.layout.feistel import FeistelPermutation
from namesieve.session import new_scratch_path, get_shuffle_partitions
from namesieve.sources.folders import store, create_writer

# Number of low bits that ``monotonically_increasing_id`` uses for the per-partition row counter.
_COUNTER_BITS = 33


class NumberedTable(NamedTuple):
    """A materialized table with ``row_number`` from 0 to ``n_rows - 1``, reusable across seeds."""

    rows: DataFrame
    n_rows: int


def number_rows(df: DataFrame, order_by: Sequence[str]) -> NumberedTable:
    """Assign global row numbers by ``order_by``, nulls first, regardless of input partitioning.

    Ties are broken by a hash of the whole row. Duplicate rows get distinct numbers and may span
    several range partitions, so neither hot keys nor heavy duplication skew a single task.
    """
    spark = df.sparkSession
    hash_col, source_partition_col, id_col, partition_col, offset_col = (
        unique_column_name(df, name)
        for name in ("tie", "origin", "place", "block", "before")
    )
    row_string = F.struct(*map(named, df.columns)).cast("string")
    sort_keys = [*map(named, order_by), hash_col, source_partition_col]
    sorted_df = (
        df.withColumns(
            {
                hash_col: F.xxhash64(row_string),
                source_partition_col: F.spark_partition_id(),
            }
        )
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(id_col, F.monotonically_increasing_id())
        .withColumn(partition_col, F.shiftright(id_col, _COUNTER_BITS))
    )
    # Range bounds are sampled, so counting and numbering must read the same stored partitions.
    stored_df = store(
        sorted_df.drop(hash_col, source_partition_col),
        new_scratch_path(spark, "numbered"),
    )

    # One row per range partition, regardless of table size.
    sizes_df = stored_df.groupBy(partition_col).count()
    offsets_df = sizes_df.select(
        partition_col,
        (F.sum("count").over(Window.orderBy(partition_col)) - F.col("count")).alias(
            offset_col
        ),
    )
    numbered_df = stored_df.join(F.broadcast(offsets_df), partition_col).withColumn(
        "row_number", F.col(offset_col) + F.col(id_col) % (1 << _COUNTER_BITS)
    )
    return NumberedTable(
        numbered_df.drop(id_col, partition_col, offset_col), stored_df.count()
    )


def assign_shards(table: NumberedTable, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` columns by distributing the permuted row numbers round-robin.

    Shard sizes differ by at most one row, and slots are contiguous from 0. This is a projection,
    so reseeding for another epoch needs no shuffle. Every row gets its own slot, including rows
    with nulls and duplicates. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    position_col = unique_column_name(table.rows, "position")
    position_expr = FeistelPermutation(table.n_rows, seed).forward("row_number")
    shard_columns = {
        "shard": F.expr(f"CAST({position_col} % {n_shards} AS int)"),
        "slot": F.expr(f"{position_col} DIV {n_shards}"),
    }
    return (
        table.rows.withColumn(position_col, F.expr(position_expr))
        .withColumns(shard_columns)
        .drop(position_col)
    )


def locate_rows(
    slots_df: DataFrame, n_rows: int, n_shards: int, seed: int = 0
) -> DataFrame:
    """Add the ``row_number`` for each ``shard`` and ``slot``, or null if they are out of range.

    Use this to find which rows a trainer read at a given step without scanning the shards.
    """
    position_expr = f"CAST(slot AS bigint) * {n_shards} + shard"
    in_range = f"shard BETWEEN 0 AND {n_shards - 1} AND {position_expr} BETWEEN 0 AND {n_rows - 1}"
    row_number_expr = FeistelPermutation(n_rows, seed).inverse(position_expr)
    return slots_df.withColumn(
        "row_number", F.expr(f"if({in_range}, {row_number_expr}, NULL)")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new directory partitioned by ``shard``, with file names sorting in slot order.

    A large shard is written by multiple tasks, each handling a range of its slots.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    create_writer(sorted_df).partitionBy("shard").parquet(path)
