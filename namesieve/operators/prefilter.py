"""A Bloom filter over the variant dictionary, stored as a table so it can scale to any size."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions import bloom
from namesieve.operators.joins import Lookup, with_join_hint
from namesieve.session import materialize
from namesieve.sources.folders import size_in_bytes, create_writer

log = logging.getLogger(__name__)

_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("n_blocks", "block", *bloom.WORD_COLUMNS)
)
_BLOCKS_PER_FILE = 1 << 20


class Prefilter:
    """A Bloom filter written to ``path`` by :meth:`build`. It has no false negatives."""

    def __init__(self, spark: SparkSession, path: str):
        self._blocks = spark.read.schema(_SCHEMA).parquet(path)
        self.size_in_bytes = size_in_bytes(spark, path)

    @classmethod
    def build(cls, members: DataFrame, column: str, path: str) -> Prefilter:
        """Write a Bloom filter of the strings in ``column`` to a new directory and log its size."""
        (n_members,) = members.selectExpr(f"approx_count_distinct({column})").first()
        n_blocks = n_members // bloom.KEYS_PER_BLOCK + 1
        blocks = (
            members.groupBy(F.expr(f"{bloom.block_index(column, n_blocks)} AS block"))
            .agg(*map(F.expr, bloom.block_word_aggregates(column)))
            .selectExpr(f"{n_blocks}L AS n_blocks", "*")
        )
        create_writer(blocks.repartition(n_blocks // _BLOCKS_PER_FILE + 1)).parquet(
            path
        )
        prefilter = cls(members.sparkSession, path)
        log.info(
            "%s holds about %d strings in %d bytes",
            path,
            n_members,
            prefilter.size_in_bytes,
        )
        return prefilter

    def candidates(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` passes the filter, including false positives."""
        first_block = self._blocks.first()
        if first_block is None:
            return df.limit(0)
        lookup = Lookup(self._blocks.drop("n_blocks"), ["block"])
        with_block = lookup.attach(
            df, [bloom.block_index(column, first_block.n_blocks)], "_block"
        )
        return with_block.where(bloom.might_contain("_block", column)).drop("_block")


def confirm_members(
    candidates: DataFrame, members: DataFrame, column: str
) -> DataFrame:
    """Return the distinct strings in ``candidates`` with an exact ``is_member`` flag."""
    candidates = materialize(candidates.select(column))
    matched = members.select(column).join(
        with_join_hint(candidates), column, "left_semi"
    )
    unioned = candidates.selectExpr("*", "false AS is_member").union(
        matched.selectExpr("*", "true")
    )
    return unioned.groupBy(column).agg(F.bool_or("is_member").alias("is_member"))
