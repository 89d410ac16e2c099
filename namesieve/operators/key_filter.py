"""Bloom filtering to drop rows that cannot match before a shuffle join.

Even when a table is too large to broadcast, a Bloom filter of its keys can fit, at no more than two
bytes per key. The other side is filtered map-side, and only the rows that pass are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions import bloom
from namesieve.session import FILTER_BYTES, materialize, get_size_limit

# Broadcast size of one block: its words plus 48 bytes of row overhead.
_BLOCK_BYTES = 8 * len(bloom.WORD_COLUMNS) + 48
# Four bits per key, for a false positive rate of one in three. A denser filter isn't worth the cost.
_MAX_KEYS_PER_BLOCK = 128


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of a table's keys, at most ``FILTER_BYTES`` in size, with no false negatives."""

    blocks: DataFrame
    n_blocks: int
    key_types: list[str]

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> KeyFilter | None:
        """Build a filter, or None if the table has too many rows. It should be cheap to recompute."""
        n_rows, key = table.count(), ", ".join(keys)
        max_blocks = get_size_limit(table.sparkSession, FILTER_BYTES) // _BLOCK_BYTES
        if n_rows >= max_blocks * _MAX_KEYS_PER_BLOCK:
            return None
        n_blocks = min(n_rows // bloom.KEYS_PER_BLOCK + 1, max_blocks)
        by_block = table.groupBy(
            F.expr(f"{bloom.block_index(key, n_blocks)} AS number")
        )
        blocks = materialize(
            by_block.agg(*map(F.expr, bloom.block_word_aggregates(key)))
        )
        return cls(
            blocks.selectExpr("struct(*) AS _key_block"),
            n_blocks,
            _key_types(table, keys),
        )

    def passed(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose ``keys``, given as SQL expressions, might be in the table."""
        return self._where(df, keys, "IS TRUE")

    def rejected(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows that :meth:`passed` excludes."""
        return self._where(df, keys, "IS NOT TRUE")

    def _where(self, df: DataFrame, keys: Sequence[str], truth_test: str) -> DataFrame:
        # Equal values of different types have different hashes.
        if (types := _key_types(df, keys)) != self.key_types:
            raise TypeError(f"a filter of {self.key_types} can't test {types}")
        key = ", ".join(keys)
        join_condition = F.expr(
            f"_key_block.number = {bloom.block_index(key, self.n_blocks)}"
        )
        # A semi join would be pushed below the key projection, recomputing the keys for every word.
        with_block = df.join(F.broadcast(self.blocks), join_condition, "left")
        might_contain = bloom.might_contain("_key_block", key)
        return with_block.where(f"({might_contain}) {truth_test}").drop("_key_block")


def prefilter_by_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose ``keys`` might be in ``table``, using a :class:`KeyFilter` if one fits."""
    key_filter = KeyFilter.of(table, keys)
    return key_filter.passed(df, keys) if key_filter else df


def _key_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [dtype for _, dtype in df.selectExpr(*keys).dtypes]
