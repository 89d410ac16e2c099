"""Size-aware, skew-tolerant joins against tables that grow with the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.operators.key_filter import KeyFilter, prefilter_by_keys
from namesieve.session import (
    BROADCAST_BYTES,
    materialize,
    get_shuffle_partitions,
    get_size_limit,
)

# Aggregate that estimates a table's broadcast size: its size as text plus 48 bytes per row.
TABLE_BYTES = "coalesce(sum(octet_length(CAST(struct(*) AS string)) + 48), 0)"
# Keys with at least this fraction of all rows are salted; adaptive execution handles milder skew.
_HOT_KEY_FRACTION = 0.001


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid a broadcast, as Spark's size estimates ignore ``explode``."""
    return df.hint("merge")


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table is under the broadcast limit. It should be cheap to recompute."""
    (n_bytes,) = table.selectExpr(TABLE_BYTES).first()
    return n_bytes < get_size_limit(table.sparkSession, BROADCAST_BYTES)


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table :func:`fits_broadcast`, otherwise a shuffle hint."""
    return F.broadcast(table) if fits_broadcast(table) else with_shuffle_hint(table)


def selective_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join to a table that few rows match, choosing a strategy as in :func:`with_join_hint`.

    If the table is too large to broadcast, :func:`prefilter_by_keys` runs before the shuffle.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(keys))
    return prefilter_by_keys(df, table, keys).join(with_shuffle_hint(table), list(keys))


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], is_hot: str, spread_by: str
) -> DataFrame:
    """Run a shuffled inner join, salting the keys that satisfy ``is_hot`` across all tasks.

    For those keys, ``df`` rows are salted by a hash of ``spread_by`` and ``table`` rows replicated.
    """
    n_salts = f"if({is_hot}, {get_shuffle_partitions(df.sparkSession)}L, 1L)"
    salted = df.selectExpr("*", f"pmod(xxhash64({spread_by}), {n_salts}) AS _salt")
    replicated = table.selectExpr("*", f"explode(sequence(0L, {n_salts} - 1)) AS _salt")
    return salted.join(with_shuffle_hint(replicated), [*keys, "_salt"]).drop("_salt")


class Lookup:
    """A lookup table with at most one row per key, for joining to a much larger DataFrame.

    The table is materialized and its size measured. A small table is broadcast, so the large side
    is never shuffled. Otherwise both sides are shuffled, with hot keys salted across all tasks.

    Attributes:
        table: the materialized lookup table.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self.table = materialize(table)
        self._is_small = fits_broadcast(self.table)

    def attach(self, df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
        """Left join on the SQL expressions ``keys``, adding the match as struct ``alias`` or null."""
        return self.attach_each(df, {alias: keys})

    def attach_to_few(
        self, df: DataFrame, keys: Sequence[str], alias: str
    ) -> DataFrame:
        """Like :meth:`attach`, for wide rows with few matches. ``df`` must be deterministic.

        Avoids shuffling every row by scanning the input again and splitting it with a Bloom filter.
        """
        if self._is_small or not (key_filter := KeyFilter.of(self.table, self._keys)):
            return self.attach(df, keys, alias)
        joined = self.attach(key_filter.passed(df, keys), keys, alias)
        return joined.unionByName(
            key_filter.rejected(df, keys), allowMissingColumns=True
        )

    def attach_each(
        self,
        df: DataFrame,
        keys: Mapping[str, Sequence[str]],
        may_match: str | None = None,
    ) -> DataFrame:
        """Like :meth:`attach`, for a mapping of output aliases to their join keys.

        Rows that don't satisfy the ``may_match`` predicate bypass any shuffle.
        """
        if self._is_small:
            for alias, key in keys.items():
                df = df.join(
                    F.broadcast(self._as(alias)), self._matches(alias, key), "left"
                )
            return df
        if may_match:
            skipped = df.where(f"({may_match}) IS NOT TRUE")
            joined = self.attach_each(df.where(may_match), keys)
            return joined.unionByName(skipped, allowMissingColumns=True)

        hot_hashes = _hot_key_hashes(df, keys.values())
        n_salts = get_shuffle_partitions(df.sparkSession)
        df = df.selectExpr("*", f"spark_partition_id() % {n_salts} AS _salt")
        for alias, key in keys.items():
            is_hot = f"{_hash(f'{alias}.{table_key}' for table_key in self._keys)} IN ({hot_hashes})"
            replica_ids = (
                f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0))) AS _copy"
            )
            salt_matches = F.expr(
                f"_copy = if({_hash(key)} IN ({hot_hashes}), _salt, 0)"
            )
            table = with_shuffle_hint(self._as(alias).selectExpr("*", replica_ids))
            df = df.join(table, self._matches(alias, key) & salt_matches, "left").drop(
                "_copy"
            )
        return df.drop("_salt")

    def _as(self, alias: str) -> DataFrame:
        return self.table.selectExpr(f"struct(*) AS {alias}")

    def _matches(self, alias: str, keys: Sequence[str]) -> Column:
        pairs = zip(keys, self._keys, strict=True)
        return F.expr(
            " AND ".join(f"{key} = {alias}.{table_key}" for key, table_key in pairs)
        )


def _hash(key: Iterable[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _hot_key_hashes(df: DataFrame, keys: Iterable[Sequence[str]]) -> str:
    """Return a bounded SQL ``IN`` list containing the hash of every hot key, including null keys."""
    hashes = df.selectExpr(f"explode(array({', '.join(map(_hash, keys))})) AS hash")
    (frequent_hashes,) = hashes.freqItems(["hash"], _HOT_KEY_FRACTION).first()
    return ", ".join(f"{value}L" for value in frequent_hashes) or "NULL"
