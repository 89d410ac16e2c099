"""Append-only table that deduplicates rows by id across all batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_array, constant_frame, count_at_most
from namesieve.operators.joins import fits_broadcast, with_shuffle_hint
from namesieve.operators.key_filter import prefilter_by_keys
from namesieve.session import materialize
from namesieve.sources import folders

_MIN_ID = -(2**63)

# Maps each range's start id to the index version that last wrote the range.
_Ranges = dict[int, int]


@dataclass(frozen=True)
class IndexConfig:
    """Tuning options for the id index of a :class:`UniqueLog`. They don't affect its rows.

    Attributes:
        every_batches: number of batches between index updates.
        ids_per_range: average number of ids per index file.
    """

    every_batches: int = 8
    ids_per_range: int = 2_000_000


class UniqueLog:
    """Append-only Parquet log in ``path/batch=N``, deduplicated on an integer ``key``.

    Ids from all but the most recent batches are also indexed in ``path/_index`` as sorted,
    non-overlapping ranges, one file per range. An append lists and reads only the unindexed batches
    and the ranges that cover its ids. With increasing ids, that is the latest range plus one for
    each late duplicate. Index updates likewise rewrite only the ranges that gain ids. A range starts
    at each id whose hash is a multiple of the target range size, so ranges split automatically
    regardless of the id distribution.

    Retrying an interrupted batch causes no data loss or duplicates. The index is derived data:
    delete all of it between runs and the next batch rebuilds it without the superseded files.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        index_config: IndexConfig = IndexConfig(),
    ):
        self._spark = spark
        self._folder = path
        self._key = key
        self._indexing = index_config
        self._no_rows = constant_frame(spark, [], schema)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return folders.is_write_complete(self._spark, self._batch_folder(batch_id))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one row per previously unseen id. Distinct rows with a null id are kept."""
        df = df.select(*self._no_rows.columns)
        fallback_key = F.when(F.isnull(self._key), F.to_json(F.struct("*")))
        df = (
            df.withColumn("_rest", fallback_key)
            .dropDuplicates([self._key, "_rest"])
            .drop("_rest")
        )
        if batch_id:
            df = materialize(df)
            ids_df = df.select(self._key)
            seen_df = self.earlier_ids(ids_df, batch_id)
            if fits_broadcast(ids_df):
                exclude_df = F.broadcast(
                    seen_df.join(F.broadcast(ids_df), self._key, "left_semi")
                )
            else:
                exclude_df = with_shuffle_hint(
                    prefilter_by_keys(seen_df, ids_df, [self._key])
                )
            df = df.join(exclude_df, self._key, "left_anti")
        folders.create_writer(df, replace=True).parquet(self._batch_folder(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        batch_dirs = folders.list_complete_subfolders(self._spark, self._folder)
        return self._read([f"{self._folder}/{name}" for name in batch_dirs])

    def earlier_ids(self, ids_df: DataFrame, batch_id: int) -> DataFrame:
        """Read ids from earlier batches, pruning index ranges that cover no id in ``ids_df``."""
        n_indexed = batch_id - batch_id % self._indexing.every_batches
        ranges = self._ranges_holding(ids_df, self._index(n_indexed))
        return self._ids_in(ranges, range(n_indexed, batch_id))

    def _index(self, n_batches: int) -> _Ranges:
        """Return the index of the first ``n_batches``, extending the last committed one if needed."""
        versions = range(n_batches, 0, -self._indexing.every_batches)
        committed = (
            n
            for n in versions
            if folders.is_write_complete(self._spark, self._index_folder(n))
        )
        ranges = {}
        if n_indexed := next(committed, 0):
            manifest = folders.read_report(
                self._spark, f"{self._index_folder(n_indexed)}/ranges.json"
            )
            ranges = {int(start): version for start, version in manifest.items()}
        return (
            ranges
            if n_indexed == n_batches
            else self._extend(ranges, range(n_indexed, n_batches))
        )

    def _extend(self, ranges: _Ranges, batches: range) -> _Ranges:
        new_ids_df = self._ids_in({}, batches)
        index_dir = self._index_folder(batches.stop)
        affected_ranges = self._ranges_holding(new_ids_df, ranges)
        split_points = new_ids_df.where(
            F.xxhash64(self._key) % self._indexing.ids_per_range == 0
        ).collect()
        starts = sorted(
            {_MIN_ID, *affected_ranges, *(point for (point,) in split_points)}
        )
        index_df = self._with_start(
            self._ids_in(affected_ranges, batches), starts
        ).repartition("start")
        writer = folders.create_writer(
            index_df.sortWithinPartitions("start", self._key), replace=True
        )
        writer.partitionBy("start").parquet(f"{index_dir}/ranges")

        partitions = (
            name.partition("=")
            for name in folders.list_folder(self._spark, f"{index_dir}/ranges")
        )
        manifest = {
            start: version
            for start, version in ranges.items()
            if start not in affected_ranges
        }
        manifest |= {
            int(start): batches.stop
            for column, _, start in partitions
            if column == "start"
        }
        folders.write_report(self._spark, f"{index_dir}/ranges.json", manifest)
        folders.mark_complete(self._spark, index_dir)
        return manifest

    def _ranges_holding(self, ids_df: DataFrame, ranges: _Ranges) -> _Ranges:
        if not ranges:
            return {}
        (starts,) = (
            self._with_start(ids_df, sorted(ranges))
            .select(F.collect_set("start"))
            .first()
        )
        return {start: ranges[start] for start in starts}

    def _with_start(self, ids_df: DataFrame, starts: list[int]) -> DataFrame:
        """Return each id with the ``start`` of its range, or null if it precedes the first range."""
        position_expr = count_at_most(self._key, "_starts", len(starts))
        with_starts_df = ids_df.withColumn("_starts", constant_array(starts, "bigint"))
        return with_starts_df.selectExpr(
            self._key, f"get(_starts, {position_expr} - 1) AS start"
        )

    def _ids_in(self, ranges: _Ranges, batches: range) -> DataFrame:
        paths = [
            f"{self._index_folder(n)}/ranges/start={start}"
            for start, n in ranges.items()
        ]
        paths += [
            self._batch_folder(batch_id)
            for batch_id in batches
            if self.has_batch(batch_id)
        ]
        return self._read(paths).select(self._key).dropna()

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(self._no_rows.schema)
        return (
            reader.parquet(*paths, recursiveFileLookup=True) if paths else self._no_rows
        )

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"

    def _index_folder(self, n_batches: int) -> str:
        return f"{self._folder}/_index/{n_batches:010d}"
