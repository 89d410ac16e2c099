"""Merge-on-read table on plain Parquet that supports upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_frame
from namesieve.sources.folders import (
    list_complete_subfolders,
    is_write_complete,
    create_writer,
)


class KeyedTable:
    """A snapshot and subsequent change batches, each stored in a numbered subdirectory (a part).

    A merge writes only its changes, regardless of table size, and becomes visible only once its
    part is committed, so an interrupted write leaves the table consistent. Every ``compact_after``
    merges, the changes are compacted into a new snapshot and older parts are no longer read.
    Deletes are stored as tombstones (rows with ``deleted`` set), so a stale change can't restore
    a deleted key. Concurrent writers are not supported.

    Args:
        spark: the Spark session.
        path: root directory of the table.
        schema: table schema as a DDL string.
        keys: primary key columns.
        newest_by: ordering columns for deduplication; the highest value wins. Ties go to the
            later merge, and within a merge an upsert takes precedence over a delete.
        compact_after: number of merges between compactions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self._spark = spark
        self._folder = path
        self._compact_after = compact_after
        self._keys = list(keys)
        self._newest_by = list(newest_by)
        self._no_rows = constant_frame(
            spark, [], f"{schema}, deleted boolean, merge_no bigint"
        )
        self._columns = self._no_rows.columns[:-2]
        self._known_parts: list[str] = []

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._write(df, self._current_parts(), "snapshot")

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert the given rows, treating those with ``deleted`` set as deletes."""
        parts = self._current_parts()
        self._write(changes_df, parts, "changes")
        if len(parts) >= self._compact_after:
            self.replace(self.read(with_deleted=True))

    def read(self, with_deleted: bool = False) -> DataFrame:
        """Return the latest row per key; ``with_deleted`` includes tombstones and their flag."""
        paths = [f"{self._folder}/{part}" for part in self._current_parts()]
        df = self._no_rows
        if paths:
            df = self._spark.read.schema(df.schema).parquet(*paths)
        is_compacted = paths and paths[-1].endswith("-snapshot")
        df = df.drop("merge_no") if is_compacted else self.newest(df, "merge_no")
        return df if with_deleted else df.where("NOT deleted").drop("deleted")

    def newest(self, df: DataFrame, *tiebreakers: str) -> DataFrame:
        """Deduplicate to the latest row per key, with partial aggregation before the shuffle."""
        ordering = ", ".join([*self._newest_by, *tiebreakers, "NOT deleted"])
        values = ", ".join(
            name for name in (*self._columns, "deleted") if name not in self._keys
        )
        return (
            df.groupBy(*self._keys)
            .agg(F.expr(f"max_by(struct({values}), struct({ordering})) AS newest"))
            .select(*self._keys, "newest.*")
        )

    def _write(self, df: DataFrame, parts: list[str], kind: str) -> None:
        merge_no = _parse_part_number(parts[-1]) + 1 if parts else 0
        deleted_expr = "deleted" if "deleted" in df.columns else "false AS deleted"
        versioned_df = df.selectExpr(
            *self._columns, deleted_expr, f"{merge_no}L AS merge_no"
        )
        # Overwriting is safe: an existing part can only be left over from an interrupted write.
        part_path = f"{self._folder}/{_format_part_name(merge_no, kind)}"
        create_writer(versioned_df.to(self._no_rows.schema), replace=True).parquet(
            part_path
        )

    def _current_parts(self) -> list[str]:
        """Return the latest snapshot and later parts. Once cached, only probe for newer parts."""
        parts = self._known_parts or list_complete_subfolders(self._spark, self._folder)
        while parts and (next_part := self._part_after(parts[-1])):
            parts = [*parts, next_part]
        snapshot_indices = [
            i for i, part in enumerate(parts) if part.endswith("-snapshot")
        ]
        self._known_parts = parts[max(snapshot_indices, default=0) :]
        return self._known_parts

    def _part_after(self, part: str) -> str | None:
        names = (
            _format_part_name(_parse_part_number(part) + 1, kind)
            for kind in ("changes", "snapshot")
        )
        return next(
            (n for n in names if is_write_complete(self._spark, f"{self._folder}/{n}")),
            None,
        )


def _format_part_name(number: int, kind: str) -> str:
    return f"{number:010d}-{kind}"


def _parse_part_number(name: str) -> int:
    return int(name.partition("-")[0])
