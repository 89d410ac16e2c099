"""Maintain the current verdict for each record key from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators.screen import Screen
from namesieve.operators.timelines import IS_VALID_CHANGE, build_verdict_updates
from namesieve.sources.folders import create_writer
from namesieve.sources.keyed_table import KeyedTable

_SCHEMA = "record_key string, entry_id bigint, changed_at timestamp_ntz, flag int, reason string"


class VerdictStore:
    """Stores verdicts in ``path/verdicts`` and rejected entries in ``path/quarantine``.

    Each key's verdict comes from its latest entry, with ties broken by highest ID. The result is
    therefore independent of batching, arrival order and batch replays.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._quarantine = f"{path}/quarantine"
        self._table = KeyedTable(
            spark,
            f"{path}/verdicts",
            _SCHEMA,
            ["record_key"],
            ["changed_at", "entry_id"],
        )

    def start_from(self, verdicts: DataFrame) -> None:
        """Reset the table to one ``flag`` and ``reason`` per key, superseded by any feed entry."""
        self._table.replace(
            verdicts.selectExpr("*", "NULL AS entry_id", "NULL AS changed_at")
        )

    def merge(self, entries: DataFrame, screen: Screen) -> None:
        """Screen and merge the valid entries in a change feed batch."""
        self._table.merge(
            self._table.newest(build_verdict_updates(screen.records(entries)))
        )

    def quarantine(self, entries: DataFrame, batch_id: int) -> None:
        """Write the entries that :meth:`merge` ignores to the batch's quarantine partition."""
        rejected = entries.where(f"NOT {IS_VALID_CHANGE}")
        create_writer(rejected, replace=True).parquet(
            f"{self._quarantine}/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        """Return one row per non-deleted key, with its latest ``entry_id`` and ``changed_at``."""
        return self._table.read()
