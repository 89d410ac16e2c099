"""Publish one clean display name per person for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators.screen import Screen
from namesieve.operators.timelines import get_latest_clean_names
from namesieve.sources.keyed_table import KeyedTable

_SCHEMA = "record_key string, entry_id bigint, first_name string, last_name string, status string"


class CleanNameStore:
    """A persisted table of clean names with one row per record key."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, ["record_key"])

    def publish(self, feed: DataFrame, screen: Screen) -> None:
        """Atomically overwrite the table with the latest clean names from a full feed."""
        self._table.replace(get_latest_clean_names(screen.records(feed)))

    def read(self) -> DataFrame:
        """Return the most recently published names."""
        return self._table.read()
