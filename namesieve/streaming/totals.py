"""Running totals of a screened stream, published after each micro-batch.

Each batch adds its counts to the stored totals for the keys it contains. Every total records the
last batch applied to it, which makes the update idempotent when a batch is replayed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from namesieve.operators.screen import Screen
from namesieve.settings import NO_REASON
from namesieve.sources.keyed_table import KeyedTable
from namesieve.streaming.feeds import screen_stream


class RunningTotals(ABC):
    """Per-key sums persisted in a table. Each stream and its checkpoint need a dedicated path."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._keys = keys
        self._table = KeyedTable(spark, path, f"{schema}, batch_no bigint", keys)

    @abstractmethod
    def count(self, screened_df: DataFrame) -> DataFrame:
        """Aggregate one batch into counts per key."""

    def follow(
        self, stream_df: DataFrame, screen: Screen, checkpoint_dir: str
    ) -> DataStreamWriter:
        """Return a stream writer that screens the input and updates the totals."""
        return screen_stream(stream_df, screen, checkpoint_dir, self.merge)

    def merge(self, screened_df: DataFrame, batch_no: int) -> None:
        """Add a screened batch to the totals, skipping keys it has already been applied to."""
        counts_df = self.count(screened_df)
        sums = [
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in self._keys
        ]
        needs_update = (
            f"any(batch_no IS NULL) AND coalesce(max(batch_no), -1) < {batch_no}"
        )
        self._table.merge(
            counts_df.unionByName(self._table.read(), allowMissingColumns=True)
            .groupBy(*self._keys)
            .agg(*sums, F.expr(f"{needs_update} AS is_due"))
            .where("is_due")
            .withColumn("batch_no", F.lit(batch_no))
        )

    def read(self) -> DataFrame:
        """Return the totals as of the latest batch."""
        return self._table.read().drop("batch_no")


class ReasonCounters(RunningTotals):
    """Running row count, ``n``, per ``source_code`` and ``reason``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "source_code string, reason string, n bigint"
        super().__init__(spark, path, schema, keys=["source_code", "reason"])

    def count(self, screened_df: DataFrame) -> DataFrame:
        reason = F.expr(f"coalesce(reason, '{NO_REASON}') AS reason")
        return screened_df.groupBy("source_code", reason).agg(F.count("*").alias("n"))


class HourlyRates(RunningTotals):
    """Running ``n_rows``, ``n_flagged`` and ``flag_rate`` per event-time hour (``updated_at``).

    There is no watermark: late-arriving rows always update their hour, and the table grows by only
    one row per hour.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "hour_start timestamp_ntz, n_rows bigint, n_flagged bigint"
        super().__init__(spark, path, schema, keys=["hour_start"])

    def count(self, screened_df: DataFrame) -> DataFrame:
        # Avoid date_trunc: it converts through the session time zone, where DST skips some hours.
        midnight = "CAST(CAST(updated_at AS date) AS timestamp_ntz)"
        hour_start = f"{midnight} + make_dt_interval(0, hour(updated_at))"
        return (
            screened_df.where("updated_at IS NOT NULL")
            .groupBy(F.expr(f"{hour_start} AS hour_start"))
            .agg(F.count("*").alias("n_rows"), F.sum("flag").alias("n_flagged"))
        )

    def read(self) -> DataFrame:
        return super().read().selectExpr("*", "n_flagged / n_rows AS flag_rate")
