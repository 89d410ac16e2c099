"""Append-only table partitioned by day for efficient reads of individual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_frame
from namesieve.sources.folders import list_complete_subfolders, exists, mark_complete


class DailyLog:
    """Append-only log partitioned by ``day``, with each row tagged with its ``batch_no``.

    Writes are at-least-once: a replayed batch appends again, so readers must tolerate duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._days = f"{path}/days"
        self._batches = f"{path}/batches"
        self._no_rows = constant_frame(
            spark, [], f"{schema}, day date, batch_no bigint"
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch and mark it as committed."""
        batch_df = df.withColumn("batch_no", F.lit(batch_id)).to(self._no_rows.schema)
        output_df = batch_df.withColumn("day_no", F.unix_date("day")).hint(
            "rebalance", "day_no"
        )
        output_df.write.mode("append").partitionBy("day_no").parquet(self._days)
        mark_complete(self._spark, f"{self._batches}/{batch_id:010d}")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        if not (batches := list_complete_subfolders(self._spark, self._batches)):
            return self._no_rows
        return self._read([self._days]).where(f"batch_no <= {int(batches[-1])}")

    def read_days(self, days_df: DataFrame) -> DataFrame:
        """Read the partition for each ``day`` in ``days_df`` without listing other partitions."""
        days = days_df.select(F.unix_date("day")).distinct().collect()
        paths = (f"{self._days}/day_no={day}" for (day,) in days)
        return self._read([path for path in paths if exists(self._spark, path)])

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(self._no_rows.schema)
        return (
            reader.parquet(*paths, recursiveFileLookup=True) if paths else self._no_rows
        )
