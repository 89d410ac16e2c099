"""Streaming sources for entries, profiles and record lines, with helpers to screen and run them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from namesieve.operators.screen import Screen
from namesieve.session import temporary_checkpoints
from namesieve.settings import NAME_COLUMNS
from namesieve.sources.tables import SCHEMAS

# A foreachBatch callback that takes the micro-batch DataFrame and its batch id.
BatchAction = Callable[[DataFrame, int], None]


def read_feed(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream entries from a Parquet directory, passing ``options`` to Spark's file source."""
    return (
        spark.readStream.schema(SCHEMAS["name_records"])
        .options(**options)
        .parquet(path)
    )


def read_profile_feed(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream profiles from a Parquet directory."""
    return (
        spark.readStream.schema(SCHEMAS["profile_names"])
        .options(**options)
        .parquet(path)
    )


def read_line_feed(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream text files from a directory into a ``line`` column."""
    return (
        spark.readStream.options(**options)
        .text(path, lineSep="\n")
        .selectExpr("value line")
    )


def screen_stream(
    feed_df: DataFrame,
    screen: Screen,
    checkpoint_dir: str,
    action: BatchAction,
    columns: Sequence[str] = NAME_COLUMNS,
) -> DataStreamWriter:
    """Return a writer that adds verdicts to each micro-batch and passes it to ``action``.

    Each micro-batch is screened as a static DataFrame, so the word list can be any size.
    """

    def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
        action(screen.records(batch_df, columns), batch_id)

    return for_each_batch(feed_df, checkpoint_dir, screen_batch)


def for_each_batch(
    df: DataFrame, checkpoint_dir: str, action: BatchAction
) -> DataStreamWriter:
    """Return a writer that runs ``action`` per micro-batch, then cleans up intermediate results."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints(batch_df.sparkSession):
            action(batch_df, batch_id)

    return df.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        process_batch
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, blocking until the query terminates."""
    writer.trigger(availableNow=True).start().awaitTermination()
