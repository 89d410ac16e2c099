"""Stateful streaming jobs that maintain the verdict and bursts of attempts per record key.

State is persisted in tables rather than in Spark's state store, which would send all rows for a
hot key to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from namesieve.jobs.verdict_store import VerdictStore
from namesieve.operators.joins import Lookup
from namesieve.operators.screen import Screen
from namesieve.operators.timelines import sessionize_attempts, filter_flagged_attempts
from namesieve.session import materialize
from namesieve.sources.daily_log import DailyLog
from namesieve.streaming.feeds import for_each_batch, screen_stream

_ATTEMPT_SCHEMA = (
    "entry_id bigint, record_key string, updated_at timestamp_ntz, norm string"
)
_BURST_SCHEMA = (
    "record_key string, first_at timestamp_ntz, last_at timestamp_ntz, "
    "n_entries bigint, n_spellings bigint, deleted boolean"
)
_KEY_AND_DAY = ["record_key", "day"]


def upsert_verdicts(
    feed_df: DataFrame, screen: Screen, store: VerdictStore, checkpoint_dir: str
) -> DataStreamWriter:
    """Screen each micro-batch and apply its upserts and deletes to the verdict store."""
    return for_each_batch(
        feed_df, checkpoint_dir, lambda df, _: store.merge(df, screen)
    )


class FlagBursts:
    """Tracks bursts: gap-based sessions of at least ``min_entries`` flagged attempts per key.

    Attempts are stored in ``path/attempts`` and the burst changelog in ``path/bursts``, both
    partitioned by day; a burst is written to every day it spans. Each batch reads only the affected
    partitions and recomputes only the intervals around its own attempts. Late-arriving entries can
    therefore extend a burst or merge two, and duplicates have no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_minutes: int = 30,
        min_entries: int = 3,
    ):
        self._attempts = DailyLog(spark, f"{path}/attempts", _ATTEMPT_SCHEMA)
        self._changes = DailyLog(spark, f"{path}/bursts", _BURST_SCHEMA)
        self._gap_minutes = gap_minutes
        self._min_entries = min_entries

    def follow(
        self, feed_df: DataFrame, screen: Screen, checkpoint_dir: str
    ) -> DataStreamWriter:
        """Return a writer that screens a feed and updates the bursts incrementally."""
        return screen_stream(feed_df, screen, checkpoint_dir, self.merge)

    def read(self) -> DataFrame:
        """Return the bursts as of the last committed batch."""
        return _get_latest_bursts(
            self._changes.read().where("day = CAST(first_at AS date)")
        )

    def merge(self, screened_df: DataFrame, batch_id: int) -> None:
        """Append a batch's flagged attempts and recompute the affected bursts."""
        attempts_df = filter_flagged_attempts(screened_df).distinct()
        incoming_df = materialize(
            attempts_df.selectExpr("*", "CAST(updated_at AS date) AS day")
        )
        self._attempts.append(incoming_df, batch_id)

        windows_df = self._time_near(incoming_df)
        # Bursts only grow, so if one version overlaps an interval, all later versions do too.
        history_df = _filter_overlapping(
            self._changes, windows_df, "first_at", "last_at"
        )
        stale_df = materialize(
            _get_latest_bursts(history_df.where(f"batch_no < {batch_id}"))
        )

        intervals_df = windows_df.unionByName(stale_df.select(*windows_df.columns))
        affected_df = _filter_overlapping(
            self._attempts, intervals_df, "updated_at", "updated_at"
        )
        sessions_df = sessionize_attempts(
            affected_df.select(*attempts_df.columns).distinct(), self._gap_minutes
        )
        changes_df = stale_df.selectExpr("*", "true AS deleted").unionByName(
            sessions_df.where(f"n_entries >= {self._min_entries}").selectExpr(
                "*", "false AS deleted"
            )
        )
        self._changes.append(_explode_by_day(changes_df), batch_id)

    def _time_near(self, incoming_df: DataFrame) -> DataFrame:
        """Return a padded time window around the new attempts for each key and day."""
        # Sessions below min_entries aren't stored, but extend at most this far from a new attempt.
        padding = (
            f"INTERVAL {self._gap_minutes * max(self._min_entries - 1, 1)} MINUTES"
        )
        windows_df = incoming_df.groupBy(*_KEY_AND_DAY).agg(
            F.expr(f"min(updated_at) - {padding} AS first_at"),
            F.expr(f"max(updated_at) + {padding} AS last_at"),
        )
        return windows_df.drop("day")


def _filter_overlapping(
    log: DailyLog, intervals_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Return log rows whose ``start_col`` to ``end_col`` range overlaps their key's intervals."""
    bounds = F.min("first_at").alias("since"), F.max("last_at").alias("until")
    lookup = Lookup(
        _explode_by_day(intervals_df).groupBy(*_KEY_AND_DAY).agg(*bounds), _KEY_AND_DAY
    )
    joined_df = lookup.attach(log.read_days(lookup.table), _KEY_AND_DAY, "_span")
    return joined_df.where(
        f"{start_col} <= _span.until AND {end_col} >= _span.since"
    ).drop("_span")


def _explode_by_day(intervals_df: DataFrame) -> DataFrame:
    days_expr = (
        "sequence(unix_date(CAST(first_at AS date)), unix_date(CAST(last_at AS date)))"
    )
    exploded_df = intervals_df.selectExpr("*", f"explode({days_expr}) AS day")
    return exploded_df.withColumn("day", F.date_from_unix_date("day"))


def _get_latest_bursts(changes_df: DataFrame) -> DataFrame:
    """Return the latest version of each burst. Within a batch, upserts override deletes."""
    version_expr = "struct(last_at, n_entries, n_spellings, deleted)"
    latest_df = changes_df.groupBy("record_key", "first_at").agg(
        F.expr(f"max_by({version_expr}, struct(batch_no, NOT deleted)) AS version")
    )
    return (
        latest_df.select("record_key", "first_at", "version.*")
        .where("NOT deleted")
        .drop("deleted")
    )
