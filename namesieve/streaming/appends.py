"""Append-only streaming jobs for verdict files, screened entries, profiles and alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from namesieve.jobs.profiles import ACCEPTED, HELD, write_accepted_and_quarantined
from namesieve.jobs.screening import DETAILS, VERDICTS, write_verdicts_and_details
from namesieve.operators.extracts import screen_lines
from namesieve.operators.profiles import ProfileScreen
from namesieve.operators.screen import Screen
from namesieve.settings import NAME_COLUMNS
from namesieve.sources.folders import is_write_complete, create_writer
from namesieve.sources.records import STANDARD_LAYOUT, RecordLayout
from namesieve.sources.unique_log import IndexConfig, UniqueLog
from namesieve.streaming.feeds import for_each_batch

ALERT_SCHEMA = (
    "entry_id bigint, record_key string, source_code string, "
    "field_name string, norm string, reason string"
)


def append_verdict_files(
    lines_df: DataFrame,
    screen: Screen,
    output_dir: str,
    checkpoint_dir: str,
    layout: RecordLayout = STANDARD_LAYOUT,
) -> DataStreamWriter:
    """Screen record lines and write gzip text to ``output_dir/verdicts`` and ``output_dir/details``.

    Each batch writes a ``batch=N`` partition in both directories, which is overwritten on retry.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = (
            f"{output_dir}/{name}/batch={batch_id}" for name in (VERDICTS, DETAILS)
        )
        write_verdicts_and_details(
            screen_lines(batch_df, screen, layout, with_pattern=True), *paths
        )

    return for_each_batch(lines_df, checkpoint_dir, write_batch)


def append_screened(
    feed_df: DataFrame,
    screen: Screen,
    list_version: str,
    output_dir: str,
    checkpoint_dir: str,
    columns: Sequence[str] = NAME_COLUMNS,
) -> DataStreamWriter:
    """Append rows with their verdict and ``list_version`` to ``output_dir/batch=N`` as Parquet.

    To change the word list, stop the job and resume it with a new screen. Committed batches are
    never rewritten, so existing rows keep the verdict from the list version that screened them.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = f"{output_dir}/batch={batch_id}"
        if not is_write_complete(batch_df.sparkSession, path):
            df = screen.records(batch_df, columns).withColumn(
                "list_version", F.lit(list_version)
            )
            create_writer(df, replace=True).parquet(path)

    return for_each_batch(feed_df, checkpoint_dir, write_batch)


def append_routed_profiles(
    profiles_df: DataFrame,
    screen: ProfileScreen,
    output_dir: str,
    checkpoint_dir: str,
    columns: Sequence[str] = NAME_COLUMNS,
) -> DataStreamWriter:
    """Route incoming profiles to ``output_dir/accepted/batch=N`` or ``output_dir/held/batch=N``.

    Accepted rows are written last and commit the batch, which is then never rewritten. Each profile
    therefore ends up in exactly one table, even after a restart with a different list or alphabet.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_dir, quarantine_dir = (
            f"{output_dir}/{name}/batch={batch_id}" for name in (ACCEPTED, HELD)
        )
        if not is_write_complete(batch_df.sparkSession, accepted_dir):
            write_accepted_and_quarantined(
                batch_df, screen, accepted_dir, quarantine_dir, columns
            )

    return for_each_batch(profiles_df, checkpoint_dir, write_batch)


def append_alerts(
    feed_df: DataFrame,
    screen: Screen,
    output_dir: str,
    checkpoint_dir: str,
    index_config: IndexConfig = IndexConfig(),
) -> DataStreamWriter:
    """Append alerts for flagged entries to ``output_dir/batch=N``, deduplicated by ``entry_id``.

    Duplicates can arrive arbitrarily late, even after a word list change, so ids never expire.
    Alerts are stored in a :class:`UniqueLog`, so per-batch cost doesn't grow with stream history.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alert_log = UniqueLog(
            batch_df.sparkSession, output_dir, ALERT_SCHEMA, "entry_id", index_config
        )
        if not alert_log.has_batch(batch_id):
            alert_log.append(screen.records(batch_df).where("flag = 1"), batch_id)

    return for_each_batch(feed_df, checkpoint_dir, write_batch)
