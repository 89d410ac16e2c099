"""Queries that aggregate, apply, upsert and compare verdicts by record key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.jobs import extracts as jobs
from namesieve.jobs.clean_names import CleanNameStore
from namesieve.jobs.verdict_store import VerdictStore
from namesieve.operators import keys, timelines
from namesieve.operators.extracts import screen_lines
from namesieve.operators.tagged_runs import parse_valid_verdicts
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import (
    load_feed,
    split_into_batches,
    load_screened_extract,
    load_repartitioned_feed,
    build_standard_screen,
)
from namesieve.session import new_scratch_path
from namesieve.sources.folders import store
from namesieve.sources.tables import read_table

# Screened entries with a non-empty key and a valid change kind, and the latest such entry per key.
USABLE_ENTRIES_SQL = f"""
WITH {sql.SCREENED_FEED}
SELECT *, coalesce(updated_at, received_at) AS changed_at FROM entries
WHERE record_key <> '' AND change_kind IN ('A', 'C', 'D')"""

DECIDING_ENTRIES_SQL = f"""{USABLE_ENTRIES_SQL}
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY changed_at DESC, entry_id DESC) = 1"""


def key_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one verdict per record key of the extract, ready to be joined to other tables."""
    verdicts = keys.key_verdicts(load_screened_extract(spark, data_dir))
    return store(verdicts, new_scratch_path(spark, "key-verdicts"))


KEY_VERDICTS_SQL = f"""
WITH {sql.SCREENED_EXTRACT}
SELECT record_key, count(*) AS n_lines, count(reason) AS n_flagged, max(flag) AS flag,
    arg_min(reason, line_id) FILTER (screened.flag = 1) AS reason
FROM screened WHERE record_key <> '' GROUP BY record_key"""


def suppress_flagged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress feed entries whose record key is flagged in the extract, and return the rest."""
    verdicts = load_screened_extract(spark, data_dir)
    output_path = new_scratch_path(spark, "suppressed")
    retained_entries = jobs.suppress_flagged_keys(
        load_feed(spark, data_dir), verdicts, output_path
    )
    return retained_entries.select("entry_id", "record_key", "first_name", "last_name")


SUPPRESS_FLAGGED_KEYS_SQL = f"""
SELECT entry_id, record_key, first_name, last_name
FROM name_records ANTI JOIN (FROM ({KEY_VERDICTS_SQL}) WHERE flag = 1) USING (record_key)"""


def verdict_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the verdict store from the extract, then upsert feed batches in arrival order."""
    screen = build_standard_screen(spark, data_dir)
    verdict_store = VerdictStore(spark, new_scratch_path(spark, "current-verdicts"))
    screened_extract = screen_lines(read_table(spark, data_dir, "record_lines"), screen)
    verdict_store.start_from(keys.key_verdicts(screened_extract))
    for batch_id, entries in enumerate(
        split_into_batches(load_feed(spark, data_dir), "received_at")
    ):
        verdict_store.quarantine(entries, batch_id)
        verdict_store.merge(entries, screen)
    return verdict_store.read().select("record_key", "flag", "reason", "entry_id")


VERDICT_UPSERT_SQL = f"""
WITH deciding AS ({DECIDING_ENTRIES_SQL})
SELECT record_key, flag, reason, entry_id FROM deciding WHERE change_kind <> 'D'
UNION ALL
SELECT record_key, flag, reason, NULL
FROM ({KEY_VERDICTS_SQL}) ANTI JOIN deciding USING (record_key)"""


def publish_clean_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one name per key, falling back to an earlier one if the current one is flagged."""
    name_store = CleanNameStore(spark, output or new_scratch_path(spark, "clean-names"))
    name_store.publish(
        load_repartitioned_feed(spark, data_dir), build_standard_screen(spark, data_dir)
    )
    return name_store.read()


PUBLISH_CLEAN_NAMES_SQL = f"""
WITH {sql.SCREENED_FEED},
usable AS (
    SELECT *, row_number() OVER newest_first AS age,
        count(*) FILTER (change_kind = 'D') OVER newest_first AS n_deletes_since
    FROM entries WHERE record_key <> '' AND change_kind IN ('A', 'C', 'D')
    WINDOW newest_first AS (
        PARTITION BY record_key ORDER BY coalesce(updated_at, received_at) DESC, entry_id DESC)),
shown AS (
    FROM usable WHERE n_deletes_since = 0 AND flag = 0 AND (first_name <> '' OR last_name <> '')
    QUALIFY age = min(age) OVER (PARTITION BY record_key))
SELECT record_key, shown.entry_id, shown.first_name, shown.last_name,
    CASE WHEN shown.age = 1 THEN 'current' WHEN shown.age > 1 THEN 'earlier' ELSE 'none' END status
FROM usable LEFT JOIN shown USING (record_key) WHERE usable.age = 1 AND usable.change_kind <> 'D'"""


def verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys whose verdict in this extract differs from the previous run's output."""
    previous_verdicts = parse_valid_verdicts(
        read_table(spark, data_dir, "tagged_lines")
    )
    return keys.verdict_changes(
        previous_verdicts, load_screened_extract(spark, data_dir)
    )


VERDICT_CHANGES_SQL = f"""
WITH {sql.TAGGED},
previous AS (
    SELECT payload AS record_key, max(code)::INT AS old_flag FROM tagged
    WHERE tag = 'output' AND payload <> '' AND code IN ('0', '1') GROUP BY payload)
SELECT record_key, old_flag, flag AS new_flag,
    CASE WHEN old_flag IS NULL THEN 'new_key' WHEN flag IS NULL THEN 'gone_key'
         WHEN flag = 1 THEN 'flagged' ELSE 'cleared' END AS effect
FROM previous FULL JOIN ({KEY_VERDICTS_SQL}) USING (record_key)
WHERE old_flag IS DISTINCT FROM flag"""


def verdict_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of clean, flagged and deleted periods per key in the feed."""
    return timelines.build_verdict_history(
        load_repartitioned_feed(spark, data_dir), build_standard_screen(spark, data_dir)
    )


VERDICT_HISTORY_SQL = f"""
WITH states AS (
    SELECT *, if(change_kind = 'D', 'deleted', if(flag = 1, 'flagged', 'clean')) AS state
    FROM ({USABLE_ENTRIES_SQL})),
openings AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER in_order AS opens FROM states
    WINDOW in_order AS (PARTITION BY record_key ORDER BY changed_at, entry_id)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY record_key ORDER BY changed_at, entry_id)
        AS period_no
    FROM openings)
SELECT record_key, period_no, state, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY record_key ORDER BY period_no) AS valid_to,
    count(*) AS n_entries
FROM numbered GROUP BY record_key, period_no, state"""


def evasion_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flagged names that were quickly resubmitted with a small edit and then passed."""
    return timelines.find_evasion_retries(
        load_repartitioned_feed(spark, data_dir), build_standard_screen(spark, data_dir)
    )


EVASION_RETRIES_SQL = f"""
WITH {sql.SCREENED_FEED},
followed AS (
    SELECT *, lead(entries) OVER (PARTITION BY record_key ORDER BY updated_at, entry_id) AS retry
    FROM entries WHERE record_key <> '' AND updated_at IS NOT NULL),
retried AS MATERIALIZED (
    SELECT record_key, entry_id, field_name, norm, retry.entry_id AS retry_entry_id,
        lower(if(field_name = 'first_name', retry.first_name, retry.last_name)) AS retry_norm
    FROM followed
    WHERE flag = 1 AND retry.flag = 0 AND retry.updated_at <= updated_at + INTERVAL 30 MINUTE)
SELECT *, {sql.edit_distance_sql("norm", "retry_norm")}::INT AS distance FROM retried
WHERE retry_norm <> '' AND distance <= 2"""
