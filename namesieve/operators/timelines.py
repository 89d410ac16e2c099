"""Per-key record history, derived from a change feed and its verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import identifier, quote
from namesieve.functions.text import normalize_case
from namesieve.operators.joins import with_shuffle_hint
from namesieve.operators.ordered import runs, with_next_value
from namesieve.operators.screen import Screen
from namesieve.settings import NAME_COLUMNS

# An entry applies to a person's record only if it has a key and is an add, change or delete.
IS_VALID_CHANGE = "coalesce(record_key != '' AND change_kind IN ('A', 'C', 'D'), false)"
_CHANGED_AT = "coalesce(updated_at, received_at) AS changed_at"


def build_verdict_updates(screened: DataFrame) -> DataFrame:
    """Convert valid entries to per-key verdict updates, with ``changed_at`` and ``deleted``."""
    return screened.where(IS_VALID_CHANGE).selectExpr(
        "record_key",
        "entry_id",
        _CHANGED_AT,
        "flag",
        "reason",
        "change_kind = 'D' AS deleted",
    )


def build_verdict_history(feed: DataFrame, screen: Screen) -> DataFrame:
    """Return numbered validity periods for each key's ``state``: clean, flagged or deleted."""
    state_expr = (
        "CASE WHEN deleted THEN 'deleted' WHEN flag = 1 THEN 'flagged' ELSE 'clean' END"
    )
    entries = build_verdict_updates(screen.records(feed)).selectExpr(
        "record_key", "changed_at", "entry_id", f"{state_expr} AS state"
    )
    sort_keys = feed.where(IS_VALID_CHANGE).selectExpr(
        "record_key", _CHANGED_AT, "entry_id"
    )
    return runs(
        entries, "record_key", ["changed_at", "entry_id"], "state", sort_keys
    ).selectExpr(
        "record_key",
        "run_no AS period_no",
        "state",
        "start AS valid_from",
        "next_start AS valid_to",
        "n_rows AS n_entries",
    )


def get_latest_clean_names(screened: DataFrame) -> DataFrame:
    """Return the names from each non-deleted key's latest clean entry since its last delete.

    Entries with no name are ignored. ``status`` is ``current`` if that entry is the key's latest,
    ``earlier`` if it is an older one, and ``none``, with null names, if there is no such entry.
    """
    sort_key = f"struct({_CHANGED_AT}, entry_id)"
    names_struct = f"struct({sort_key} AS at, first_name, last_name)"
    is_clean = (
        "change_kind != 'D' AND flag = 0 AND (first_name != '' OR last_name != '')"
    )
    latest = (
        screened.where(IS_VALID_CHANGE)
        .groupBy("record_key")
        .agg(
            F.expr(f"max({sort_key}) AS changed"),
            F.expr(f"max({sort_key}) FILTER (WHERE change_kind = 'D') AS deleted"),
            F.expr(f"max({names_struct}) FILTER (WHERE {is_clean}) AS clean"),
        )
    )
    status_cases = (
        "CASE WHEN shown IS NULL THEN 'none' WHEN shown.at = changed THEN 'current'"
    )
    return (
        latest.where("changed IS DISTINCT FROM deleted")
        .selectExpr("*", "if(deleted > clean.at, NULL, clean) AS shown")
        .selectExpr(
            *("record_key", "shown.at.entry_id", "shown.first_name", "shown.last_name"),
            f"{status_cases} ELSE 'earlier' END AS status",
        )
    )


def find_evasion_retries(
    feed: DataFrame,
    screen: Screen,
    max_minutes: int = 30,
    max_distance: int = 2,
    columns: Sequence[str] = NAME_COLUMNS,
) -> DataFrame:
    """Find flagged entries whose key's next entry passes with a similar value in the same field.

    The retry must occur within ``max_minutes`` and have an edit distance of at most ``max_distance``.
    """
    fields = [identifier(column) for column in columns]
    timestamped = feed.where("record_key != '' AND updated_at IS NOT NULL")
    order_by = ["updated_at", "entry_id"]
    is_flagged = "field_name IS NOT NULL"
    screened = screen.records(timestamped, columns)
    entries = screened.selectExpr(
        "record_key", *order_by, "field_name", "norm", *fields
    )
    clean_entry = f"if(field_name IS NULL, struct(entry_id, updated_at, {', '.join(fields)}), NULL)"
    with_next = with_next_value(
        entries,
        "record_key",
        order_by,
        clean_entry,
        is_flagged,
        has_copies=True,
        places=timestamped,
    )
    cases = " ".join(
        f"WHEN {quote(name)} THEN next.{identifier(name)}" for name in columns
    )
    return (
        with_next.where(
            f"next.updated_at <= updated_at + INTERVAL {max_minutes} MINUTES"
        )
        .selectExpr(
            *("record_key", "entry_id", "field_name", "norm"),
            "next.entry_id AS retry_entry_id",
            f"{normalize_case(f'CASE field_name {cases} END')} AS retry_norm",
        )
        .selectExpr("*", f"levenshtein(norm, retry_norm, {max_distance}) AS distance")
        .where("retry_norm != '' AND distance >= 0")
    )


def filter_flagged_attempts(screened: DataFrame) -> DataFrame:
    """Return the flagged entries that have a record key and an update timestamp."""
    attempts = screened.where(
        "flag = 1 AND record_key != '' AND updated_at IS NOT NULL"
    )
    return attempts.select("entry_id", "record_key", "updated_at", "norm")


def sessionize_attempts(attempts: DataFrame, gap_minutes: int) -> DataFrame:
    """Group each key's distinct attempts into sessions, split at gaps longer than ``gap_minutes``.

    Returns ``first_at``, ``last_at``, ``n_entries`` and ``n_spellings``. Time is bucketed by the
    gap length, so all attempts in a bucket share a session and are aggregated before windowing.
    Even for a hot key, the window then processes at most one row per bucket.
    """
    since_epoch = "updated_at - TIMESTAMP_NTZ '0001-01-01 00:00:00'"
    bucket_expr = f"({since_epoch}) DIV INTERVAL {gap_minutes} MINUTES"
    spellings = attempts.groupBy(
        "record_key", F.expr(f"{bucket_expr} AS slot"), "norm"
    ).agg(
        F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"),
        F.count("*").alias("n_entries"),
    )
    time_range_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    bucket_window = "OVER (PARTITION BY record_key ORDER BY slot)"
    is_session_start = (
        f"first_at > lag(last_at) {bucket_window} + INTERVAL {gap_minutes} MINUTES"
    )
    bucket_keys = ["record_key", "slot"]
    bucket_sessions = (
        spellings.groupBy(*bucket_keys)
        .agg(*time_range_aggs)
        .selectExpr(*bucket_keys, f"{is_session_start} AS opens")
        .selectExpr(*bucket_keys, f"count_if(opens) {bucket_window} AS burst_no")
    )
    count_aggs = [
        F.sum("n_entries").alias("n_entries"),
        F.count_distinct("norm").alias("n_spellings"),
    ]
    return (
        spellings.join(with_shuffle_hint(bucket_sessions), bucket_keys)
        .groupBy("record_key", "burst_no")
        .agg(*time_range_aggs, *count_aggs)
        .drop("burst_no")
    )
