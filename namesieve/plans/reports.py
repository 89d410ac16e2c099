"""Queries that aggregate a screened feed into summary reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import reports
from namesieve.operators.detectors import all_detectors
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import (
    load_feed,
    load_screened_feed,
    load_repartitioned_feed,
    build_standard_screen,
)


def flag_rates_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flag rates by source and day, with per-source and overall totals."""
    return reports.flag_rates(reports.daily_counts(load_screened_feed(spark, data_dir)))


FLAG_RATES_BY_SOURCE_SQL = f"""
WITH {sql.SCREENED_FEED}
SELECT CASE grouping(source_code, received_day)
        WHEN 0 THEN 'source_day' WHEN 1 THEN 'source' ELSE 'all' END AS grain,
    source_code, received_day, count(*) AS n_entries, count(reason) AS n_flagged,
    avg(flag) AS flag_rate
FROM (SELECT *, received_at::DATE AS received_day FROM entries)
GROUP BY ROLLUP (source_code, received_day)"""


def flag_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a source's flag rate was at least three times its prior 7-day rate."""
    return reports.flag_rate_spikes(
        reports.daily_counts(load_screened_feed(spark, data_dir))
    )


FLAG_RATE_SPIKES_SQL = f"""
WITH days AS (FROM ({FLAG_RATES_BY_SOURCE_SQL}) WHERE grain = 'source_day')
SELECT day.source_code, day.received_day, day.n_entries, day.n_flagged, day.flag_rate,
    sum(earlier.n_flagged) / sum(earlier.n_entries) AS baseline_rate
FROM days AS day JOIN days AS earlier ON day.source_code IS NOT DISTINCT FROM earlier.source_code
    AND day.received_day - earlier.received_day BETWEEN 1 AND 7
WHERE day.n_flagged >= 5 GROUP BY ALL
HAVING day.n_flagged * sum(earlier.n_entries) >= 3 * sum(earlier.n_flagged) * day.n_entries"""


def detector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four detectors without short-circuiting to show their overlap and unique hits."""
    detections = all_detectors(
        load_repartitioned_feed(spark, data_dir), build_standard_screen(spark, data_dir)
    )
    return reports.detector_overlap(detections)


DETECTOR_OVERLAP_SQL = f"""
WITH {sql.SCREENED_FEED},
ranks AS (
    SELECT entry_id, list(coalesce(rank, 0)) AS ranks
    FROM name_records LEFT JOIN (names JOIN detections USING (norm)) USING (entry_id) GROUP BY ALL)
SELECT 1 IN ranks AS by_symbols, 2 IN ranks AS by_pattern, 3 IN ranks AS by_variant,
    4 IN ranks AS by_leet, count(*) AS n_entries
FROM ranks GROUP BY ALL"""


def top_flagged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's 20 most frequently flagged spellings, to help spot false positives."""
    return reports.top_flagged_names(load_screened_feed(spark, data_dir), n_places=20)


TOP_FLAGGED_NAMES_SQL = f"""
WITH {sql.SCREENED_FEED}
SELECT reason, (row_number() OVER (PARTITION BY reason ORDER BY count(*) DESC, norm))::INT AS place,
    norm, count(*) AS n_entries, count(DISTINCT record_key) AS n_keys
FROM entries WHERE flag = 1 GROUP BY reason, norm QUALIFY place <= 20"""


def approx_distinct_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people and spellings flagged per detector and source."""
    return reports.approx_distinct_flagged(load_screened_feed(spark, data_dir))


def sampled_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's flag rate from a 10% sample, as a check before a full run."""
    screen = build_standard_screen(spark, data_dir)
    return reports.sampled_flag_rates(load_feed(spark, data_dir), screen, fraction=0.1)
