"""Queries that evaluate the screen against moderator labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import moderation
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import load_screened_feed, build_standard_screen
from namesieve.sources.tables import read_table

_MATCHED_LABELS_SQL = f"{sql.expansion_ctes()}, {sql.LATEST_LABELS}, {sql.matching_ctes('standing_labels')}"


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25 flagged, unreviewed spellings per detector."""
    reviews = read_table(spark, data_dir, "name_reviews")
    return moderation.sample_for_review(
        load_screened_feed(spark, data_dir), reviews, size=25
    )


def screen_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's precision and share of recall."""
    return moderation.screen_accuracy(
        _read_latest_labels(spark, data_dir), build_standard_screen(spark, data_dir)
    )


SCREEN_ACCURACY_SQL = f"""
WITH {_MATCHED_LABELS_SQL}
SELECT coalesce(reason, 'NONE') AS reason, count(*) AS n_norms,
    sum(offensive)::BIGINT AS n_offensive, avg(offensive) AS offensive_rate,
    sum(offensive) / nullif(sum(sum(offensive)) OVER (), 0) AS recall_share
FROM standing_labels LEFT JOIN reasons USING (norm) GROUP BY 1"""


def term_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each term's matches are false positives according to moderator labels."""
    return moderation.term_false_alarms(
        _read_latest_labels(spark, data_dir), build_standard_screen(spark, data_dir)
    )


TERM_FALSE_ALARMS_SQL = f"""
WITH {_MATCHED_LABELS_SQL}
SELECT term, kind, count(*) AS n_reviewed, count(*) FILTER (offensive = 0) AS n_cleared,
    n_cleared / n_reviewed AS false_alarm_rate, min(norm) FILTER (offensive = 0) AS first_cleared
FROM (SELECT DISTINCT term, norm FROM hits)
JOIN standing_labels USING (norm) JOIN stems USING (term)
GROUP BY term, kind"""


def _read_latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return moderation.get_latest_labels(read_table(spark, data_dir, "name_reviews"))
