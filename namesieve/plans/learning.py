"""Queries that learn from moderator reviews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from namesieve.learning.list_edits import propose_edits
from namesieve.learning.scores import (
    compute_false_positive_scores,
    compute_offence_scores,
)
from namesieve.operators.fields import field_values
from namesieve.plans.inputs import load_feed, build_standard_screen
from namesieve.session import new_scratch_path
from namesieve.sources.tables import read_table

# Reviews at or after this time form the holdout set: used for evaluation, never for training.
CUTOFF = datetime(2025, 3, 25)


def learned_name_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each name is to be offensive, including spellings that no rule covers."""
    names = field_values(load_feed(spark, data_dir))
    reviews = _read_reviews(spark, data_dir)
    return compute_offence_scores(
        names, reviews, CUTOFF, new_scratch_path(spark, "name-model")
    )


def learned_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each flagged name is to be a false positive, to prioritize moderation."""
    names = field_values(load_feed(spark, data_dir))
    reviews = _read_reviews(spark, data_dir)
    screen = build_standard_screen(spark, data_dir)
    output_path = new_scratch_path(spark, "false-alarm-model")
    return compute_false_positive_scores(names, reviews, screen, CUTOFF, output_path)


def learned_list_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose up to 30 word list additions and removals that improve agreement with moderators."""
    screen = build_standard_screen(spark, data_dir)
    output_path = new_scratch_path(spark, "list-edits")
    return propose_edits(
        _read_reviews(spark, data_dir), screen, CUTOFF, max_edits=30, output=output_path
    )


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_reviews")
