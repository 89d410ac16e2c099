"""Time-based train/holdout splitting of reviews and evaluation on the holdout set."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.operators.moderation import filter_valid_reviews
from namesieve.sources.folders import write_report

log = logging.getLogger(__name__)

_SCORE_STEPS = 10_000


def count_review_votes(reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Count the offensive (``yes``) and not offensive (``no``) votes per ``norm``.

    Reviews at or after ``cutoff`` are counted separately, in ``held_yes`` and ``held_no``.
    """
    is_training = f"reviewed_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    vote_conditions = {
        "yes": f"{is_training} AND offensive = 1",
        "no": f"{is_training} AND offensive = 0",
        "held_yes": f"NOT {is_training} AND offensive = 1",
        "held_no": f"NOT {is_training} AND offensive = 0",
    }
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in vote_conditions.items()
    )
    return filter_valid_reviews(reviews).groupBy("norm").agg(*counts)


def area_under_roc(
    scored: DataFrame, positive_col: str, negative_col: str
) -> float | None:
    """Approximate the ROC AUC from scores truncated to four decimal places.

    The two columns hold each row's example counts. Returns None if either class is absent.
    """
    score_bins = (
        scored.groupBy(F.expr(f"floor(score * {_SCORE_STEPS}) AS step"))
        .agg(F.sum(positive_col), F.sum(negative_col))
        .collect()
    )
    u_statistic = n_positives = n_negatives = 0
    for _, bin_positives, bin_negatives in sorted(score_bins):
        u_statistic += bin_positives * (n_negatives + bin_negatives / 2)
        n_positives = n_positives + bin_positives
        n_negatives = n_negatives + bin_negatives
    return (
        u_statistic / (n_positives * n_negatives)
        if n_positives and n_negatives
        else None
    )


def report_quality(spark: SparkSession, output: str, **metrics: float | None) -> None:
    """Log the figures, and keep them in ``output/quality.json``."""
    log.info("Quality on the held-out reviews: %s", metrics)
    write_report(spark, f"{output}/quality.json", metrics)
