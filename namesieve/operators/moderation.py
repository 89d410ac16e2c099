"""Evaluate screening results against moderator labels and sample names for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.terms import term_kind
from namesieve.functions.text import normalize_case
from namesieve.operators.joins import with_shuffle_hint
from namesieve.operators.screen import Screen
from namesieve.session import materialize
from namesieve.settings import NO_REASON


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with a non-empty name and a valid label, normalizing the name as ``norm``."""
    valid_df = reviews.where("name_text != '' AND offensive IN (0, 1)")
    return valid_df.selectExpr(
        f"{normalize_case('name_text')} norm", "review_id", "reviewed_at", "offensive"
    )


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the ``offensive`` label from the latest valid review of each ``norm``."""
    latest_label = "max_by(offensive, struct(reviewed_at, review_id)) AS offensive"
    return filter_valid_reviews(reviews).groupBy("norm").agg(F.expr(latest_label))


def screen_accuracy(labels: DataFrame, screen: Screen) -> DataFrame:
    """Compute precision (``offensive_rate``) and recall (``recall_share``) for each reason."""
    return (
        screen.values(labels)
        .groupBy(F.expr(f"coalesce(reason, '{NO_REASON}') AS reason"))
        .agg(F.count("*").alias("n_norms"), F.sum("offensive").alias("n_offensive"))
        .selectExpr(
            "*",
            "n_offensive / n_norms AS offensive_rate",
            "try_divide(n_offensive, sum(n_offensive) OVER ()) AS recall_share",
        )
    )


def term_false_alarms(labels: DataFrame, screen: Screen) -> DataFrame:
    """Summarize false positives among each term's labelled matches.

    Returns their count, their share of the matches, and the first one in sort order.
    """
    return (
        screen.term_hits(labels)
        .select("term", "norm", "offensive")
        .distinct()
        .groupBy("term", F.expr(f"{term_kind('term')} AS kind"))
        .agg(
            F.count("*").alias("n_reviewed"),
            F.expr("count_if(offensive = 0) AS n_cleared"),
            F.expr("count_if(offensive = 0) / count(*) AS false_alarm_rate"),
            F.expr("min(norm) FILTER (WHERE offensive = 0) AS first_cleared"),
        )
    )


def remove_cleared_variants(variants: DataFrame, labels: DataFrame) -> DataFrame:
    """Remove variants that moderators have labelled as not offensive."""
    cleared_df = labels.where("offensive = 0").selectExpr("norm AS variant")
    return variants.join(with_shuffle_hint(cleared_df), "variant", "left_anti")


def sample_for_review(
    screened_df: DataFrame, reviews: DataFrame, size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` distinct unreviewed norms per reason.

    Selecting the norms with the lowest hashes makes the sample deterministic and lets each task
    shuffle only its local top N. Returns ``reason``, ``draw_no``, ``norm`` and ``pool_size``.
    """
    flagged_df = screened_df.where("flag = 1").select("reason", "norm").distinct()
    reviewed_df = filter_valid_reviews(reviews).select("norm").distinct()
    unreviewed_df = materialize(
        flagged_df.join(with_shuffle_hint(reviewed_df), "norm", "left_anti")
    )
    hash_rank = (
        f"row_number() OVER (PARTITION BY reason ORDER BY xxhash64(norm, {seed}), norm)"
    )
    sample_df = unreviewed_df.selectExpr(
        "reason", f"{hash_rank} AS draw_no", "norm"
    ).where(f"draw_no <= {size}")
    counts_by_reason = unreviewed_df.groupBy("reason").agg(
        F.count("*").alias("pool_size")
    )
    return sample_df.join(F.broadcast(counts_by_reason), "reason")
