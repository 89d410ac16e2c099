"""Jobs that train a :class:`NameModel`, save it with its holdout metrics, and score all names."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.learning.holdout import (
    area_under_roc,
    report_quality,
    count_review_votes,
)
from namesieve.learning.name_model import NameModel
from namesieve.operators.fields import field_values
from namesieve.operators.screen import Screen
from namesieve.session import materialize, ensure_parallelism

_COUNTS = ("n_names", "yes", "no", "held_yes", "held_no")


def compute_offence_scores(
    names: DataFrame, reviews: DataFrame, cutoff: datetime, output: str
) -> DataFrame:
    """Compute an offensiveness ``score`` for each ``norm`` in ``names`` and ``reviews``.

    ``n_train`` is the number of reviews of that ``norm`` used for training.
    """
    norm_counts = materialize(_aggregate_norm_counts(names, reviews, cutoff))
    scored = _train(norm_counts, "yes", "no", output).score(
        ensure_parallelism(norm_counts)
    )
    return scored.selectExpr("norm", "yes + no AS n_train", "score")


def compute_false_positive_scores(
    names: DataFrame, reviews: DataFrame, screen: Screen, cutoff: datetime, output: str
) -> DataFrame:
    """Compute a false positive ``score`` per flagged ``norm``, with its reason and ``n_names``."""
    screened = screen.values(_aggregate_norm_counts(names, reviews, cutoff))
    flagged = materialize(screened.where("reason IS NOT NULL"))
    scored = _train(flagged, "no", "yes", output).score(flagged)
    return scored.select("norm", "reason", "n_names", "score")


def _aggregate_norm_counts(
    names: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Count occurrences and votes per ``norm``, including those seen only in unlabeled reviews."""
    combined = (
        names.selectExpr("norm", "1L AS n_names")
        .unionByName(field_values(reviews, ["name_text"]), allowMissingColumns=True)
        .unionByName(count_review_votes(reviews, cutoff), allowMissingColumns=True)
    )
    return combined.groupBy("norm").agg(
        *(F.expr(f"coalesce(sum({col}), 0) AS {col}") for col in _COUNTS)
    )


def _train(
    norm_counts: DataFrame, positive_col: str, negative_col: str, output: str
) -> NameModel:
    """Fit a model, save it to ``output/model``, and report its ROC AUC on the holdout set."""
    model = NameModel.fit(norm_counts.where("yes + no > 0"), positive_col, negative_col)
    model.save(f"{output}/model")
    holdout_scores = model.score(norm_counts.where("held_yes + held_no > 0"))
    auc = area_under_roc(holdout_scores, f"held_{positive_col}", f"held_{negative_col}")
    report_quality(norm_counts.sparkSession, output, area_under_roc=auc)
    return model
