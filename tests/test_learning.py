"""Tests that training generalizes to held-out reviews without leaking their labels."""

import json

import pytest

from namesieve.learning.holdout import area_under_roc
from namesieve.learning.list_edits import propose_edits
from namesieve.learning.name_model import NameModel
from namesieve.learning.scores import compute_offence_scores
from namesieve.plans import learning
from namesieve.plans import shared_sql as sql
from namesieve.sources.tables import SCHEMAS
from tests.brute_force import ReferenceScreen
from tests.support import to_multiset, column, run_duckdb, timestamp_at_minute, table


@pytest.fixture(scope="module")
def held_out(medium_data):
    """Return the (norm, offensive) pairs reviewed at or after the training cutoff."""
    statement = f"""
        SELECT lower(name_text), offensive FROM name_reviews
        WHERE name_text <> '' AND offensive IN (0, 1) AND reviewed_at >= '{learning.CUTOFF}'"""
    return run_duckdb(medium_data, statement).fetchall()


def compute_auc(scores, examples, positive):
    positive_scores = [scores[norm] for norm, label in examples if label == positive]
    negative_scores = [scores[norm] for norm, label in examples if label != positive]
    return sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    ) / (len(positive_scores) * len(negative_scores))


def make_reviews_df(spark, *reviews):
    """Build a name_reviews DataFrame from (name, minute, offensive) tuples."""
    rows = [
        (i, name, timestamp_at_minute(minute), label)
        for i, (name, minute, label) in enumerate(reviews)
    ]
    return table(spark, SCHEMAS["name_reviews"], rows)


def test_name_scores_meet_auc_threshold_on_held_out_reviews(
    spark, medium_data, held_out
):
    scored_df = learning.learned_name_scores(spark, medium_data)
    scores = dict(scored_df.select("norm", "score").collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert compute_auc(scores, held_out, positive=1) >= 0.9


def test_false_positive_scores_meet_auc_threshold_on_held_out_reviews(
    spark, medium_data, held_out
):
    scored_df = learning.learned_false_alarms(spark, medium_data)
    scores = dict(scored_df.select("norm", "score").collect())
    flagged = [(norm, label) for norm, label in held_out if norm in scores]
    assert len(flagged) > 100
    assert compute_auc(scores, flagged, positive=0) >= 0.9


def test_list_edits_reduce_held_out_disagreements(spark, medium_data, held_out):
    statement = f"SELECT term FROM {sql.terms_sql('word_list')}"
    current_terms = {term for (term,) in run_duckdb(medium_data, statement).fetchall()}
    edits = dict(learning.learned_list_edits(spark, medium_data).collect())
    assert len(edits) <= 30
    assert all(
        (term in current_terms) == (action == "remove")
        for term, action in edits.items()
    )

    def count_disagreements(terms):
        screen = ReferenceScreen(terms)
        return sum(
            (screen.reason(norm) is not None) != label for norm, label in held_out
        )

    assert count_disagreements(current_terms ^ set(edits)) <= 0.8 * count_disagreements(
        current_terms
    )


def test_edits_are_learned_from_training_reviews_and_evaluated_on_holdout(
    spark, screen, tmp_path
):
    train_reviews = [("Gizmondo", 0, 0), ("Flange", 0, 1), ("bolt", 0, 1)] * 2 + [
        ("slip", 0, 1)
    ]
    holdout_reviews = [("gizmondi", 9, 0), ("fl*nge", 9, 1), ("?????", 9, 0)] + [
        ("bolt", 9, 0)
    ] * 5
    edits_df = propose_edits(
        make_reviews_df(spark, *train_reviews, *holdout_reviews),
        screen,
        timestamp_at_minute(9),
        5,
        str(tmp_path),
    )
    assert dict(edits_df.collect()) == {"gizmo.*": "remove", "flange": "add"}
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics == {"disagreements_before": 8, "disagreements_after": 6}


def test_scores_ignore_holdout_labels_and_match_saved_model(spark, tmp_path):
    names_df = column(spark, "norm", ["zorgle", "annie", "🙂", "x" * 5000])

    def train_and_score(holdout_label):
        train_reviews = [
            ("Zorg", 0, 1),
            ("anna", 0, 0),
            ("unanswered", 0, None),
            (None, 0, 1),
        ]
        reviews_df = make_reviews_df(
            spark, *train_reviews, ("zorgle", 9, holdout_label)
        )
        return compute_offence_scores(
            names_df,
            reviews_df,
            timestamp_at_minute(9),
            str(tmp_path / str(holdout_label)),
        )

    scored_df = train_and_score(0)
    assert to_multiset(scored_df) == to_multiset(train_and_score(1))
    by_norm = {row.norm: row for row in scored_df.collect()}
    assert by_norm["zorgle"].score > 0.5 > by_norm["annie"].score
    assert (by_norm["zorg"].n_train, by_norm["unanswered"].n_train) == (1, 0)

    loaded_model = NameModel.load(str(tmp_path / "0" / "model"))
    assert to_multiset(loaded_model.score(scored_df.select("norm"))) == to_multiset(
        scored_df.select("norm", "score")
    )


def test_score_defaults_to_one_half_without_reviews(spark, tmp_path):
    names_df = column(spark, "norm", ["anna"])
    scored_df = compute_offence_scores(
        names_df, make_reviews_df(spark), timestamp_at_minute(0), str(tmp_path)
    )
    assert to_multiset(scored_df) == to_multiset([("anna", 0, 0.5)])


def test_area_under_roc_gives_ties_half_weight(spark):
    scored_df = table(
        spark, "score double, yes int, no int", [(0.1, 0, 2), (0.5, 1, 2), (0.9, 1, 0)]
    )
    assert area_under_roc(scored_df, "yes", "no") == 7 / 8
