"""Tests for the factorisation machine and quality scoring of held-out documents."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from namesieve.llm.quality.classifier import (
    drop_low_scores,
    fit_quality_model,
    score_quality,
)
from namesieve.llm.quality.features import extract_text_features
from namesieve.llm.quality.machine import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    train,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

FAST_TRAINING = TrainingConfig(n_steps=150)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_sum_of_squares_formula_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(9, 4))
    row = {1: 0.5, 4: -2.0, 5: 1.0, 8: 0.25}
    expected = sum(weights[i] * x for i, x in row.items())
    expected += sum(
        factors[i] @ factors[j] * row[i] * row[j] for i, j in combinations(row, 2)
    )
    rows = SparseRows(
        np.array(list(row)), np.array(list(row.values())), np.array([0, 4])
    )
    assert FactorisationMachine(weights, factors).logits(rows)[0] == pytest.approx(
        [expected]
    )


def test_batch_features_match_per_document_reference():
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS] + [
        "A a\nA a\n\n#1 (b)!",
        "b",
    ]
    metadata = [[-7 * i, 1024, 0][:i] for i in range(len(texts))]
    rows = extract_text_features(pa.array(texts), pa.array(metadata))
    for i, (text, hashes) in enumerate(zip(texts, metadata, strict=True)):
        row = rows.take(np.array([i]))
        actual = dict(zip(row.features.tolist(), row.values.tolist(), strict=True))
        assert actual == pytest.approx(
            brute_force.extract_quality_features(text, hashes), abs=1e-5
        )


def test_factorisation_machine_learns_xor():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    xor_labels = np.array([0, 1, 1, 0])
    model = train(rows, xor_labels, 4, FAST_TRAINING)
    assert model.probabilities(rows) == pytest.approx(xor_labels, abs=0.05)


def test_learns_word_and_metadata_features_from_bounded_sample(spark):
    def make_row(n):
        marker_words = "zorblax quindle " if n % 4 == 0 else "fribble morvane "
        return n, marker_words + generate_text(30, n), "mill" if n % 4 == 1 else None

    df = spark.createDataFrame(
        map(make_row, range(800)), "doc_id long, text string, site string"
    )
    labels_df = make_labels_df(spark, [(n, int(n % 4 > 1)) for n in range(600)])
    model = fit_quality_model(df, labels_df, metadata=["site"], max_examples=400)
    assert model.n_examples == 400
    holdout_rows = score_quality(df.where("doc_id >= 600"), model).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 4 > 1) for row in holdout_rows])
        >= 0.95
    )


def test_fits_and_scores_edge_case_rows_regardless_of_partitioning(
    spark, odd_documents
):
    labels = [
        (1, 0),
        (2, 0),
        (6, 1),
        (6, 1),
        (7, 0),
        (8, 0),
        (11, 1),
        (11, 0),
        (12, 1),
        (13, 1),
    ]
    labels = make_labels_df(spark, [*labels, (9, None), (4, 7), (None, 1), (99, 0)])
    df = add_conflicting_columns(
        odd_documents, "label", "quality", "metadata", "draw", "score"
    )
    model = fit_quality_model(
        df, add_conflicting_columns(labels, "text", "label"), training=FAST_TRAINING
    )
    assert model.n_examples == 11
    repartitioned_model = fit_quality_model(
        df.repartition(5), labels.repartition(2), training=FAST_TRAINING
    )
    assert np.array_equal(repartitioned_model.machine.factors, model.machine.factors)

    scored_rows = score_quality(df, model).collect()
    scores = {(row.text or "", row.score) for row in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) and len(scores) == len(
        dict(scores)
    )
    assert all(0 <= score <= 1 for _, score in scores)
    filtered_df = drop_low_scores(df, model, 0.7)
    assert filtered_df.count() == sum(row.score >= 0.7 for row in scored_rows) > 0
    assert_conflicting_columns_preserved(filtered_df, "score", "label")


def test_scores_default_to_one_half_without_training_examples(spark, odd_documents):
    model = fit_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert {row.score for row in score_quality(odd_documents, model).collect()} == {0.5}
    assert score_quality(make_documents_df(spark, []), model).collect() == []
