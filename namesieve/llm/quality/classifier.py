"""A document quality classifier: a factorisation machine over words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import flatten_lists, list_array
from namesieve.llm.columns import named, text_or_empty
from namesieve.llm.quality.features import (
    N_FEATURES,
    N_STATISTICS,
    extract_text_features,
)
from namesieve.llm.quality.machine import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    train,
)
from namesieve.llm.workers import prepare_workers

# Statistics are clipped to this many standard deviations from the mean.
_MAX_DEVIATIONS = 4
_MIN_STDDEV = 0.02


class FeatureScaling(NamedTuple):
    """The mean and standard deviation of each statistic over the training examples."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, rows: SparseRows) -> FeatureScaling:
        statistics = rows.values[rows.features < N_STATISTICS].reshape(-1, N_STATISTICS)
        if not len(statistics):
            return cls(np.zeros(N_STATISTICS), np.ones(N_STATISTICS))
        return cls(
            statistics.mean(axis=0), np.maximum(statistics.std(axis=0), _MIN_STDDEV)
        )

    def apply(self, rows: SparseRows) -> SparseRows:
        values = rows.values.astype(np.float64)
        is_statistic = rows.features < N_STATISTICS
        z_scores = (
            values[is_statistic].reshape(-1, N_STATISTICS) - self.means
        ) / self.deviations
        values[is_statistic] = np.clip(z_scores / _MAX_DEVIATIONS, -1, 1).ravel()
        return rows._replace(values=values)


class QualityModel(NamedTuple):
    """A fitted classifier (about 2 MB) and the SQL expressions for its metadata features."""

    machine: FactorisationMachine
    scaling: FeatureScaling
    metadata: tuple[str, ...]
    n_examples: int


def fit_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 10_000,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier on the documents labelled 1 (good) or 0 in ``labels_df``.

    ``metadata`` lists SQL expressions over the documents, such as column names, to use as
    categorical features; null is its own category. At most ``max_examples`` labelled documents are
    sampled by ID hash, so the model doesn't depend on input partitioning. Only the sampled IDs are
    broadcast, and only their features are collected to the driver.

    Labels other than 0 or 1, or with a null or unmatched ID, are ignored. Identical labels for an
    ID are deduplicated and conflicting ones are both kept. With no examples, every score is 0.5.
    """
    prepare_workers(documents_df.sparkSession)
    sample_hash = F.xxhash64(F.lit(training.seed), "doc_id")
    sampled_labels_df = (
        labels_df.select(
            named(id_col).alias("doc_id"), named(label_col).cast("int").alias("label")
        )
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .distinct()
        .orderBy(sample_hash, "label")
        .limit(max_examples)
    )
    inputs_df = documents_df.select(
        named(id_col).alias("doc_id"),
        named(text_col).alias("text"),
        _hashes(metadata).alias("metadata"),
    )
    examples = (
        inputs_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .select(
            F.xxhash64(sample_hash, "text", "metadata", "label").alias("draw"),
            text_or_empty("text").alias("text"),
            "metadata",
            "label",
        )
        .mapInArrow(
            _featurize_examples,
            "draw long, label int, features array<int>, values array<float>",
        )
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    rows = SparseRows(
        flatten_lists(examples["features"])[0], *flatten_lists(examples["values"])
    )
    scaling = FeatureScaling.fit(rows)
    model = train(
        scaling.apply(rows), examples["label"].to_numpy(), N_FEATURES, training
    )
    return QualityModel(model, scaling, tuple(metadata), len(examples))


def score_quality(
    documents_df: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability that a document is good. Requires no shuffle.

    Texts are not truncated, and null text is treated as empty. Rows are scored independently, so
    duplicates get the same score. Empty input produces empty output.
    """
    prepare_workers(documents_df.sparkSession)
    return documents_df.withColumn("score", _score(model, text_col))


def drop_low_scores(
    documents_df: DataFrame,
    model: QualityModel,
    min_score: float,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents, unchanged, that :func:`score_quality` scores at least ``min_score``."""
    prepare_workers(documents_df.sparkSession)
    return documents_df.where(_score(model, text_col) >= min_score)


def _score(model: QualityModel, text_col: str) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        rows = model.scaling.apply(extract_text_features(texts, metadata))
        return pa.array(model.machine.probabilities(rows))

    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on the score.
    return score.asNondeterministic()(text_or_empty(text_col), _hashes(model.metadata))


def _hashes(metadata: Sequence[str]) -> Column:
    values = [F.expr(expression).cast("string") for expression in metadata]
    hashes = [F.xxhash64(F.lit(i), value) for i, value in enumerate(values)]
    return F.array(*hashes).cast("array<bigint>")


def _featurize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, values, offsets = extract_text_features(
            batch["text"], batch["metadata"]
        )
        yield (
            batch.select(["draw", "label"])
            .append_column("features", list_array(features, offsets))
            .append_column("values", list_array(values, offsets))
        )
