"""Measure and tune recall against a brute-force search for a bounded sample of queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import to_matrix
from namesieve.llm.search.index import (
    VectorIndex,
    build_index,
    sample_vectors,
    count_by_dimension,
    filter_valid_vectors,
)
from namesieve.llm.search.neighbours import (
    SearchConfig,
    top_k_per_query,
    nearest_neighbours,
)
from namesieve.llm.search.scan import RESULT_SCHEMA, TopKCandidates, inner_products
from namesieve.sources.folders import store_scratch

# Conservative bound on matmul rounding error, relative to the product of the two vectors' norms.
_SCORE_TOLERANCE = 1e-12


class GroundTruth(NamedTuple):
    """Sampled queries and their exact ``neighbours``, in the ``nearest_neighbours`` schema."""

    query_ids: np.ndarray
    vectors: np.ndarray
    neighbours: DataFrame


def search_table(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Index a table, tune the probe count for the target recall, and run ``nearest_neighbours``.

    The inner product is undefined for vectors of different dimensions, so each dimension is indexed
    and searched separately. Rows are otherwise validated as in ``build_index``.
    """
    vectors, valid_queries = (
        filter_valid_vectors(df, vec_id, vector) for df in (embeddings, queries)
    )
    results = []
    for dimensions in count_by_dimension(valid_queries) or [1]:
        index = build_index(
            vectors.where(F.size("vector") == dimensions), vector="vector"
        )
        n_probes = probes_for_recall(
            index,
            compute_ground_truth(index, valid_queries, k, vector="vector"),
            recall,
        )
        results.append(
            nearest_neighbours(
                index, valid_queries, SearchConfig(k, n_probes), vector="vector"
            )
        )
    return reduce(DataFrame.union, results)


def compute_ground_truth(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    n_queries: int = 256,
    seed: int = 0,
) -> GroundTruth:
    """Find exact neighbours for up to ``n_queries`` hash-sampled queries in one index scan."""
    dimensions = index.codebook.dimensions
    valid_queries = filter_valid_vectors(queries, vec_id, vector).where(
        F.size("vector") == dimensions
    )
    query_ids, vectors = sample_vectors(
        valid_queries.distinct(), dimensions, n_queries, seed
    )
    search = partial(_exact_search, query_ids, vectors, k)
    results = index.rows.select("vec_id", "vector").mapInArrow(search, RESULT_SCHEMA)
    return GroundTruth(
        query_ids, vectors, store_scratch(top_k_per_query(results, k), "ground-truth")
    )


def probes_for_recall(
    index: VectorIndex, ground_truth: GroundTruth, recall: float
) -> int:
    """Return the minimum probe count that covers a ``recall`` fraction of the true neighbours.

    Clustered data needs only a few lists probed; unclustered data needs most of them.
    """
    # Safe to broadcast and collect: the ground truth has at most ``n_queries * k`` rows.
    neighbour_lists = index.rows.join(
        F.broadcast(ground_truth.neighbours), "vec_id"
    ).select("query_id", "list_id")
    if not (pairs := neighbour_lists.groupBy("query_id", "list_id").count().collect()):
        return 1
    query_ids, list_ids, counts = np.array(pairs).T
    required_probes = np.zeros(len(pairs), np.int64)
    for query_id, unit_vector in zip(
        ground_truth.query_ids, index.codebook.directions(ground_truth.vectors)
    ):
        ranks = np.argsort(np.argsort(-index.codebook.affinities(unit_vector))) + 1
        required_probes[query_ids == query_id] = ranks[list_ids[query_ids == query_id]]
    return int(
        np.quantile(required_probes, recall, weights=counts, method="inverted_cdf")
    )


def measure_recall(ground_truth: GroundTruth, results: DataFrame) -> float:
    """Return the fraction of true neighbours in ``results``, or 1 if the ground truth is empty."""
    pairs = F.broadcast(ground_truth.neighbours.select("query_id", "vec_id"))
    n_true = pairs.count()
    n_found = results.join(pairs, pairs.columns, "left_semi").count()
    return n_found / n_true if n_true else 1.0


def _exact_search(
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    top_k = TopKCandidates(len(query_ids), k)
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = to_matrix(batch["vector"]).astype(np.float64)
        is_not_self = query_ids[:, None] != ids
        scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
        kth_scores = np.sort(scores, axis=1)[:, -min(k, len(ids))]
        tolerance = (
            _SCORE_TOLERANCE
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(vectors, axis=1).max()
        )
        query_idx, candidate_idx = np.nonzero(
            is_not_self & (scores >= (kth_scores - tolerance)[:, None])
        )
        top_k.offer(
            query_idx,
            ids[candidate_idx],
            inner_products(queries, query_idx, vectors, candidate_idx),
        )
    yield from top_k.table(query_ids).to_batches()
