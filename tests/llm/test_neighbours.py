"""Tests for the vector index and its adaptive scan, checked against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from namesieve.llm.arrays import from_matrix
from namesieve.llm.search import neighbours
from namesieve.llm.search.codebook import fit_codebook
from namesieve.llm.search.index import build_index
from namesieve.llm.search.neighbours import SearchConfig, nearest_neighbours
from namesieve.llm.search.recall import (
    compute_ground_truth,
    measure_recall,
    probes_for_recall,
    search_table,
)
from namesieve.llm.search.scan import (
    DimensionScan,
    VectorBatch,
    compute_pruning_thresholds,
)
from tests.llm import brute_force
from tests.llm.support import add_conflicting_columns


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<float>"
    ).coalesce(3)


@pytest.fixture(scope="module")
def vectors():
    """Return clustered vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(25, 40))[rng.integers(25, size=3000)]
    matrix += rng.normal(size=(3000, 40)) / 3
    matrix *= rng.uniform(0.7, 1.4, size=(3000, 1))
    matrix[::3] = matrix[0]
    return dict(enumerate(matrix.astype(np.float32).tolist()))


@pytest.fixture(scope="module")
def index(spark, vectors):
    return build_index(make_embeddings_df(spark, vectors.items()), fit_rows=1000)


@pytest.fixture(scope="module")
def queries(spark, vectors):
    return make_embeddings_df(spark, list(vectors.items())[::20])


def test_search_is_exact_when_probing_all_lists_at_zero_significance(
    index, queries, vectors
):
    config = SearchConfig(
        k=10, n_probes=999, significance=0, segment_rows=400, block_queries=60
    )
    actual = nearest_neighbours(index, queries, config).collect()
    assert sorted(map(tuple, actual)) == list(
        brute_force.find_nearest_neighbours(vectors, range(0, 3000, 20), 10)
    )


def test_probe_count_tuned_on_sample_generalises_to_all_queries(
    index, queries, vectors
):
    n_probes = probes_for_recall(
        index, compute_ground_truth(index, queries, 10, n_queries=50), 0.97
    )
    assert n_probes < len(index.list_sizes) / 4
    result_df = nearest_neighbours(
        index, queries, SearchConfig(10, n_probes, segment_rows=400)
    )
    ground_truth = compute_ground_truth(index, queries, 10)
    expected = list(
        brute_force.find_nearest_neighbours(vectors, range(0, 3000, 20), 10)
    )
    assert sorted(map(tuple, ground_truth.neighbours.collect())) == expected
    assert measure_recall(ground_truth, result_df) >= 0.9 and result_df.count() == len(
        expected
    )


def test_all_rows_are_indexed_and_oversized_list_is_split(index):
    assert index.list_sizes.sum() == 3000 and index.list_sizes.max() >= 1000
    segment_counts = (
        neighbours._assign_segments(index, 200).groupBy("segment").count().collect()
    )
    assert max(row["count"] for row in segment_counts) < 260


def test_scan_prunes_most_candidates_early_with_high_recall():
    matrix = np.random.default_rng(1).normal(size=(4000, 64))
    codebook = fit_codebook(matrix, 1, seed=0)
    batch = VectorBatch(
        pa.table({"vec_id": range(4000), "vector": from_matrix(matrix)}), codebook
    )
    query_indices = np.arange(50)
    candidate_indices = np.arange(50, 4000)
    scores = matrix[query_indices] @ matrix.T
    kth_best_scores = np.sort(scores[:, candidate_indices], axis=1)[:, -10]
    three_block_scan = DimensionScan(
        codebook, 10, compute_pruning_thresholds(64, 0.002)[:3]
    )
    unpruned = three_block_scan.survivors(
        batch, query_indices, batch, candidate_indices, kth_best_scores
    )
    assert len(unpruned[0]) < 0.2 * 50 * 3950
    assert (scores[unpruned] >= kth_best_scores[unpruned[0]]).sum() >= 0.99 * 500


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [-2.0, 0.0],
        2: [0.5, 3.0],
        3: [0.5, -3.0],
        -20: [2.0**120, 1.0],
    }
    edge_cases = [
        (20, None),
        (40, [0.0, 0.0]),
        (60, [1.0, None]),
        (80, [math.nan, 1.0]),
        (7, []),
    ]
    edge_cases += [
        (100, [-math.inf, 1.0]),
        (120, [1.0, 1.0, 1.0]),
        (None, [9.0, 9.0]),
        (0, valid_vectors[0]),
    ]
    df = add_conflicting_columns(
        make_embeddings_df(spark, [*valid_vectors.items(), *edge_cases]),
        "vector",
        "score",
        "segment",
    )
    actual = search_table(df, df.where("vec_id % 20 = 0"), 20, 0.97).collect()
    assert sorted(map(tuple, actual)) == list(
        brute_force.find_nearest_neighbours(valid_vectors, [-20, 0], 20)
    )


def test_mixed_dimensions_are_searched_separately_and_rejected_by_build_index(spark):
    vectors_2d = {n: [float(n), 1.0] for n in range(6)}
    vectors_3d = {n: [1.0, -1.0, float(n)] for n in range(6, 9)}
    df = make_embeddings_df(spark, (vectors_2d | vectors_3d).items())
    actual = search_table(df, df.where("vec_id % 4 = 0"), 20, 0.97).collect()
    expected = [
        *brute_force.find_nearest_neighbours(vectors_2d, [0, 4], 20),
        *brute_force.find_nearest_neighbours(vectors_3d, [8], 20),
    ]
    assert sorted(map(tuple, actual)) == expected
    with pytest.raises(ValueError, match="{2: 6, 3: 3}"):
        build_index(df)


def test_scales_to_many_lists_and_queries_without_replicating_index(spark):
    components = ", ".join(f"float(randn({seed}))" for seed in range(0, 160, 10))
    vectors_df = spark.range(200_000).selectExpr(
        "id AS vec_id", f"array({components}) AS vector"
    )
    index = build_index(vectors_df, vector="vector", n_lists=3000)
    assert 2900 < len(index.list_sizes) < 3100 and index.list_sizes.sum() == 200_000
    tiles_df = neighbours._assign_tiles(
        index, vectors_df.where("vec_id % 20 = 0"), SearchConfig(20, 300)
    )
    assert 200_000 <= tiles_df.where("probes IS NULL").count() < 250_000


def test_skewed_queries_are_distributed_across_segment_replicas(spark, index, vectors):
    skewed_df = make_embeddings_df(spark, [(n, vectors[1]) for n in range(2000)]).toDF(
        "vec_id", "vector"
    )
    tiles_df = neighbours._assign_tiles(
        index, skewed_df, SearchConfig(5, 1, segment_rows=100, block_queries=50)
    )
    query_counts = (
        tiles_df.where("probes IS NOT NULL").groupBy("tile").count().collect()
    )
    assert max(row["count"] for row in query_counts) < 500
    assert tiles_df.where("probes IS NULL").count() < 2 * 3000


def test_probes_more_lists_until_there_are_enough_candidates(index, queries):
    assert (
        nearest_neighbours(index, queries, SearchConfig(k=150, n_probes=1)).count()
        == 150 * 150
    )


def test_empty_table_has_no_neighbours(spark):
    index = build_index(make_embeddings_df(spark, []))
    query_df = make_embeddings_df(spark, [(1, [1.0])])
    assert probes_for_recall(index, compute_ground_truth(index, query_df, 5), 0.9) == 1
    assert nearest_neighbours(index, query_df, SearchConfig(5, 1)).collect() == []
    assert (
        search_table(
            make_embeddings_df(spark, []), make_embeddings_df(spark, []), 5, 0.9
        ).collect()
        == []
    )
