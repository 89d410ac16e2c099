"""Tests for Odd Sketches and near-duplicate grouping, checked against a brute-force reference."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from namesieve.llm.dedup import near
from namesieve.llm.dedup.near import (
    TilingConfig,
    drop_near_duplicates,
    with_duplicate_groups,
)
from namesieve.llm.dedup.near_steps import NearDedupSteps
from namesieve.llm.dedup.sketches import (
    Shingles,
    SimilarityConfig,
    hamming_distances,
    odd_sketches,
)
from namesieve.session import BROADCAST_BYTES
from namesieve.sources.folders import store_scratch
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_near_duplicate,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    to_multiset,
    configured,
    get_physical_plan,
    count_shuffled_rows,
)

UNIGRAM_SIMILARITY = SimilarityConfig(shingle_words=1)


def numbered_words(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count per tile each time texts are shuffled into tiles."""
    sizes, original_link = [], near._link

    def spy(assignments_df, texts_df, steps):
        assignments_df = store_scratch(assignments_df, "seats")
        sizes.append(
            [row["count"] for row in assignments_df.groupBy("tile").count().collect()]
        )
        return original_link(assignments_df, texts_df, steps)

    monkeypatch.setattr(near, "_link", spy)
    return sizes


@pytest.fixture
def rows_made(monkeypatch):
    """Record the total output row count of each step that runs on tiles."""
    counts, original_per_group = [], near.per_group

    def spy(step, schema, tiles):
        output_df = store_scratch(original_per_group(step, schema, tiles), "made")
        counts.append(output_df.count())
        return output_df

    monkeypatch.setattr(near, "per_group", spy)
    return counts


@pytest.mark.parametrize(
    ("shift", "similarity", "error"), [(0, 1, 0), (2, 88 / 92, 0.015), (10, 0.8, 0.03)]
)
def test_odd_sketches_estimate_high_similarities_accurately(shift, similarity, error):
    texts = [
        numbered_words(1000 * pair + offset, 90)
        for pair in range(400)
        for offset in (0, shift)
    ]
    sketches = odd_sketches(
        Shingles(pa.array(texts), 1).min_hashes(UNIGRAM_SIMILARITY.n_samples)
    )
    estimates = UNIGRAM_SIMILARITY.estimate(
        hamming_distances(sketches[::2], sketches[1::2])
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert (
        estimates.std() <= error
        and estimates.min() > UNIGRAM_SIMILARITY.least_estimate > 0.5
    )


@pytest.mark.parametrize("n_words", [100, 400, 800, 50_000])
def test_wide_sketch_filter_applies_inclusive_threshold_at_any_width(n_words):
    percentages = [100, 80, 100, 75]
    texts = [
        numbered_words(n // 2 * n_words, n_words * percentages[n] // 100)
        for n in range(4)
    ]
    shingles = Shingles(pa.array(texts), 1)
    assignments = dict.fromkeys(("tile", "node", "label", "side"), range(4))
    tile = pa.table(
        {
            **assignments,
            "n_shingles": shingles.sizes,
            "sketch": shingles.wide_sketches(),
        }
    )
    assert NearDedupSteps(UNIGRAM_SIMILARITY).sift(tile)["node"].to_pylist() == [0, 1]


@pytest.mark.parametrize("width", [1, 2, 5, 9])
def test_shingle_intersection_sizes_match_brute_force(width):
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    shingles = Shingles(pa.array(texts), width)
    shingle_sets = [brute_force.shingle_set(text, width) for text in texts]
    for i, shingle_set in enumerate(shingle_sets):
        intersection_sizes = shingles.intersections(i, np.arange(len(shingle_sets)))
        assert list(intersection_sizes) == [
            len(shingle_set & other) for other in shingle_sets
        ]


def test_groups_match_brute_force_for_edge_cases_chains_and_loose_clusters(spark, size):
    base = generate_text(100, "flood")
    rows = EDGE_CASE_DOCUMENTS + [
        (20, "ONE"),
        (21, "É a"),
        (22, "é a"),
        (23, "one one"),
    ]
    rows += [(100 + n, make_near_duplicate(base, 2 + n % 14, n)) for n in range(150)]
    rows += [(400 - n, numbered_words(8 * n, 100)) for n in range(25)]
    # Bigram Jaccard similarities of 80/100 (at the threshold) and 80/101 (just below it).
    rows += [(500, numbered_words(1000, 91)), (501, numbered_words(1010, 91))]
    rows += [(502, numbered_words(2000, 91)), (503, numbered_words(2010, 92))]
    df = add_conflicting_columns(
        make_documents_df(spark, rows), "digest", "node", "duplicate_group", "kept"
    )
    tiling = TilingConfig(block_bytes=12_000, slice_nodes=16)
    grouped_df = with_duplicate_groups(
        df, SimilarityConfig(shingle_words=2), tiling=tiling
    )
    expected = Counter(brute_force.find_duplicate_groups(rows, width=2))
    assert (
        to_multiset(grouped_df.select("doc_id", "n_shingles", "component_id", "kept"))
        == expected
    )
    assert {(501, 90, 500, False), (503, 91, 503, True), (400, 99, 376, False)} < set(
        expected
    )
    assert_conflicting_columns_preserved(
        grouped_df, "digest", "node", "duplicate_group"
    )


def test_large_duplicate_cluster_is_split_without_pairwise_comparison(
    spark, tile_sizes
):
    base = generate_text(150, "flood")
    df = make_documents_df(
        spark, [(n, make_near_duplicate(base, 1, n)) for n in range(3000)]
    )
    assert (
        drop_near_duplicates(df, tiling=TilingConfig(block_bytes=200_000)).count() == 1
    )
    hub_sizes, cross_block_sizes = tile_sizes
    assert max(hub_sizes) < 200 and sum(hub_sizes) < 3100 and cross_block_sizes == []


@pytest.mark.parametrize("n_copies", [500, 2000])
def test_cluster_with_near_misses_scales_linearly_and_finds_all_matches(
    spark, rows_made, n_copies
):
    base = numbered_words(0, 99)
    copies = [(n, make_near_duplicate(base, 2, n)) for n in range(n_copies)]
    # A near miss has similarity of about 0.7 to every copy. A borderline match shares 88 of 110
    # words with one copy: exactly 0.8.
    near_misses = [
        (10_000 + n, make_near_duplicate(base, 15, f"stray {n}"))
        for n in range(n_copies // 4)
    ]
    borderline_matches = [
        (20_000 + n, make_near_duplicate(text, 11, f"twin {n}"))
        for n, text in copies[:40]
    ]
    df = make_documents_df(spark, copies + near_misses + borderline_matches)
    grouped_df = with_duplicate_groups(
        df, UNIGRAM_SIMILARITY, tiling=TilingConfig(block_bytes=100_000)
    )
    expected = [(doc, 0) for doc, _ in copies + borderline_matches] + [
        (doc, doc) for doc, _ in near_misses
    ]
    assert to_multiset(grouped_df.select("doc_id", "component_id")) == to_multiset(
        expected
    )
    # The near misses fit in one slice, so each copy is needed in just one tile.
    assert max(rows_made) < 2 * len(expected)


def test_buckets_are_merged_only_when_it_reduces_candidate_pairs(spark):
    # The three buckets of hub 0 hold the same nodes, those of hub 10 share only the hub, and the
    # nodes of hub 20 are already connected.
    rows = [(n, n, 0, [-1, -2, -3]) for n in range(10)] + [(10, 10, 10, [-4, -5, -6])]
    rows += [(n, n, 10, [-4 - n % 3]) for n in range(11, 20)]
    rows += [(n, 20, 20, [-7, -8]) for n in range(20, 30)]
    nodes_df = spark.createDataFrame(
        rows, "node long, label long, hub long, buckets array<long>"
    )
    members_df = near._unresolved_bucket_members(
        nodes_df.selectExpr("*", "node AS block", "-node AS weight")
    )
    unmerged = [
        (node, bucket) for node, _, _, buckets in rows[10:20] for bucket in buckets
    ]
    assert to_multiset(members_df.select("node", "bucket")) == to_multiset(
        [(n, 0) for n in range(10)] + unmerged
    )


@pytest.mark.parametrize("n_pages", [2000, 8000])
def test_templated_pages_are_shuffled_about_once_without_missing_matches(
    spark, tile_sizes, n_pages
):
    template = numbered_words(0, 297)
    rows = [(n, make_near_duplicate(template, 30, n)) for n in range(n_pages)]
    # Any two pages have similarity of about 0.68. A borderline match shares 264 of 330 words with
    # its source page: exactly 0.8.
    borderline_matches = [
        (n_pages + n, make_near_duplicate(rows[n][1], 33, f"twin {n}"))
        for n in range(40)
    ]
    grouped_df = with_duplicate_groups(
        make_documents_df(spark, rows + borderline_matches), UNIGRAM_SIMILARITY
    )
    dropped_df = grouped_df.where("NOT kept").select("doc_id", "component_id")
    assert to_multiset(dropped_df) == to_multiset(
        (doc, doc - n_pages) for doc, _ in borderline_matches
    )
    n_hub_rows, n_cross_block_rows = map(sum, tile_sizes)
    assert n_hub_rows < 1.05 * n_pages and 0 < n_cross_block_rows <= 2 * len(
        borderline_matches
    )


def test_keeps_one_row_per_group_with_at_most_one_text_shuffle(spark, size):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (12, make_near_duplicate(generate_text(90, "repeated"), 1, "near")),
    ]
    conflicting_columns = "kept", "component_id", "row", "stays_once"
    df = store_scratch(
        add_conflicting_columns(make_documents_df(spark, rows), *conflicting_columns),
        "documents",
    )
    deduplicated_df = drop_near_duplicates(df)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, 4, 5, 6, 7, 8, -10, 12, 13, 13, None, None]
    )
    assert_conflicting_columns_preserved(deduplicated_df, *conflicting_columns)
    final_plan = get_physical_plan(deduplicated_df).split("== Initial Plan ==")[0]
    text_shuffles = re.findall(r" Exchange .*\n.* Project .*sha2", final_plan)
    assert deduplicated_df.columns == df.columns and len(text_shuffles) == (
        size == "large"
    )


def test_only_candidate_texts_are_fetched_above_broadcast_threshold(spark, monkeypatch):
    rows = [(n, generate_text(60, n)) for n in range(1000)]
    near_duplicates = [(1000 + n, f"{text} more") for n, text in rows[:20]]
    shuffled_row_counts = []
    original_bodies = near._bodies

    def spy(candidates_df, texts_df):
        fetched_df = original_bodies(candidates_df, texts_df)
        fetched_df.collect()
        shuffled_row_counts.extend(count_shuffled_rows(fetched_df, "text"))
        return fetched_df

    monkeypatch.setattr(near, "_bodies", spy)
    with configured(spark, {BROADCAST_BYTES: "0"}):
        deduplicated_df = drop_near_duplicates(
            make_documents_df(spark, rows + near_duplicates)
        )
        assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
            rows
        )
    assert 40 <= max(shuffled_row_counts) < 50


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_input_and_empty_texts_have_no_duplicates(spark, rows):
    grouped_df = with_duplicate_groups(make_documents_df(spark, rows))
    assert to_multiset(grouped_df.drop("text")) == to_multiset(
        (doc, 0, doc, True) for doc, _ in rows
    )
