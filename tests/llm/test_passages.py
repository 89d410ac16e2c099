"""Tests for the hash-based suffix sort and passage deduplication, checked against brute force."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesieve.llm.arrays import lengths_to_offsets
from namesieve.llm.dedup import passages
from namesieve.llm.dedup.anchors import Stretches, find_segments
from namesieve.llm.dedup.census import Level
from namesieve.llm.dedup.passage_steps import PassageSteps
from namesieve.llm.dedup.passages import (
    Passages,
    remove_repeated_passages,
    with_repeated_spans,
)
from namesieve.llm.dedup.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_near_duplicate,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan


def build_suffix_array(text, group_offsets=None, bases=None):
    starts = np.arange(len(text))
    ends = np.full(len(text), len(text))
    group_offsets = np.array(group_offsets or [0, len(text)])
    return sort_suffixes(
        np.frombuffer(text, np.uint8), starts, ends, group_offsets, bases
    )


def get_single_block_contexts(steps, block):
    level = Level(span=1, hot_variety=steps.hot_variety)
    return steps.contexts(block, level.decide(level.address(steps.tally(block))))


def assert_equals_brute_force(spark, rows, config):
    result_df = with_repeated_spans(make_documents_df(spark, rows), config).select(
        "doc_id", "repeats.*"
    )
    actual = [
        (doc, tuple(map(tuple, spans)), remaining)
        for doc, spans, remaining in result_df.collect()
    ]
    assert Counter(actual) == Counter(
        brute_force.find_repeated_spans(rows, config.min_bytes)
    )


@settings(deadline=None, database=None)
@given(st.text("ab\x00ÿ", max_size=70).map(str.encode), st.integers(0, 70))
def test_sorts_suffixes_within_groups_and_computes_lcp(text, boundary):
    boundary = min(boundary, len(text))
    order, lcp = build_suffix_array(text, [0, boundary, len(text)])
    assert list(order) == sorted(
        range(len(text)), key=lambda pos: (pos >= boundary, text[pos:])
    )
    assert list(lcp) == [
        (
            -1
            if rank in (0, boundary)
            else len(os.path.commonprefix([text[order[rank - 1] :], text[pos:]]))
        )
        for rank, pos in enumerate(order)
    ]


def test_suffix_sort_detects_hash_collision_and_retries():
    # With base 1 a hash is the sum of the bytes, so all anagrams collide.
    text = b"abbabaabbaababba"
    with pytest.raises(ArithmeticError):
        build_suffix_array(text, bases=[1])
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    assert list(build_suffix_array(text, bases=[1, 1_000_003]).order) == expected


def test_segments_cover_every_window_once_and_are_sparse():
    texts = [generate_text(n, n).encode() for n in (3, 9000, 0, 12, 7000)]
    offsets = lengths_to_offsets([len(text) for text in texts])
    segments = Stretches.join(
        find_segments(np.frombuffer(b"".join(texts), np.uint8), offsets, 50)
    )
    window_starts = [
        pos
        for start, end, *_ in zip(*segments, strict=True)
        for pos in range(start, end - 49)
    ]
    assert window_starts == [
        pos for n in range(5) for pos in range(offsets[n], offsets[n + 1] - 49)
    ]
    assert len(segments.starts) < len(window_starts) / 12


def test_removal_respects_min_bytes_and_document_boundaries(spark):
    passage = "The fifty bytes of this line come up a second time"
    rows = [(1, f"<{passage}>"), (2, f"[{passage}]"), (3, f"({passage[:-1]})")]
    rows += [(4, passage[:25]), (5, passage[25:]), (6, passage * 2), (7, None), (8, "")]
    assert to_multiset(
        remove_repeated_passages(make_documents_df(spark, rows))
    ) == to_multiset([rows[0], (2, "[]"), *rows[2:5], *rows[6:]])


@pytest.mark.parametrize(
    ("hot_variety", "fan_in"), [(100_000, 4096), (2, 4096), (20, 3)]
)
def test_duplicates_shared_passages_and_edge_cases_match_brute_force(
    spark, hot_variety, fan_in
):
    base = generate_text(300, "base")
    shared_line = generate_text(14, "line")
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, make_near_duplicate(base, n % 9, n)) for n in range(60)
    ]
    rows += [
        (300 - n, f"{generate_text(n % 20, n)}{shared_line}{generate_text(n % 7, -n)}")
        for n in range(100)
    ]
    config = Passages(block_bytes=30_000, hot_variety=hot_variety, fan_in=fan_in)
    assert_equals_brute_force(spark, rows, config)


@pytest.mark.parametrize(
    ("min_bytes", "hot_variety"), [(1, 9), (2, 9), (11, 5), (16, 100_000)]
)
def test_overlapping_repeats_over_binary_alphabet_match_brute_force(
    spark, min_bytes, hot_variety
):
    rng = random.Random(min_bytes)
    rows = [
        (n // 2, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(150)
    ]
    assert_equals_brute_force(spark, rows, Passages(min_bytes, hot_variety=hot_variety))


def test_hot_anchor_is_preaggregated_per_block_and_split_across_keys():
    phrase = "a phrase that is in a third of all texts"
    texts = [
        f"{generate_text(9, n)}{phrase}{generate_text(9, -n)}" for n in range(1, 500)
    ] + [phrase * 9] * 500
    block = pa.table({"id": range(999), "text": texts, "block": [0] * 999})

    def get_max_group_size(hot_variety):
        steps = PassageSteps(
            block.schema, "id", "text", 50, 1, hot_variety, whole_characters=False
        )
        contexts = get_single_block_contexts(steps, block)
        return max(Counter(contexts["key"].to_pylist()).values())

    assert (
        get_max_group_size(hot_variety=50)
        <= 51
        < get_max_group_size(hot_variety=10_000)
        < 510
    )


def test_context_with_unique_key_produces_no_repeats():
    block = pa.table(
        {"id": [1], "text": [generate_text(30, "twice") * 2], "block": [0]}
    )
    steps = PassageSteps(block.schema, "id", "text", 50, 1, 100, whole_characters=False)
    singleton = get_single_block_contexts(steps, block)[:1]
    assert (
        len(singleton),
        len(steps.repeats(singleton)),
        len(steps.earliest(singleton)),
    ) == (1, 0, 0)


def test_passage_in_every_block_is_deduplicated_in_bounded_groups(spark, monkeypatch):
    passage = "The fifty bytes of this line come up in every text"
    rows = [
        (1000 - n, f"{generate_text(3, n)}{passage}{generate_text(3, -n)}")
        for n in range(1, 200)
    ]
    sort_inputs = []
    original_per_group = passages.per_group

    def spy(step, schema, *grouped_inputs):
        if step.__name__ == "repeats":
            sort_inputs.extend(grouped_inputs)
        return original_per_group(step, schema, *grouped_inputs)

    monkeypatch.setattr(passages, "per_group", spy)
    assert_equals_brute_force(spark, rows, Passages(block_bytes=1000, hot_variety=6))
    assert len(sort_inputs) == 2
    for buckets in sort_inputs:
        key_lists = buckets.agg({"key": "collect_list"}).collect()
        assert 1 < max(max(Counter(keys).values()) for _, keys in key_lists) <= 6


def test_duplicates_are_colocated_unless_block_would_overflow(spark):
    text_expr = "CASE WHEN id % 3 = 0 THEN 'flood' ELSE string(id DIV 6) END AS text"
    df = spark.range(9000).selectExpr("id", text_expr)
    assigned_df, n_blocks = passages._assign_blocks(df, "id", "text", 20_000)
    assert (
        assigned_df.where("text != 'flood'").select("text", "block").distinct().count()
        == 1500
    )
    assert (
        assigned_df.groupBy("block").count().agg({"count": "max"}).first()[0]
        < 1.5 * 9000 / n_blocks
    )


def test_removal_respects_character_boundaries_and_preserves_other_columns(spark):
    middle = "x" * 48
    # "é" and "ĩ" end in the same byte, and "é" and "è" start with the same one.
    df = make_documents_df(spark, [(1, f"é{middle}é"), (2, f"aĩ{middle}èz")])
    conflicting_columns = "block", "spans", "kept", "repeats", "c0"
    deduplicated_df = remove_repeated_passages(
        add_conflicting_columns(df, *conflicting_columns)
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(1, f"é{middle}é"), (2, "az")]
    )
    assert_conflicting_columns_preserved(deduplicated_df, *conflicting_columns)


def test_columns_of_any_type_pass_through(spark):
    df = spark.sql(
        """SELECT 1 AS doc_id, 'a' AS text, TIMESTAMP '2025-03-09 12:00' AS seen,
                                NULL AS nothing, 1.5 AS price, map('k', array(now())) AS nested"""
    )
    deduplicated_df = remove_repeated_passages(df)
    assert (
        deduplicated_df.dtypes == df.dtypes
        and deduplicated_df.first()[:5] == df.first()[:5]
    )


@pytest.mark.parametrize("fan_in", [4096, 3])
def test_texts_are_shuffled_once(spark, small_data, fan_in):
    corpus_df = spark.read.parquet(f"{small_data}/documents.parquet")
    result_df = with_repeated_spans(corpus_df, Passages(fan_in=fan_in))
    result_df.collect()
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert with_repeated_spans(make_documents_df(spark, [])).collect() == []
