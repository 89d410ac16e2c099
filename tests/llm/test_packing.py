"""Tests for Karmarkar-Karp differencing and the sequence packing built on it."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesieve.llm.layout.differencing import Span, balance_spans, fill_windows
from namesieve.llm.layout.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    pack_texts,
    build_training_sequences,
)
from tests.llm import brute_force
from tests.llm.support import add_conflicting_columns
from tests.support import get_physical_plan


def spans(lengths):
    return [Span(length, document, 0) for document, length in enumerate(lengths)]


def make_tokenised_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(2)


@pytest.mark.parametrize(
    ("n_windows", "loads"), [(1, [30]), (2, [14, 16]), (3, [8, 11, 11])]
)
def test_differencing_matches_textbook_partitions(n_windows, loads):
    # For two windows, greedy longest-first assignment would give loads of 13 and 17.
    assert [
        window.load for window in balance_spans(spans([8, 7, 6, 5, 4]), n_windows)
    ] == loads


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=40), st.integers(1, 9))
def test_differencing_matches_reference_implementation(lengths, n_windows):
    loads = [window.load for window in balance_spans(spans(lengths), n_windows)]
    assert loads == brute_force.karmarkar_karp_loads(lengths, n_windows)


def test_adds_windows_until_none_overflows():
    windows = fill_windows(spans([6, 6, 6]), capacity=10, max_padding=0.5)
    assert [window.load for window in windows] == [6, 6, 6]


def test_spans_are_split_only_to_meet_padding_limit():
    windows = fill_windows(spans([6, 6, 6]), capacity=10, max_padding=0.2)
    assert sorted(span.length for window in windows for span in window.spans) == [
        2,
        4,
        6,
        6,
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=60), st.sampled_from([0, 0.05, 0.6]))
def test_every_token_is_packed_once_within_window_capacity(lengths, max_padding):
    windows = fill_windows(spans(lengths), 32, max_padding)
    packed = [
        (s.document, s.start + i)
        for w in windows
        for s in w.spans
        for i in range(s.length)
    ]
    assert sorted(packed) == [
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    ]
    assert all(0 < w.load == sum(s.length for s in w.spans) <= 32 for w in windows)
    padding = 32 * len(windows) - sum(lengths)
    assert padding < 32 or padding <= max_padding * 32 * len(windows) + 1e-9


def test_padding_stays_low_with_skewed_document_lengths(spark):
    rng = random.Random(1)
    lengths = [70] * 700 + [int(rng.lognormvariate(3.8, 1)) for _ in range(1400)]
    rows = [(doc, [doc] * length) for doc, length in enumerate(lengths)]
    chunks_df = pack_documents(
        make_tokenised_df(spark, rows), PackingConfig(128, end_id=1, pool_tokens=20_000)
    )
    assert "Exchange" not in get_physical_plan(chunks_df)
    n_sequences = chunks_df.select("sequence_id").distinct().count()
    assert (sum(lengths) + len(lengths)) / (128 * n_sequences) >= 0.99


@pytest.mark.parametrize("end_id", [1, None])
def test_edge_case_rows_are_packed_without_token_loss_or_gaps(spark, end_id):
    rows = [
        (1, None),
        (2, []),
        (3, [7, None, 8]),
        (4, list(range(50_000))),
        (5, [9] * 15),
    ]
    rows += [(6, [5] * 16), (7, [4] * 9), (7, [4] * 9), (None, [3, 2])]
    df = add_conflicting_columns(
        make_tokenised_df(spark, rows), "start", "length", "offset", "sequence_id"
    )
    chunks = pack_documents(df, PackingConfig(16, end_id)).collect()

    expected = [
        (doc, [i for i in [*(ids or []), end_id] if i is not None]) for doc, ids in rows
    ]
    assert Counter(
        (c.doc_id, c.doc_tokens, pos, i)
        for c in chunks
        for pos, i in enumerate(c.ids, c.start)
    ) == Counter(
        (doc, len(ids), pos, i) for doc, ids in expected for pos, i in enumerate(ids)
    )
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *chunk.ids)
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 16


def test_sequences_are_assembled_in_order_and_padded(spark):
    df = make_tokenised_df(spark, [(1, [5, 5, 5]), (2, [6])]).coalesce(1)
    (sequence,) = assemble_sequences(
        pack_documents(df, PackingConfig(8, 1)), 8, pad_id=0
    ).collect()
    assert sequence[1:] == ([5, 5, 5, 1, 6, 1, 0, 0], [1, 2], [4, 2])


def test_sequences_built_without_shuffle_match_assembled_chunks(
    odd_documents, tokenizer_dir
):
    tokenizer_path = f"{tokenizer_dir}/word_bpe_49k.json"
    config = PackingConfig(64, 1, pool_tokens=5000)
    df = add_conflicting_columns(odd_documents, "ids", "sequence_id", "content")
    sequences_df = build_training_sequences(df, tokenizer_path, -1, config)
    assembled_df = assemble_sequences(
        pack_texts(df, tokenizer_path, config), 64, pad_id=-1
    )
    assert "Exchange" not in get_physical_plan(sequences_df)
    assert sorted(sequences_df.collect()) == sorted(assembled_df.collect()) != []
    assert (
        build_training_sequences(df.limit(0), tokenizer_path, -1, config).collect()
        == []
    )


def test_empty_input_produces_no_chunks(spark):
    assert pack_documents(make_tokenised_df(spark, [])).collect() == []
    assert (
        pack_documents(make_tokenised_df(spark, [(1, None), (2, [])])).collect() == []
    )
