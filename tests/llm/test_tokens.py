"""Test tokenization against the reference sentencepiece and tokenizers libraries."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from namesieve.llm.tokens.piece_model import parse_model
from namesieve.llm.tokens.pieces import PieceCodec, decode_pieces, encode_pieces
from namesieve.llm.tokens.prefix_table import PrefixTable
from namesieve.llm.tokens.word_bpe import WordEncoder, with_token_ids
from namesieve.llm.tokens.word_cache import WordCache, pack_ids
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)

FRAGMENTS = [*" \n\t▁.,'!<>sé´ßÿÀ0́ \x1c", "  ", " " * 17, "the", "ing", "'ll", "<s>"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def codec(model_file):
    return PieceCodec(Path(model_file).read_bytes())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request, tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, request.param).read_text()
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_bpe_merge(text, scores):
    symbols = list(text)
    while True:
        pairs = enumerate(map("".join, pairwise(symbols)))
        if not (
            candidates := [
                (-scores[pair], pos, pair) for pos, pair in pairs if pair in scores
            ]
        ):
            return symbols
        _, pos, pair = min(candidates)
        symbols[pos : pos + 2] = [pair]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 3)),
    st.text("abc"),
)
def test_prefix_table_matches_reference_bpe_for_any_vocabulary_and_tied_scores(
    scores, text
):
    assert PrefixTable(scores).segment(text) == reference_bpe_merge(text, scores)


@settings(max_examples=600, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=3))
def test_encoding_matches_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()), add_end=True)
    assert ids.to_pylist() == [library.encode(text, add_eos=True) for text in texts]


def test_repeated_spaces_with_tied_scores_match_sentencepiece(codec, library):
    texts = [f"a{' ' * n}{suffix}" for n in range(70) for suffix in ("", "the", "\n")]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_random_ids_matches_sentencepiece(codec, library):
    rng = random.Random(0)
    # Mix control and unknown ids, valid and invalid UTF-8 byte sequences, spaces and random ids.
    special_ids = [0, 1, 2, 35, 198, 172, 229, 153, 132, 243, 259, 28705]
    rows = [
        [
            rng.choice([*special_ids, rng.randrange(32000)])
            for _ in range(rng.randrange(7))
        ]
        for _ in range(3000)
    ]
    assert codec.decode(pa.array(rows)).to_pylist() == [
        library.decode(ids) for ids in rows
    ]


def test_edge_case_documents_round_trip(odd_documents, model_file, library):
    encoded_df = encode_pieces(
        add_conflicting_columns(odd_documents, "ids", "decoded", "rows"), model_file
    )
    decoded_df = decode_pieces(encoded_df, model_file)
    rows = decoded_df.collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
    assert_conflicting_columns_preserved(decoded_df, "rows")
    assert decode_pieces(encoded_df.limit(0), model_file).collect() == []


def test_decoding_skips_null_ids(spark, model_file):
    df = spark.createDataFrame([(None,), ([],), ([272, None, 272],)], "ids array<long>")
    assert [row.decoded for row in decode_pieces(df, model_file).collect()] == [
        "",
        "",
        "the the",
    ]


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="is not a BPE model"):
        parse_model(b"")


@settings(max_examples=400, deadline=None, database=None)
@given(text=TEXTS)
def test_word_encoder_matches_reference_with_and_without_fast_path(encoders, text):
    encoder, reference = encoders
    expected = reference.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text, "", text])).to_pylist() == [
        expected,
        [],
        expected,
    ]


def test_token_ids_match_reference_on_edge_case_documents(odd_documents, tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for row in with_token_ids(
        add_conflicting_columns(odd_documents, "ids"), tokenizer_path
    ).collect():
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids


def test_full_cache_stays_bounded_and_retains_earliest_entries():
    call_counts = Counter()

    def encode(word):
        call_counts[word] += 1
        return pack_ids([int(word)])

    cache = WordCache(encode, lambda word: None, capacity=20)
    for token_id in range(500):
        assert cache.encode(pa.array(["0", str(token_id)]), [0, 2]).to_pylist() == [
            [0, token_id]
        ]
    assert len(cache) <= 20 and call_counts["0"] == 1
