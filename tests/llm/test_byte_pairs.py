"""Test byte-pair encoding against the ``tokenizers`` library on synthetic texts."""

import json
import random
import struct
import sys
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from namesieve.llm.tokens import splitting
from namesieve.llm.tokens.byte_pairs import (
    BytePairCodec,
    decode_byte_pairs,
    encode_byte_pairs,
    ids_to_bytes,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *"aelst'AΣİǅ1٣½!<|> \t\n\x00\x1c\x85\xa0\u2003\u0301\u0338가三🙂\U0001e900\u1dc0",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
        "'S",
        "</w>",
        "the",
        "ing",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request, tokenizer_dir):
    return f"{tokenizer_dir}/{request.param}"


@pytest.fixture(scope="module")
def both(tokenizer_file):
    return BytePairCodec(Path(tokenizer_file).read_text()), Tokenizer.from_file(
        tokenizer_file
    )


def assert_codec_matches_library(codec, reference, texts, pool_bytes=1 << 30):
    batches = [pa.array(batch, pa.string()) for batch in batched(texts, 5)]
    actual = [
        ids for rows in codec.encode(batches, pool_bytes) for ids in rows.to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    decoded = codec.decode(pa.array(actual, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in actual
    ]


def make_tokenizer_json(merges, **overrides):
    tokens = dict.fromkeys([*splitting.BYTE_TO_CHAR, *map("".join, merges)])
    model = {
        "type": "BPE",
        "vocab": dict(zip(tokens, range(len(tokens)))),
        "merges": merges,
    }
    byte_level = dict(
        type="ByteLevel", add_prefix_space=False, trim_offsets=True, use_regex=True
    )
    steps = {
        "added_tokens": [],
        "normalizer": None,
        "pre_tokenizer": byte_level,
        "decoder": None,
    }
    return json.dumps({"model": model, **steps, **overrides})


@settings(deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
    st.integers(1, 99),
)
def test_encode_and_decode_match_library_for_arbitrary_texts(both, texts, pool_bytes):
    assert_codec_matches_library(*both, texts, pool_bytes)


def test_python_splitter_matches_library_for_all_supported_characters(tokenizer_file):
    splitter = splitting.WordSplitter(json.loads(Path(tokenizer_file).read_text()))
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    for batch in batched(
        (c for c in characters if not splitting._is_recent_unicode(c)), 200
    ):
        text = "".join(f"A{character}1!{character}! " for character in batch)
        assert splitter.split([text])[0] == splitter._words_by_library(text)


def test_repeated_characters_merge_left_to_right(both):
    assert_codec_matches_library(
        *both, [unit * n for unit in ("a", "ha", "!", " ", "é") for n in range(1, 70)]
    )


@pytest.mark.parametrize("seed", range(20))
def test_shuffled_merge_rules_match_library(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    for _ in range(25):
        merges.append(rng.choices(tokens[:9], k=2))
        tokens.append("".join(merges[-1]))
    tokenizer_json = make_tokenizer_json(rng.sample(merges, len(merges)))
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(100)]
    assert_codec_matches_library(
        BytePairCodec(tokenizer_json), Tokenizer.from_str(tokenizer_json), texts
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(49_000, 51_000)))
def test_decode_matches_library_for_arbitrary_ids(both, ids):
    codec, reference = both
    rows = pa.array([[-1, *ids, None], None], pa.list_(pa.int32()))
    assert codec.decode(rows).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False),
        "",
    ]


@pytest.mark.parametrize("step", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_pipeline_step(step):
    with pytest.raises(ValueError, match="supported"):
        BytePairCodec(make_tokenizer_json([], **{step: {"type": "Other"}}))


def test_encodes_edge_case_rows_without_truncation_or_shuffle(
    spark, tokenizer_file, both
):
    df = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), "ids", "decoded", "words"
    )
    result_df = decode_byte_pairs(encode_byte_pairs(df, tokenizer_file), tokenizer_file)
    rows = result_df.withColumn("data", ids_to_bytes(F.col("ids"))).collect()
    reference = both[1]
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_DOCUMENTS
    for row in rows:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
        assert row.data == struct.pack(f"<{len(row.ids)}I", *row.ids)
    assert_conflicting_columns_preserved(result_df.drop("ids", "decoded"), "words")
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        encode_byte_pairs(make_documents_df(spark, []), tokenizer_file).collect() == []
    )
