"""Byte-level BPE from a ``tokenizer.json`` file, matching the ``tokenizers`` library's output.

Encoding and decoding are map-only. Rows are processed independently, so duplicate rows produce
duplicate results and empty input produces empty output. Texts are never truncated, and runtime is
linear even for a single multi-megabyte word. The file is read once, on the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from namesieve.llm.columns import named, text_or_empty
from namesieve.llm.tokens.pair_index import Merges, merge_words
from namesieve.llm.tokens.splitting import BYTE_TO_CHAR, WordSplitter, chars_to_bytes
from namesieve.llm.workers import prepare_workers


def encode_byte_pairs(
    documents: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``ids``, matching ``encode(text, add_special_tokens=False)``, untruncated and unpadded.

    Null or empty text produces no ids, and ties merge the leftmost pair first. Each partition's
    words are indexed and merged together, in pools of about ``pool_bytes`` of distinct words. The
    pool size bounds task memory and does not affect the result.
    """
    prepare_workers(documents.sparkSession)
    definition = _read_definition(tokenizer_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _get_codec(definition).encode(batches, pool_bytes)

    return documents.withColumn("ids", encode(text_or_empty(text)))


def decode_byte_pairs(
    encoded: DataFrame, tokenizer_file: str, ids: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column matching ``decode(ids, skip_special_tokens=False)``.

    Null arrays, null ids and out-of-vocabulary ids produce no text.
    """
    prepare_workers(encoded.sparkSession)
    definition = _read_definition(tokenizer_file)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return _get_codec(definition).decode(rows)

    return encoded.withColumn("decoded", decode(named(ids)))


def ids_to_bytes(ids: Column) -> Column:
    """Serialize token ids as little-endian uint32, the file format that trainers read."""

    @F.arrow_udf("binary")
    def serialize_ids(rows: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(rows)
        return binary_array(values.astype("<u4").view(np.uint8), 4 * offsets)

    return serialize_ids(ids)


class _WordBatch(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index the distinct ``words``; added tokens are ``~id``."""

    words: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class BytePairCodec:
    """Batch encoder and decoder built from a JSON tokenizer definition.

    Raises:
        ValueError: the definition is not a byte-level BPE model or has an unsupported step.
    """

    def __init__(self, definition_json: str):
        definition = json.loads(definition_json)
        model = definition["model"]
        decoder = definition["decoder"]
        options = "dropout", "continuing_subword_prefix", "ignore_merges"
        if model["type"] != "BPE" or any(map(model.get, options)):
            raise ValueError(
                f"the model must be of type BPE, without {', '.join(options)}"
            )
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"the decoder {decoder['type']} isn't supported")
        self._splitter = WordSplitter(definition)
        self._decodes_bytes = bool(decoder)

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        if not all(char in vocab and char + suffix in vocab for char in BYTE_TO_CHAR):
            raise ValueError("the vocabulary must have a token for every byte")
        self._inner_ids = np.array([vocab[char] for char in BYTE_TO_CHAR], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in BYTE_TO_CHAR], np.int32
        )

        tokens = {token_id: token for token, token_id in vocab.items()}
        tokens |= {
            token["id"]: token["content"] for token in definition["added_tokens"]
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.string())
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = Merges(merges, len(self._tokens))

    def encode(
        self, batches: Iterable[pa.Array], pool_bytes: int
    ) -> Iterator[pa.ListArray]:
        """Yield the token id lists for each batch of non-null texts."""
        pool, n_bytes = [], 0
        for texts in batches:
            pool.append(batch := self._split(texts))
            # An indexed word byte uses about ten times as much memory as a buffered code.
            n_bytes += (
                batch.words.nbytes + (len(batch.codes) + len(batch.offsets)) // 10
            )
            if n_bytes >= pool_bytes:
                yield from self._encode_pool(pool)
                pool, n_bytes = [], 0
        if pool:
            yield from self._encode_pool(pool)

    def decode(self, rows: pa.Array) -> pa.StringArray:
        """Decode each id list to text. If no decoder is configured, join tokens with spaces."""
        ids, offsets = flatten_lists(rows)
        is_known = (ids >= 0) & (ids < len(self._tokens))
        is_known[is_known] = np.asarray(self._tokens.is_valid())[ids[is_known]]
        ids = ids[is_known]
        offsets = lengths_to_offsets(is_known)[offsets]
        if not self._decodes_bytes:
            return pc.binary_join(list_array(self._tokens.take(ids), offsets), " ")
        joined = pc.binary_join(list_array(self._token_bytes.take(ids), offsets), b"")
        return pa.array(
            (data.decode(errors="replace") for data in joined.to_pylist()), pa.string()
        )

    def _split(self, texts: pa.Array) -> _WordBatch:
        words, offsets, added_ids = self._splitter.split(texts.to_pylist())
        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        codes = dict_encoded.indices.to_numpy().copy()
        codes[list(added_ids)] = [~token_id for token_id in added_ids.values()]
        return _WordBatch(dict_encoded.dictionary, codes, np.array(offsets))

    def _encode_pool(self, pool: list[_WordBatch]) -> Iterator[pa.ListArray]:
        pooled = pa.concat_arrays([batch.words for batch in pool]).dictionary_encode()
        data, offsets = flatten_bytes(pooled.dictionary)
        symbols = self._inner_ids[data]
        last_positions = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        ids, offsets = merge_words(symbols, offsets, self._merges)
        sizes = np.diff(offsets)

        batch_offsets = lengths_to_offsets([len(batch.words) for batch in pool])
        for batch, indices in zip(
            pool, np.split(pooled.indices.to_numpy(), batch_offsets[1:-1])
        ):
            is_added = batch.codes < 0
            words = indices[np.maximum(batch.codes, 0)]
            counts = np.where(is_added, 1, sizes[words])
            values = ids[concat_ranges(offsets[words], counts)]
            starts = lengths_to_offsets(counts)
            values[starts[:-1][is_added]] = ~batch.codes[is_added]
            yield list_array(values, starts[batch.offsets])

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        """Bytes for each token. Added tokens outside the byte-level alphabet use plain UTF-8."""
        alphabet = set(BYTE_TO_CHAR)
        tokens = self._tokens.fill_null("").to_pylist()
        token_bytes = (
            chars_to_bytes(t) if alphabet.issuperset(t) else t.encode() for t in tokens
        )
        return pa.array(token_bytes, pa.binary())


def _read_definition(tokenizer_file: str) -> str:
    """Read and validate the tokenizer JSON, failing on the driver rather than in every task."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _get_codec(definition)
    return definition


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> BytePairCodec:
    """Return a cached codec, shared by all tasks on a worker."""
    return BytePairCodec(definition)
