"""Tokenization using a ``tokenizer.json`` file from the ``tokenizers`` library."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from namesieve.llm.columns import text_or_empty
from namesieve.llm.tokens.word_cache import WordCache, pack_ids
from namesieve.llm.workers import prepare_workers

# Latin-1 letters, which are unaffected by Unicode composition, plus any trailing punctuation.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}
# Encodes differently word by word if the tokenizer preserves whitespace or case, or strips accents.
_PROBE_TEXT = " Déjà  vu,\n\tGrößere 42 words. It's DONE!? "


def with_token_ids(
    documents: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Add an ``ids`` column matching the library's ``encode(text, add_special_tokens=False)``.

    Rows are encoded independently and without truncation; null text produces no ids. The file is
    read once, on the driver, so executors don't need a copy.
    """
    prepare_workers(documents.sparkSession)
    encode = F.arrow_udf(make_batch_tokenizer(tokenizer_file), "array<int>")
    return documents.withColumn("ids", encode(text_or_empty(text)))


def make_batch_tokenizer(tokenizer_file: str) -> Callable[[pa.Array], pa.Array]:
    """Build an executor-side function that maps an Arrow array of non-null texts to id lists."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(texts: pa.Array) -> pa.Array:
        return _get_encoder(definition).encode(texts)

    return encode


class WordEncoder:
    """Tokenizer wrapper with a fast path for tokenizers that lowercase and drop whitespace.

    These encode each word independently, so ids can be cached per word. Plain words also go
    straight to BPE, skipping normalization, which takes three quarters of the library's runtime.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._words = WordCache(self._encode_word, _split_word_punctuation)
        self._has_shortcut = self._by_words(pa.array([_PROBE_TEXT])).to_pylist() == [
            self._whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if self._has_shortcut:
            return self._by_words(texts)
        return pa.array(map(self._whole, texts.to_pylist()), pa.list_(pa.int32()))

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        return self._words.encode(words.flatten(), words.offsets.to_numpy())

    def _encode_word(self, word: str) -> bytes:
        if not _PLAIN_WORD.fullmatch(word):
            return pack_ids(self._whole(word))
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        return pack_ids([token.id for token in self._merge(word)])


def _split_word_punctuation(word: str) -> tuple[str, str] | None:
    """Split a plain word into its lowercased letters and trailing punctuation.

    Return ``None`` if the word is not plain or already contains only lowercase letters.
    """
    if word.isalpha() and word.islower() or not (match := _PLAIN_WORD.fullmatch(word)):
        return None
    return match[1].lower(), match[2]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordEncoder:
    """Return a cached encoder, shared by all tasks on a worker."""
    return WordEncoder(definition)
