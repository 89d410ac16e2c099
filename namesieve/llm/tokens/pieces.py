"""SentencePiece encoding and decoding, matching the reference library's output.

Both are map-only and process rows independently, so duplicate rows produce duplicate results and
empty input produces empty output. Time and memory are linear in text length, with or without
spaces.
"""

from __future__ import annotations

import re
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import (
    append_to_rows,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
)
from namesieve.llm.columns import named, text_or_empty
from namesieve.llm.tokens.piece_model import PieceType, Piece, parse_model
from namesieve.llm.tokens.prefix_table import PrefixTable
from namesieve.llm.tokens.word_cache import WordCache, pack_ids
from namesieve.llm.workers import prepare_workers

_SPACE = "▁"
# A word with its leading spaces. Texts are split into words only if no piece spans two of them.
_WORD = re.compile(" *+[^ \n]++| ++|\n")
# The surrogates that ``surrogateescape`` produces for invalid UTF-8 bytes.
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    documents: DataFrame, model_file: str, text: str = "text", add_end: bool = False
) -> DataFrame:
    """Add an ``ids`` column, appending the EOS id if ``add_end`` is set.

    Null or empty text produces no ids other than the optional EOS id.
    """
    prepare_workers(documents.sparkSession)
    model = _read_model(model_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _get_codec(model).encode(texts, add_end)

    return documents.withColumn("ids", encode(text_or_empty(text)))


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``. Null arrays and null ids produce no text; out-of-range ids are an error."""
    prepare_workers(encoded.sparkSession)
    model = _read_model(model_file)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return _get_codec(model).decode(rows)

    return encoded.withColumn("decoded", decode(named(ids)))


class PieceCodec:
    """Batch encoder and decoder built from a serialized SentencePiece model."""

    def __init__(self, content: bytes):
        self._model = model = parse_model(content)
        ids = {
            piece.text: pack_ids([piece_id])
            for piece_id, piece in enumerate(model.pieces)
        }
        normal = {
            p.text.replace(_SPACE, " "): p
            for p in model.pieces
            if p.kind == PieceType.NORMAL
        }
        self._scores = {text: piece.score for text, piece in normal.items()}
        self._ids = {text: ids[piece.text] for text, piece in normal.items()}
        self._joints = {
            left + right for text in normal for left, right in pairwise(text)
        }
        self._byte_ids = [ids[f"<0x{byte:02X}>"] for byte in range(256)]
        self._end_id = list(ids).index(model.end_piece)
        self._is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )
        self._surfaces = pa.array(map(self._surface, model.pieces), pa.large_binary())
        self._keeps_words_apart = all(map(_WORD.fullmatch, self._scores))
        self._words = WordCache(self._encode_word, self._word_and_mark)

    def encode(self, texts: pa.Array, add_end: bool = False) -> pa.ListArray:
        """Return the token ids for each text. Texts must be non-null."""
        texts = pc.replace_substring(texts, _SPACE, " ")
        if self._model.adds_leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        ids = self._words.encode(*self._split(texts))
        return (
            list_array(*append_to_rows(*flatten_lists(ids), self._end_id))
            if add_end
            else ids
        )

    def decode(self, rows: pa.Array) -> pa.StringArray:
        """Decode each id list to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids, offsets = flatten_lists(rows)
        data, starts = flatten_bytes(self._surfaces.take(ids))
        # Control pieces emit no text, but a UTF-8 sequence must not be decoded across one.
        bounds = np.union1d(offsets, np.flatnonzero(self._is_control[ids]))
        segments = list(
            map(_decode_utf8_lenient, binary_array(data, starts[bounds]).to_pylist())
        )
        texts = [
            "".join(segments[i:j])
            for i, j in pairwise(np.searchsorted(bounds, offsets))
        ]
        first_visible = np.searchsorted(starts, starts[offsets[:-1]], "right") - 1
        for row, position in enumerate(
            first_visible if self._model.adds_leading_space else ()
        ):
            if texts[row] and self._model.pieces[ids[position]].text.startswith(_SPACE):
                texts[row] = texts[row][1:]
        return pa.array(texts, pa.string())

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all ``_WORD`` matches in the texts, and each text's offset into the matches."""
        data, offsets = flatten_bytes(texts)
        starts_word = np.zeros(len(data) + 1, bool)
        if self._keeps_words_apart:
            is_space = data == ord(" ")
            is_newline = data == ord("\n")
            starts_word[1:-1] = (
                is_space[1:] & ~is_space[:-1] | is_newline[1:] | is_newline[:-1]
            )
        starts_word[offsets] = True
        bounds = np.flatnonzero(starts_word)
        return binary_array(data, bounds).view(pa.string()), np.searchsorted(
            bounds, offsets
        )

    @cached_property
    def _table(self) -> PrefixTable:
        return PrefixTable(self._scores)

    def _word_and_mark(self, word: str) -> tuple[str, str] | None:
        """Split off trailing punctuation if no piece spans the boundary, so ids are unchanged."""
        if (
            not word[-1].isalpha()
            and word[-2:-1].isalpha()
            and word[-2:] not in self._joints
        ):
            return word[:-1], word[-1]
        return None

    def _encode_word(self, word: str) -> bytes:
        return b"".join(
            [self._ids.get(p) or self._spell(p) for p in self._table.segment(word)]
        )

    def _spell(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def _surface(self, piece: Piece) -> bytes:
        match piece.kind:
            case PieceType.CONTROL:
                return b""
            case PieceType.UNKNOWN:
                return self._model.unknown_surface
            case PieceType.BYTE:
                return bytes.fromhex(piece.text[3:5])
            case _:
                return piece.text.replace(_SPACE, " ").encode()


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _read_model(model_file: str) -> bytes:
    """Read and validate a model file, so an unsupported model fails before any job starts."""
    content = Path(model_file).read_bytes()
    _get_codec(content)
    return content


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> PieceCodec:
    """Return a cached codec, shared by all tasks on a worker."""
    return PieceCodec(content)
