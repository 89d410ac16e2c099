"""Parser for SentencePiece ``.model`` files, which contain a single protobuf message."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2
# Protobuf wire types, with the byte widths of the fixed-size types.
_VARINT, _FIXED_WIDTHS = 0, {1: 8, 5: 4}


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


class PieceModel(NamedTuple):
    """Vocabulary pieces ordered by id, plus the encoding and decoding settings."""

    pieces: list[Piece]
    adds_leading_space: bool
    unknown_surface: bytes
    end_piece: str


def parse_model(content: bytes) -> PieceModel:
    """Parse a non-normalizing BPE model with byte fallback; raise ``ValueError`` for any other."""
    fields = list(_fields(content))
    trainer, normalizer, denormalizer = (
        dict(_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    pieces = [
        _parse_piece(value) for field_number, value in fields if field_number == _PIECE
    ]
    checks = {
        "is not a BPE model": trainer.get(_MODEL_TYPE) != _BPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "squeezes spaces": normalizer.get(_SQUEEZE_SPACES, True),
        "has no space symbol": not normalizer.get(_ESCAPE_SPACES, True),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "has user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"unsupported SentencePiece model: it {', '.join(errors)}")
    return PieceModel(
        pieces,
        adds_leading_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        end_piece=trainer.get(_END_PIECE, b"</s>").decode(),
    )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _FIXED_WIDTHS.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: BytesIO) -> int:
    value = 0
    for index, (byte,) in enumerate(iter(lambda: stream.read(1), b"")):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value
    raise ValueError("the SentencePiece model is cut short")
