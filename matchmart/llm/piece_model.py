"""Parse the vocabulary and settings from a SentencePiece model file."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from matchmart.llm.tokenizing import SPACE_MARK

# Protobuf field numbers for the model, piece, trainer and normaliser messages, respectively.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _UNKNOWN_SURFACE = 3, 44
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_UNIGRAM, _BPE = 1, 2
# Size in bytes of each fixed-width wire type.
_FIXED_WIDTHS = {1: 8, 5: 4}


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary piece, with the space markers in its text replaced by literal spaces."""

    text: str
    score: float
    kind: PieceType

    @property
    def byte(self) -> int:
        """The integer value of a byte piece such as ``<0x0A>``."""
        return int(self.text[1:-1], 16)


def _read_varint(stream: io.BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) & 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _FIXED_WIDTHS.get(wire_type) or _read_varint(stream)
            )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_proto_fields(message))
    [score] = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    text = fields[_TEXT].decode().replace(SPACE_MARK, " ")
    return Piece(text, score, PieceType(fields.get(_KIND, PieceType.NORMAL)))


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by id, and its encoding and decoding settings."""

    pieces: list[Piece]
    merges_pairs: bool
    drops_first_space: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        fields = list(_iter_proto_fields(content))
        trainer = dict(_iter_proto_fields(dict(fields).get(_TRAINER, b"")))
        normalizer = dict(_iter_proto_fields(dict(fields).get(_NORMALIZER, b"")))
        pieces = [
            _parse_piece(value)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        if algorithm not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        return cls(
            pieces,
            algorithm == _BPE,
            any(
                normalizer.get(flag, 1)
                for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES)
            ),
            trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )
