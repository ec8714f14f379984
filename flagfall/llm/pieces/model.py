"""Reading a SentencePiece model file, which is one protocol buffer message."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple, Self

SPACE_MARK = "▁"

# Protobuf field numbers, one line per message: model, piece, trainer spec and normaliser spec.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

_VARINT, _LENGTH_PREFIXED = 0, 2
_FIXED_WIDTHS = {1: 8, 5: 4}


class Algorithm(IntEnum):
    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHARACTER = 4


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Piece types that represent literal text.
TEXT_PIECE_TYPES = (PieceType.NORMAL, PieceType.USER_DEFINED)


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by piece id, and its tokenization settings."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> Self:
        """Parse a serialised model, raising ``ValueError`` on unsupported features to avoid encoding incorrectly."""
        fields = dict(_parse_fields(model_bytes))
        trainer, normaliser = (
            dict(_parse_fields(fields.get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER)
        )
        model = cls(
            pieces=[
                _parse_piece(dict(_parse_fields(value)))
                for field_number, value in _parse_fields(model_bytes)
                if field_number == _PIECES
            ],
            algorithm=Algorithm(trainer.get(_ALGORITHM, Algorithm.UNIGRAM)),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normaliser.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            remove_extra_spaces=bool(normaliser.get(_REMOVE_EXTRA_SPACES, True)),
        )
        piece_types = {piece.kind for piece in model.pieces}
        texts = model.ids_of(PieceType.NORMAL).keys()
        unsupported = {
            "no unknown piece": PieceType.UNKNOWN not in piece_types,
            "neither unigram nor BPE pieces": model.algorithm
            not in (Algorithm.UNIGRAM, Algorithm.BPE),
            "unused pieces": PieceType.UNUSED in piece_types,
            "a bare space in a user-defined piece": " "
            in "".join(model.ids_of(PieceType.USER_DEFINED)),
            "characters in its pieces that are no pieces themselves": {
                SPACE_MARK,
                *"".join(texts),
            }
            - texts,
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normaliser.get(_ESCAPE_SPACES, True),
            "a denormaliser": dict(_parse_fields(fields.get(_DENORMALISER, b""))).get(
                _CHARACTER_MAP
            ),
        }
        if violations := [
            feature for feature, present in unsupported.items() if present
        ]:
            raise ValueError(f"cannot compile a model with {violations[0]}")
        return model

    def ids_of(self, *piece_types: PieceType) -> dict[str, int]:
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind in piece_types
        }

    def user_defined_pattern(self) -> re.Pattern[bytes]:
        """Matches the longest user-defined piece at a place, and nothing in a model without any."""
        longest_first = sorted(
            self.ids_of(PieceType.USER_DEFINED), key=len, reverse=True
        )
        return re.compile("|".join([*map(re.escape, longest_first), "(?!)"]).encode())


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        elif wire_type == _LENGTH_PREFIXED:
            length, start = _read_varint(message, offset)
            value = message[start : start + length]
            offset = start + length
        elif width := _FIXED_WIDTHS.get(wire_type):
            value = message[offset : offset + width]
            offset = offset + width
        else:
            raise ValueError("not a SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("not a SentencePiece model")
