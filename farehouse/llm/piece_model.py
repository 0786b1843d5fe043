"""Parser for SentencePiece model files (protobuf format)."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Field numbers and enum values from the public sentencepiece_model.proto.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_ALGORITHM = 3
TRAINER_SPACE_AS_SUFFIX = 24
TRAINER_BYTE_FALLBACK = 35
TRAINER_UNKNOWN_SURFACE = 44
NORMALIZER_RULES = 2
NORMALIZER_DUMMY_PREFIX = 3
NORMALIZER_TRIMS_SPACES = 4
NORMALIZER_MARKS_SPACES = 5
BPE_ALGORITHM = 2


class PieceType(IntEnum):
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


@dataclass(frozen=True)
class PieceModel:
    """A parsed model. Pieces are ordered by id, with space marks replaced by plain spaces."""

    pieces: list[Piece]
    dummy_prefix: bool
    unknown_surface: str


def read_model_file(path: str | None = None) -> bytes:
    """Read a local model file, defaulting to the 32k BPE model in the `TOKENIZER_DIR` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give the path of a SentencePiece model, or set TOKENIZER_DIR."
        )
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    ).read_bytes()


def parse_model(content: bytes) -> PieceModel:
    """Parse a BPE model with byte fallback and no normalisation. Raise ValueError for unsupported models."""
    sections = list(_fields(content))
    trainer, normalizer = (
        dict(_fields(dict(sections).get(field, b"")))
        for field in (MODEL_TRAINER, MODEL_NORMALIZER)
    )
    pieces = [
        _parse_piece(dict(_fields(value)))
        for field_number, value in sections
        if field_number == MODEL_PIECE
    ]
    mergeable = {piece.text for piece in pieces if piece.kind == PieceType.NORMAL}
    unsupported = {
        "is not BPE": trainer.get(TRAINER_ALGORITHM) != BPE_ALGORITHM,
        "has no byte fallback": not trainer.get(TRAINER_BYTE_FALLBACK),
        "normalises text": normalizer.get(NORMALIZER_RULES)
        or normalizer.get(NORMALIZER_TRIMS_SPACES, True),
        "puts spaces after words": trainer.get(TRAINER_SPACE_AS_SUFFIX),
        "does not mark spaces": not normalizer.get(NORMALIZER_MARKS_SPACES, True),
        "has reserved pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
        "has pieces that span words": any(
            " " in text.lstrip(" ") or "\n" in text != "\n" for text in mergeable
        ),
        "has pieces of unlisted characters": not mergeable.issuperset(
            "".join(mergeable)
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"This SentencePiece model is not supported: it {', '.join(reasons)}."
        )
    unknown_surface = trainer.get(TRAINER_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
    return PieceModel(
        pieces, bool(normalizer.get(NORMALIZER_DUMMY_PREFIX, True)), unknown_surface
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(
        fields[PIECE_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        PieceType(fields.get(PIECE_KIND, PieceType.NORMAL)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message: varints as ints, other values as bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
