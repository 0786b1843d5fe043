"""SentencePiece BPE tokenization without applying the merges to the input text.

A piece sequence is a valid encoding if and only if every adjacent pair is *compatible*: encoding their
concatenation yields the same two pieces. Every prefix of an encoding is therefore also valid, and exactly one
piece ending at each position is compatible with the last piece of the preceding prefix. An Aho-Corasick automaton
finds the candidates, a dynamic programming table stores the compatible one, and backtracking recovers the ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from math import inf
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.piece_model import SPACE_MARK, PieceType, PieceModel, parse_model

# Pieces never cross these word boundaries, so each word is encoded and cached independently.
WORDS = re.compile(r" *[^ \n]+| +|\n")
UNDECODABLE_BYTES = re.compile(r"[\udc80-\udcff]")

MAX_CACHE_SIZE = 300_000
MAX_CACHE_KEY_LENGTH = 48


class Merge(NamedTuple):
    """A BPE merge step: its score and the piece's first and last symbols after the merge."""

    score: float
    first: str
    last: str


class BoundedCache(dict):
    """A memoization cache that is cleared when full. Cache hits run no Python code."""

    def __init__(self, function: Callable[[Any], Any]):
        self.function = function

    def __missing__(self, key: str | tuple) -> Any:
        if len(self) >= MAX_CACHE_SIZE:
            self.clear()
        value = self.function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class PieceCodec:
    """An encoder and decoder that matches the sentencepiece library, without BOS/EOS ids or sampling."""

    def __init__(self, model: PieceModel):
        self.size = len(model.pieces)
        self.id_type = np.min_scalar_type(self.size)
        self.prefix = " " if model.dummy_prefix else ""
        self._scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        self._piece_ids = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == PieceType.NORMAL:
                self._piece_ids[piece.text] = self.id_type.type(piece_id).tobytes()
                surfaces.append(piece.text.encode())
            elif piece.kind == PieceType.BYTE:
                byte = int(piece.text.strip("<>"), 16)
                self._byte_ids[byte] = self.id_type.type(piece_id).tobytes()
                surfaces.append(bytes([byte]))
            else:
                surfaces.append(
                    model.unknown_surface.encode()
                    if piece.kind == PieceType.UNKNOWN
                    else b""
                )
        self._surfaces = pa.array(surfaces)
        self._kinds = np.array([piece.kind for piece in model.pieces], np.uint8)
        # The automaton cannot be empty, so fall back to single characters if the model has no merges.
        self.merged_pieces = [text for text in self._scores if len(text) > 1] or list(
            self._scores
        )
        self._automaton = ahocorasick.Automaton()
        for text in self.merged_pieces:
            self._automaton.add_word(text, text)
        self._automaton.make_automaton()
        self._histories = BoundedCache(self._history)
        self._compatible = BoundedCache(self.is_compatible)
        self._words = BoundedCache(self._encode_word)

    def normalised(self, text: str) -> str:
        """Replace space marks with spaces and prepend the dummy prefix, if any. Empty text stays empty."""
        return self.prefix + text.replace(SPACE_MARK, " ") if text else ""

    def ids_of(self, symbol: str) -> bytes:
        """Return the packed id of a piece, or the byte fallback ids of an out-of-vocabulary character."""
        return self._piece_ids.get(symbol) or b"".join(
            self._byte_ids[byte] for byte in symbol.encode()
        )

    def encode(self, text: str) -> bytes:
        """Encode text to token ids, packed as `id_type`."""
        return b"".join(
            map(self._words.__getitem__, WORDS.findall(self.normalised(text)))
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        encoded = [self.encode(text) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)]) // self.id_type.itemsize
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), self.id_type).astype(np.int32)
        )

    def decode_all(self, ids: pa.ListArray) -> list[str]:
        """Decode null-free id lists to text. Control ids are dropped, and each invalid UTF-8 byte becomes U+FFFD."""
        flat_ids = ids.flatten().to_numpy()
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        # Split at control ids, so that bytes on either side are not decoded as one character.
        boundaries = np.union1d(
            offsets, np.flatnonzero(self._kinds.take(flat_ids) == PieceType.CONTROL)
        )
        segments = pc.binary_join(
            pa.ListArray.from_arrays(boundaries, self._surfaces.take(flat_ids)), b""
        ).to_pylist()
        texts = []
        for (start, end), (seg_start, seg_end) in zip(
            pairwise(offsets), pairwise(np.searchsorted(boundaries, offsets))
        ):
            kinds = (self._kinds[piece_id] for piece_id in flat_ids[start:end])
            starts_with_normal = (
                next((kind for kind in kinds if kind != PieceType.CONTROL), None)
                == PieceType.NORMAL
            )
            text = "".join(map(_decode_utf8_lossy, segments[seg_start:seg_end]))
            texts.append(text.removeprefix(self.prefix) if starts_with_normal else text)
        return texts

    def _encode_word(self, word: str) -> bytes:
        # last_piece[n] is the last piece of word[:n]: the final character, unless a longer piece is compatible.
        last_piece = ["", *word]
        compatible = self._compatible
        matched_end = -1
        for end, piece in self._automaton.iter(word):
            if (
                end != matched_end
                and compatible[last_piece[end + 1 - len(piece)], piece]
            ):
                last_piece[end + 1], matched_end = piece, end
        ids, end = [], len(word)
        while end:
            piece = last_piece[end]
            ids.append(self.ids_of(piece))
            end -= len(piece)
        return b"".join(ids[::-1])

    def _history(self, piece: str) -> list[Merge]:
        """Return the merges that build a piece from its characters plus a final sentinel, or [] if unreachable."""
        symbols, merges = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -inf:
                return []
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            merges.append(Merge(best_score, symbols[0], symbols[-1]))
        return [*merges, Merge(-inf, piece, piece)]

    def is_compatible(self, pair: tuple[str, str]) -> bool:
        """Replay both merge histories (best score first, leftmost on ties) and check no merge crosses the boundary."""
        left, right = pair
        if not (left and self._histories[right]):
            return bool(self._histories[right])
        left_merges = iter(self._histories[left])
        right_merges = iter(self._histories[right])
        left_merge = next(left_merges)
        right_merge = next(right_merges)
        left_symbol, right_symbol = left[-1], right[0]
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -inf)
            if (
                boundary_score > left_merge.score
                and boundary_score >= right_merge.score
            ):
                return False
            if left_merge.score == right_merge.score == -inf:
                return True
            if left_merge.score >= right_merge.score:
                left_symbol = left_merge.last
                left_merge = next(left_merges)
            else:
                right_symbol = right_merge.first
                right_merge = next(right_merges)


@lru_cache(maxsize=1)
def codec_of(model_file: bytes) -> PieceCodec:
    """Return the model's codec, cached per Python worker so that later tasks reuse its internal caches."""
    return PieceCodec(parse_model(model_file))


def _decode_utf8_lossy(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return UNDECODABLE_BYTES.sub("�", content.decode(errors="surrogateescape"))
