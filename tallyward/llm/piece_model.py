"""SentencePiece vocabulary loading and Viterbi segmentation of sorted words with shared-prefix reuse.

A unigram model selects the pieces with the highest total score. BPE scores are only merge ranks, but the BPE
output is the unique sequence in which every adjacent pair is compatible: running the merges on the pair's text
alone reproduces that pair (Berglund and van der Merwe, 2023). The same search therefore handles both model
types, with the BPE constraint that each piece must be compatible with the previous one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES_FIELD, _TRAINER_FIELD, _TYPE_FIELD = 1, 2, 3
_UNIGRAM_MODEL, _BPE_MODEL = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """Contents of a SentencePiece ``.model`` file, indexed by piece id."""

    serialized: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model whose pieces do not cross word boundaries."""
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        fields = list(_fields(serialized))
        kinds = [
            dict(_fields(value)).get(_TYPE_FIELD, NORMAL)
            for field_number, value in fields
            if field_number == _PIECES_FIELD
        ]
        model_type = dict(_fields(dict(fields).get(_TRAINER_FIELD, b""))).get(
            _TYPE_FIELD, _UNIGRAM_MODEL
        )
        ids = list(range(len(kinds)))
        pieces = processor.id_to_piece(ids)
        if model_type not in (_UNIGRAM_MODEL, _BPE_MODEL) or set(kinds) - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                f"{path} is not a unigram or BPE model without user-defined and unused pieces"
            )
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece, kind in zip(pieces, kinds)
            if kind == NORMAL
        ):
            raise ValueError(f"{path} has pieces that span words")
        return cls(
            serialized,
            pieces,
            processor.get_score(ids),
            kinds,
            model_type == _BPE_MODEL,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + length]
            pos += length


@dataclass(slots=True)
class _Edge:
    """A Viterbi lattice edge for one piece. ``may_follow`` caches its compatibility with preceding pieces."""

    length: int
    score: float
    may_follow: dict[str, bool]
    text: str
    ids_backwards: tuple[int, ...]


class _SuffixState(dict):
    """Automaton state for the longest input suffix that is a piece prefix. Maps each character to the next state."""

    __slots__ = ("edges", "_segmenter", "_text")

    def __init__(self, segmenter: Segmenter, text: str, edges: list[_Edge]):
        super().__init__()
        self.edges = edges
        self._segmenter = segmenter
        self._text = text

    def __missing__(self, character: str) -> _SuffixState:
        self[character] = self._segmenter.suffix(self._text + character)
        return self[character]


class Segmenter:
    """Segments boundary-marked words into a model's pieces. Lookup tables are populated lazily."""

    def __init__(self, model: PieceModel):
        entries = list(enumerate(zip(model.pieces, model.scores, model.kinds)))
        self._is_bpe = model.is_bpe
        self._scores = {
            piece: score for _, (piece, score, kind) in entries if kind == NORMAL
        }
        self._edges = {
            piece: _Edge(
                len(piece),
                0.0 if model.is_bpe else score,
                {"": True},
                piece,
                (piece_id,),
            )
            for piece_id, (piece, score, kind) in entries
            if kind == NORMAL
        }
        self._beginnings = {
            piece[:end] for piece in self._scores for end in range(1, len(piece) + 1)
        }
        self._byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece_id, (piece, _, kind) in entries
            if kind == BYTE
        }
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._unknown_score = (
            0.0 if model.is_bpe else min(self._scores.values()) - _UNKNOWN_PENALTY
        )
        self._suffixes = {"": _SuffixState(self, "", [])}

    def segment(
        self, words: Sequence[str], prefix_lengths: Sequence[int]
    ) -> tuple[list[int], list[int]]:
        """Segment sorted words, given the number of leading characters each shares with the previous word.

        Sorted order is a depth-first traversal of the words' trie. The stacks hold the forward score and the best
        last piece for each node on the current path, so each word only computes the nodes below its shared prefix.
        Returns the concatenated piece ids, reversed within each word, and the end offset of each word's ids.
        """
        stack_size = max(map(len, words), default=0) + 1
        states = [self._suffixes[""]] * stack_size
        forward_scores = [0.0] * stack_size
        best_edges = [_Edge(0, 0.0, {}, "", ())] * stack_size
        last_pieces = [""] * stack_size
        ids = []
        end_offsets = []
        neg_inf = -math.inf
        for word, depth in zip(words, prefix_lengths):
            state = states[depth]
            for character in word[depth:]:
                depth += 1
                states[depth] = state = state[character]
                best_score = neg_inf
                for edge in state.edges:
                    start = depth - edge.length
                    score = forward_scores[start] + edge.score
                    if self._is_bpe:
                        is_compatible = edge.may_follow.get(last_pieces[start])
                        if (
                            is_compatible
                            or is_compatible is None
                            and self._compatible(last_pieces[start], edge)
                        ):
                            best_score, best_edge = score, edge
                            break
                    elif score > best_score:
                        best_score, best_edge = score, edge
                forward_scores[depth], best_edges[depth], last_pieces[depth] = (
                    best_score,
                    best_edge,
                    best_edge.text,
                )
            while depth:
                edge = best_edges[depth]
                ids += edge.ids_backwards
                depth -= edge.length
            end_offsets.append(len(ids))
        return ids, end_offsets

    def suffix(self, text: str) -> _SuffixState:
        """Return the state reached after ``text``, with edges for all pieces that end there, longest first."""
        while len(text) > 1 and text not in self._beginnings:
            text = text[1:]
        if text not in self._suffixes:
            if text[-1] not in self._edges:
                self._edges[text[-1]] = self._fallback(text[-1])
            suffixes = (text[start:] for start in range(len(text)))
            self._suffixes[text] = _SuffixState(
                self,
                text,
                [self._edges[suffix] for suffix in suffixes if suffix in self._edges],
            )
        return self._suffixes[text]

    def _fallback(self, character: str) -> _Edge:
        """Build the edge for an out-of-vocabulary character, using byte pieces if available, else the unknown id."""
        ids = (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._unknown_id]
        )
        return _Edge(
            1, self._unknown_score, {"": True}, character, tuple(reversed(ids))
        )

    def _compatible(self, prev_piece: str, edge: _Edge) -> bool:
        """Check and cache whether BPE merges (highest score first, leftmost on ties) reproduce the two pieces."""
        symbols = list(prev_piece + edge.text)
        get_score = self._scores.get
        neg_inf = -math.inf
        merge_scores = [
            get_score(left + right, neg_inf) for left, right in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > neg_inf:
            pos = merge_scores.index(best_score)
            symbols[pos] += symbols.pop(pos + 1)
            del merge_scores[pos]
            if pos:
                merge_scores[pos - 1] = get_score(
                    symbols[pos - 1] + symbols[pos], neg_inf
                )
            if pos < len(merge_scores):
                merge_scores[pos] = get_score(symbols[pos] + symbols[pos + 1], neg_inf)
        edge.may_follow[prev_piece] = symbols == [prev_piece, edge.text]
        return edge.may_follow[prev_piece]
