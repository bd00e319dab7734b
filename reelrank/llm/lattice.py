"""Subword segmentation lattice and forward-backward algorithm for a unigram language model (Kudo, 2018)."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from reelrank.kernels import arrays

# Strings up to this length are processed as a vectorized batch, one byte per step.
MAX_VECTORIZED_BYTES = 2048

# The trie consumes one nibble per step. Each node is a row: 16 children, an end-of-string slot, and the id of the
# piece ending at that node.
_STOP, _PIECE, _ROW = 16, 17, 18
_ROOT = _ROW
_SUBWORD_PATTERN = re.compile(rb" ?[^\x20\x09-\x0DA-Z]*")
_END_PROBABILITY = 1e-3
_ZIPF_OFFSET = 10


class _Edges(NamedTuple):
    """A batch of lattice edges: pieces spanning byte offsets ``tails`` to ``heads``, at most one per string."""

    tails: np.ndarray
    heads: np.ndarray
    pieces: np.ndarray


class _NibbleBuffer(NamedTuple):
    """Concatenated strings split into high and low nibbles, with a stop sentinel after each string."""

    high: np.ndarray
    low: np.ndarray
    firsts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> _NibbleBuffer:
        lengths = arrays.to_numpy(pc.binary_length(strings))
        data = np.frombuffer(b" ".join([*arrays.to_numpy(strings), b""]), np.uint8)
        starts = arrays.starts(lengths + 1)
        high = data >> 4
        high[starts + lengths] = _STOP
        return cls(high, data & 15, starts, starts + lengths)


def _build_trie(pieces: Iterable[bytes]) -> np.ndarray:
    empty_row = [0] * _PIECE + [-1]
    rows = empty_row * 2
    for piece_id, piece in enumerate(pieces):
        node = _ROOT
        for nibble in (nibble for byte in piece for nibble in divmod(byte, 16)):
            if not rows[node + nibble]:
                rows[node + nibble] = len(rows)
                rows += empty_row
            node = rows[node + nibble]
        rows[node + _PIECE] = piece_id
    return np.array(rows, np.int32)


@dataclass(frozen=True)
class PieceModel:
    """Unigram model that treats a text as independent ``pieces`` followed by an end-of-text token.

    ``log_weights`` holds each piece's natural log-probability, with the end-of-text token last. A word's first piece
    starts with a space. Every single byte is a piece, so every string has a segmentation.
    """

    pieces: tuple[bytes, ...]
    log_weights: np.ndarray
    trie: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> PieceModel:
        """Build from log-probabilities, dropping pieces that cannot occur in a lowercased word and renormalizing."""
        vocab = {
            piece: score
            for piece, score in scores.items()
            if piece and _SUBWORD_PATTERN.fullmatch(piece)
        }
        vocab = (
            dict.fromkeys(
                (bytes([byte]) for byte in range(256)), min(vocab.values(), default=0.0)
            )
            | vocab
        )
        log_probs = np.array(list(vocab.values()), np.float64)
        log_probs += math.log1p(-_END_PROBABILITY) - np.logaddexp.reduce(log_probs)
        return cls(
            tuple(vocab),
            np.append(log_probs, math.log(_END_PROBABILITY)),
            _build_trie(vocab),
        )

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log-probabilities. BPE scores are integer ranks, which are converted to probabilities
        using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        if np.array_equal(scores, np.round(scores)):
            scores = -np.log(
                np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_OFFSET
            )
        pieces = (
            piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for piece in processor.id_to_piece(ids)
        )
        return cls.from_scores(dict(zip(pieces, scores)))

    def blended(self, counts: np.ndarray, prior_weight: float) -> PieceModel:
        """Return a model that interpolates this one, weighted by ``prior_weight``, with the normalized counts."""
        weights = (
            prior_weight * np.exp(self.log_weights)
            + (1 - prior_weight) * counts / counts.sum()
        )
        return replace(self, log_weights=np.log(weights))

    def log_probabilities(self, strings: pa.Array) -> np.ndarray:
        """Return each string's natural log-probability, marginalized over all segmentations."""
        scores = np.empty(len(strings))
        is_short = arrays.to_numpy(pc.binary_length(strings)) <= MAX_VECTORIZED_BYTES
        nibbles = _NibbleBuffer.of(strings.filter(is_short))
        scores[is_short] = self._forward(nibbles, self._edges(nibbles))[nibbles.stops]
        scores[~is_short] = [
            self._forward_alone(string)
            for string in strings.filter(~is_short).to_pylist()
        ]
        return scores

    def expected_counts(self, strings: pa.Array, frequencies: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, weighting the strings by ``frequencies``."""
        nibbles = _NibbleBuffer.of(strings)
        edges = list(self._edges(nibbles))
        forward = self._forward(nibbles, edges)
        counts = np.zeros(len(self.log_weights))
        backward = np.full(len(forward), -np.inf)
        backward[nibbles.stops] = np.log(frequencies) - forward[nibbles.stops]
        for tails, heads, pieces in reversed(edges):
            suffix_scores = self.log_weights[pieces] + backward[heads]
            backward[tails] = np.logaddexp(backward[tails], suffix_scores)
            np.add.at(counts, pieces, np.exp(forward[tails] + suffix_scores))
        return counts

    def _edges(self, nibbles: _NibbleBuffer) -> Iterator[_Edges]:
        """Yield all lattice edges, ordered by start offset within each string."""
        starts = nibbles.firsts
        while len(starts := starts[nibbles.high[starts] != _STOP]):
            heads, nodes, depth = starts, _ROOT, 0
            while len(heads):
                nodes = self.trie.take(
                    self.trie.take(nodes + nibbles.high.take(heads))
                    + nibbles.low.take(heads)
                )
                active = np.flatnonzero(nodes)
                heads = heads.take(active) + 1
                nodes = nodes.take(active)
                depth = depth + 1
                pieces = self.trie.take(nodes + _PIECE)
                if len(matches := np.flatnonzero(pieces >= 0)):
                    ends = heads.take(matches)
                    yield _Edges(ends - depth, ends, pieces.take(matches))
            starts = starts + 1

    def _forward(self, nibbles: _NibbleBuffer, edges: Iterable[_Edges]) -> np.ndarray:
        forward = np.full(len(nibbles.high), -np.inf)
        forward[nibbles.firsts] = 0
        for tails, heads, pieces in edges:
            forward[heads] = np.logaddexp(
                forward[heads], forward[tails] + self.log_weights[pieces]
            )
        return forward

    def _forward_alone(self, string: bytes) -> float:
        """Run the forward pass on one long string, storing only the offsets within one piece length."""
        trie = memoryview(self.trie)
        weights = memoryview(self.log_weights)
        forward = {0: 0.0}
        for tail in range(len(string)):
            prefix_score, node = forward.pop(tail), _ROOT
            for head in range(tail + 1, len(string) + 1):
                high, low = divmod(string[head - 1], 16)
                if not (node := trie[trie[node + high] + low]):
                    break
                if (piece := trie[node + _PIECE]) >= 0:
                    path_score = prefix_score + weights[piece]
                    head_score = forward.get(head, -math.inf)
                    forward[head] = max(path_score, head_score) + math.log1p(
                        math.exp(-abs(path_score - head_score))
                    )
        return forward[len(string)]
