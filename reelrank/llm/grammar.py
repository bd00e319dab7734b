"""Re-Pair grammar compression (Larsson and Moffat, 1999) for id sequences, with random-access decoding."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.kernels import arrays

# Storing a rule costs four symbols, so it only saves space from the fifth occurrence on.
_MIN_PAIR_COUNT = 5
_SYMBOLS_PER_SEEK_POINT = 256


def _symbol_dtype(n_terminals: int) -> np.dtype:
    """Return uint16 if that leaves at least half of the symbol range for rules, otherwise uint32."""
    return np.dtype("<u2" if n_terminals <= 1 << 15 else "<u4")


def _replace_pairs(
    sequence: np.ndarray, first_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the most frequent pairs with new rules in one round, returning the compressed sequence and the rules.

    When occurrences overlap, the more frequent pair takes precedence, as it would if rules were created sequentially.
    """
    pairs = (
        np.column_stack([sequence[:-1], sequence[1:]])
        .view(f"<u{2 * sequence.itemsize}")
        .ravel()
    )
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    selected = unique_pairs[
        frequent[np.argsort(-counts[frequent], kind="stable")[:max_rules]]
    ]
    rank = arrays.to_numpy(
        pc.index_in(pairs, value_set=pa.array(selected)).fill_null(len(selected))
    )

    # Break ties in favor of even positions, so that a run of one symbol is halved.
    priority = np.pad(2 * rank, 1, constant_values=2 * len(selected))
    priority[2::2] += 1
    starts = np.flatnonzero(
        (priority[1:-1] < priority[:-2])
        & (priority[1:-1] < priority[2:])
        & (rank < len(selected))
    )
    saves_space = np.bincount(rank[starts], minlength=len(selected)) >= _MIN_PAIR_COUNT
    starts = starts[saves_space[rank[starts]]]

    compressed = sequence.copy()
    compressed[starts] = (first_symbol - 1 + np.cumsum(saves_space))[rank[starts]]
    return np.delete(compressed, starts + 1), selected[saves_space].view(sequence.dtype)


@dataclass(frozen=True)
class Grammar:
    """A compressed id sequence. Symbols index the ``terminals`` (the distinct input ids) first, then the rules.

    ``rules`` holds two symbols per rule, and ``lengths`` the number of ids each rule expands to. ``marks`` holds the
    seek points: the decoded offset of every 256th symbol in ``sequence``. All are little-endian unsigned integers.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, rounds: int = 4) -> Grammar:
        """Compress ``ids`` in at most ``rounds`` rounds, each allocating up to half of the unused symbols."""
        present = np.bincount(ids) > 0
        terminals = np.flatnonzero(present).astype("<u4")
        dtype = _symbol_dtype(present.sum())
        sequence = (np.cumsum(present) - 1).astype(dtype)[ids]
        rules = np.empty(0, dtype)
        lengths = np.ones(len(terminals), "<u4")
        for _ in range(rounds):
            sequence, pairs = _replace_pairs(
                sequence, len(lengths), (np.iinfo(dtype).max - len(lengths)) // 2
            )
            if not len(pairs):
                break
            rules = np.append(rules, pairs)
            lengths = np.append(lengths, lengths[pairs[::2]] + lengths[pairs[1::2]])
        seek_points = arrays.starts(lengths[sequence])[
            ::_SYMBOLS_PER_SEEK_POINT
        ].astype("<u4")
        return cls(terminals, rules, lengths[len(terminals) :], sequence, seek_points)

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each array to bytes, keyed by field name."""
        return {
            field.name: getattr(self, field.name).tobytes() for field in fields(self)
        }

    @classmethod
    def from_bytes(cls, buffers: dict[str, bytes]) -> Grammar:
        """Deserialize a grammar from the output of ``to_bytes``."""
        dtypes = dict.fromkeys(
            ("rules", "sequence"), _symbol_dtype(len(buffers["terminals"]) // 4)
        )
        return cls(
            *(
                np.frombuffer(buffers[field.name], dtypes.get(field.name, "<u4"))
                for field in fields(cls)
            )
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, reading only the symbols between the enclosing seek points."""
        first = np.searchsorted(self.marks, start, side="right") - 1
        end = np.searchsorted(self.marks, stop)
        encoded = pa.array(
            self.sequence[
                first * _SYMBOLS_PER_SEEK_POINT : end * _SYMBOLS_PER_SEEK_POINT
            ]
        ).dictionary_encode()
        ids = arrays.flat(
            self._expansions(arrays.to_numpy(encoded.dictionary)).take(encoded.indices)
        )
        return ids[start - int(self.marks[first]) :][: stop - start]

    def _expansions(self, symbols: np.ndarray) -> pa.Array:
        """Expand each symbol to its ids. A rule's right child is offset by the expanded length of its left child."""
        n_terminals = len(self.terminals)
        lengths = np.append(np.ones(n_terminals, np.int64), self.lengths)
        sizes = lengths[symbols]
        ids = np.empty(sizes.sum(), "<u4")
        offsets = arrays.starts(sizes)
        while len(symbols):
            is_leaf = symbols < n_terminals
            ids[offsets[is_leaf]] = self.terminals[symbols[is_leaf]]
            offsets, (left, right) = (
                offsets[~is_leaf],
                self.rules.reshape(-1, 2)[symbols[~is_leaf] - n_terminals].T,
            )
            symbols = np.append(left, right)
            offsets = np.append(offsets, offsets + lengths[left])
        return arrays.to_lists(ids, sizes)
