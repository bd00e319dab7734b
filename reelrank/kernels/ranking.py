"""Top-k retrieval for a batch of queries against one block of movies.

Matches are sorted by score (rounded to nine decimals) descending, then by movie id ascending, so results don't
depend on how the computation was partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np

from reelrank.kernels.arrays import (
    lookup_indices,
    parent_indices,
    positions_in_list,
    starts,
    normalize_rows,
)

SCORE_SCALE = 1e9
# Sentinel lower than any cosine similarity.
NO_SCORE_FLOOR = -2.0
# Chunk dimensions for computing the score matrix.
_CHUNK_QUERIES = 256
_CHUNK_MOVIES = 4096
# With at most this many matches per query in a chunk, ranking them later is cheaper than raising the threshold.
_SPARSE_MATCHES_PER_QUERY = 2


class Matches(NamedTuple):
    """Parallel arrays of query row indices, movie ids and scores."""

    row: np.ndarray
    movie_id: np.ndarray
    score: np.ndarray


class QueryBlock(NamedTuple):
    """Normalized query vectors, each with a ``top_k`` and a ``floor`` (a lower bound on its k-th best score).

    ``excluded_ids`` is sorted ascending, and ``excluded_rows`` gives the query that each exclusion applies to.
    """

    vectors: np.ndarray
    top_k: np.ndarray
    floor: np.ndarray
    excluded_rows: np.ndarray
    excluded_ids: np.ndarray

    @classmethod
    def of(
        cls,
        vectors: np.ndarray,
        top_k: np.ndarray,
        excluded_rows: np.ndarray,
        excluded_ids: np.ndarray,
    ) -> Self:
        """Build a query block by normalizing the vectors, sorting the exclusions and initializing the score floors."""
        order = np.argsort(excluded_ids)
        floor = np.full(len(vectors), NO_SCORE_FLOOR)
        return cls(
            normalize_rows(vectors),
            top_k.astype(np.int64),
            floor,
            excluded_rows[order],
            excluded_ids[order],
        )


def find_candidates(
    queries: QueryBlock, rows: np.ndarray, movie_ids: np.ndarray, vectors: np.ndarray
) -> Iterator[Matches]:
    """Yield top-k candidates for the queries at ``rows``. ``rows`` and ``movie_ids`` must be sorted ascending.

    Updates the queries' score floors in place so that later movie blocks yield fewer candidates.
    """
    exclusion_starts = np.searchsorted(queries.excluded_ids, movie_ids)
    n_exclusions = (
        np.searchsorted(queries.excluded_ids, movie_ids, side="right")
        - exclusion_starts
    )
    excluded_cols = parent_indices(n_exclusions)
    excluded_rows = lookup_indices(
        rows,
        queries.excluded_rows[
            exclusion_starts[excluded_cols] + positions_in_list(n_exclusions)
        ],
    )
    for query_start in range(0, len(rows), _CHUNK_QUERIES):
        chunk = rows[query_start : query_start + _CHUNK_QUERIES]
        in_query_chunk = (excluded_rows >= query_start) & (
            excluded_rows < query_start + len(chunk)
        )
        masked_rows = excluded_rows[in_query_chunk] - query_start
        masked_cols = excluded_cols[in_query_chunk]
        threshold = _TopKThreshold(
            queries.top_k[chunk], queries.floor[chunk], len(movie_ids)
        )
        for movie_start in range(0, len(movie_ids), _CHUNK_MOVIES):
            scores = (
                queries.vectors[chunk]
                @ vectors[movie_start : movie_start + _CHUNK_MOVIES].T
            )
            in_movie_chunk = (masked_cols >= movie_start) & (
                masked_cols < movie_start + _CHUNK_MOVIES
            )
            scores[
                masked_rows[in_movie_chunk], masked_cols[in_movie_chunk] - movie_start
            ] = -np.inf
            row, column = threshold.admit(scores)
            yield Matches(
                chunk[row], movie_ids[movie_start + column], scores[row, column]
            )
        queries.floor[chunk] = threshold.floor


class _TopKThreshold:
    """Tracks a lower bound on each query's k-th best score so far.

    Movies are assigned to buckets, and each bucket stores its maximum score. The k-th largest maximum is a valid
    lower bound and is much cheaper to compute than the exact k-th best score.
    """

    def __init__(self, top_k: np.ndarray, floor: np.ndarray, n_movies: int):
        self._top_k, self.floor = top_k, floor
        self._needed = np.rint(floor * SCORE_SCALE)
        self._maxima = np.full(
            (len(top_k), max(1, min(n_movies, 1 << int(4 * top_k.max()).bit_length()))),
            NO_SCORE_FLOOR,
        )
        self._next_stripe = 0

    def admit(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, column) indices of top-k candidates. Columns must be in movie id order across calls."""
        threshold = self._needed
        candidate_mask = _meets_threshold(scores, self._needed)
        if np.count_nonzero(candidate_mask) > _SPARSE_MATCHES_PER_QUERY * len(scores):
            lower_bound = self._raised(scores)
            threshold, self._needed = np.maximum(threshold, lower_bound), np.maximum(
                threshold, lower_bound + 1
            )
            candidate_mask = _meets_threshold(scores, threshold)
        row, column = np.divmod(np.flatnonzero(candidate_mask), scores.shape[1])
        # Only the first top_k movies tied at the threshold can qualify; later movies must exceed it.
        excess = np.rint(scores[row, column] * SCORE_SCALE) - threshold[row]
        keep_mask = excess > 0
        tie_idx = np.flatnonzero(excess == 0)
        keep_mask[tie_idx] = (
            positions_in_list(np.bincount(row[tie_idx], minlength=len(scores)))
            < self._top_k[row[tie_idx]]
        )
        return row[keep_mask], column[keep_mask]

    def _raised(self, scores: np.ndarray) -> np.ndarray:
        n_rows, n_buckets = self._maxima.shape
        bucket_maxima = self._maxima[
            :, self._next_stripe : self._next_stripe + scores.shape[1]
        ]
        width = bucket_maxima.shape[1]
        bucketed_scores = scores[:, : scores.shape[1] // width * width].reshape(
            n_rows, -1, width
        )
        np.maximum(bucket_maxima, bucketed_scores.max(axis=1), out=bucket_maxima)
        self._next_stripe = (self._next_stripe + width) % n_buckets
        kth_max = np.sort(self._maxima, axis=1)[
            np.arange(n_rows), np.maximum(n_buckets - self._top_k, 0)
        ]
        kth_max[self._top_k > n_buckets] = NO_SCORE_FLOOR
        self.floor = np.maximum(self.floor, kth_max)
        return np.rint(kth_max * SCORE_SCALE)


def _meets_threshold(scores: np.ndarray, scaled_threshold: np.ndarray) -> np.ndarray:
    return scores >= ((scaled_threshold - 0.51) / SCORE_SCALE)[:, None]


def _concat_matches(parts: Iterable[Matches]) -> Matches:
    empty = Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return Matches(*map(np.concatenate, zip(empty, *parts)))


def _top_k_indices(
    matches: Matches, top_k: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's ``top_k`` matches in rank order, and their 1-based ranks."""
    row, movie_id, score = matches
    # Pack row and score into one integer key. A single-key sort is fast, and only ties need a secondary sort by id.
    sort_key = (row << 32) - np.rint(score * SCORE_SCALE).astype(np.int64)
    counts = np.bincount(row, minlength=len(top_k))
    cutoff_idx = starts(counts) + np.minimum(counts, top_k) - 1
    order = np.flatnonzero(sort_key <= np.sort(sort_key)[cutoff_idx[row]])
    order = order[np.argsort(sort_key[order])]
    is_tie = np.diff(sort_key[order]) == 0
    tie_idx = np.flatnonzero(np.append(is_tie, False) | np.append(False, is_tie))
    order[tie_idx] = order[tie_idx][
        np.lexsort((movie_id[order[tie_idx]], sort_key[order[tie_idx]]))
    ]
    rank = positions_in_list(np.bincount(row[order], minlength=len(top_k))) + 1
    in_top_k = rank <= top_k[row[order]]
    return order[in_top_k], rank[in_top_k].astype(np.int32)


def merge_top_k(
    parts: Iterable[Matches], top_k: np.ndarray
) -> tuple[Matches, np.ndarray]:
    """Merge partial results into each query's sorted ``top_k`` matches and their 1-based ranks."""
    matches = _concat_matches(parts)
    order, rank = _top_k_indices(matches, top_k)
    return Matches(*(column[order] for column in matches)), rank


class TopKAccumulator:
    """Accumulates top-k matches in bounded memory, updating a query's score floor once it has k matches.

    Matches are ranked by a score that may be approximate; their exact scores are stored alongside.
    """

    def __init__(self, queries: QueryBlock):
        self._queries = queries
        self._parts = []
        self._true_scores = [np.empty(0)]
        self._n_listed = self._n_waiting = 0

    def add(self, matches: Matches, exact_scores: np.ndarray) -> None:
        """Buffer new matches. Each (query, movie) pair must be added at most once."""
        self._parts.append(matches)
        self._true_scores.append(exact_scores)
        self._n_waiting += len(exact_scores)

    def trim(self) -> None:
        """Prune to the top k per query if the buffer has more than doubled since it was last pruned."""
        if self._n_waiting > self._n_listed:
            self.best()

    def best(self) -> Matches:
        """Prune the buffer and return the current top-k matches with their exact scores."""
        matches = _concat_matches(self._parts)
        order, rank = _top_k_indices(matches, self._queries.top_k)
        top_matches = Matches(*(column[order] for column in matches))
        exact_scores = np.concatenate(self._true_scores)[order]
        self._parts, self._true_scores, self._n_listed, self._n_waiting = (
            [top_matches],
            [exact_scores],
            len(order),
            0,
        )
        is_kth = rank == self._queries.top_k[top_matches.row]
        np.maximum.at(
            self._queries.floor, top_matches.row[is_kth], top_matches.score[is_kth]
        )
        return top_matches._replace(score=exact_scores)
