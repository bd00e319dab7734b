"""Test helpers that compare results regardless of row order and within a floating-point tolerance."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame


def collect_rows(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _non_float_key(value):
    """Build a comparison key with every float replaced by a placeholder."""
    if isinstance(value, dict):
        return [(name, _non_float_key(value[name])) for name in sorted(value)]
    if isinstance(value, list | np.ndarray):
        return [_non_float_key(entry) for entry in value]
    return "float" if isinstance(value, float) else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, dict):
        return all(
            _is_close(actual[name], expected[name], tolerance) for name in expected
        )
    if isinstance(expected, list | np.ndarray):
        return all(
            _is_close(left, right, tolerance) for left, right in zip(actual, expected)
        )
    return not isinstance(expected, float) or math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )


def assert_same_rows(
    actual: list[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: repr(_non_float_key(row)))
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert _non_float_key(left) == _non_float_key(right), f"{left} != {right}"
        assert _is_close(left, right, tolerance), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def group_ranked_lists(
    rows: list[dict], key: str
) -> dict[int, list[tuple[int, float]]]:
    """Group ranked rows into one list of (movie, score) per key. Ranks must be consecutive, starting at 1."""
    rankings = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        rankings[row[key]].append((row["movie_id"], row["score"]))
        assert row["rank"] == len(rankings[row[key]]), row
    return dict(rankings)


def assert_valid_rankings(
    rankings: dict, eligible: dict, top_k: dict | int = 20, min_recall: float = 1.0
) -> None:
    """Assert that rankings hold distinct eligible movies, correctly scored and ordered, and meet ``min_recall`` overall."""
    assert rankings.keys() <= eligible.keys()
    n_hits = n_expected = 0
    for key, full_ranking in eligible.items():
        actual, expected = (
            rankings.get(key, []),
            full_ranking[: top_k if isinstance(top_k, int) else top_k[key]],
        )
        scores = dict(actual)
        assert [movie for movie, _ in actual] == [
            movie for movie, _ in full_ranking if movie in scores
        ], key
        assert all(
            abs(scores[movie] - score) < 1e-9
            for movie, score in full_ranking
            if movie in scores
        ), key
        assert len(actual) <= len(expected), key
        n_hits = n_hits + sum(movie in scores for movie, _ in expected)
        n_expected = n_expected + len(expected)
    assert n_hits >= min_recall * n_expected, f"found {n_hits} of {n_expected}"


def assert_nearest_centroids(points: np.ndarray, assigned: np.ndarray) -> np.ndarray:
    """Assert that each point is assigned to the nearest centroid in use, and return the squared distances."""
    sq_dists = ((points - assigned) ** 2).sum(axis=1)
    assert np.all(
        sq_dists <= _min_squared_distances(points, np.unique(assigned, axis=0)) + 1e-6
    )
    return sq_dists


def assert_kmeans_converged(
    points: np.ndarray, assigned: np.ndarray, by_cosine: bool
) -> None:
    """Assert nearest-centroid assignment, at least half the centroids in use, and little gain from another iteration."""
    sq_dists, (centroids, labels) = assert_nearest_centroids(
        points, assigned
    ), np.unique(assigned, axis=0, return_inverse=True)
    max_clusters = 2 ** math.floor(math.log2(len(points)) / 2) if by_cosine else 256
    assert len(centroids) >= min(max_clusters, len(np.unique(points, axis=0))) / 2
    new_centroids = np.array(
        [
            points[labels == cluster_id].mean(axis=0)
            for cluster_id in range(len(centroids))
        ]
    )
    if by_cosine:
        new_centroids /= np.maximum(
            np.linalg.norm(new_centroids, axis=1, keepdims=True), 1e-300
        )
        assert (points @ new_centroids.T).max(axis=1).sum() < 1.005 * (
            points * assigned
        ).sum()
    else:
        assert sq_dists.sum() - _min_squared_distances(
            points, new_centroids
        ).sum() < max(0.02 * sq_dists.sum(), 1e-6)


def _min_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1) + (
        (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    ).min(axis=1)
