"""K-means for the search index: cosine on whole vectors, or Euclidean on all their subvectors at once.

Every step scans the whole table: a map-side sum per centroid followed by a small aggregation. Initialization follows
k-means|| (Bahmani et al., 2012): an oversampled candidate set is weighted using all rows, then reduced to k centroids.
Lloyd's iterations run until the improvement is negligible in every subspace and no empty cluster can be reseeded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    lit,
    pmod,
    xxhash64,
)

from reelrank.kernels import arrays
from reelrank.settings import require
from reelrank.sources.storage import read_committed_table, write_table

_CANDIDATES_PER_CENTRE = 16
_MIN_CANDIDATES = 2048
_MAX_CENTRE_BYTES = 1 << 29
_INIT_ITERATIONS = 25
_MAX_ITERATIONS = 200
# Squared distances below this are rounding error, so the point is treated as equal to its centroid.
_DISTANCE_EPSILON = 1e-12
_CHUNK_SCORES = 1 << 18
# Stop when the relative change in total similarity, or in total squared error, falls below this tolerance.
_COSINE_TOLERANCE = 0.003
_DISTANCE_TOLERANCE = 0.015


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, by_cosine: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (the first on a tie) and its similarity or squared distance."""
    bias = 0 if by_cosine else arrays.row_dots(centroids, centroids) / 2
    labels = np.empty(len(points), np.int32)
    chunk_size = max(1, _CHUNK_SCORES // len(centroids))
    for start in range(0, len(points), chunk_size):
        labels[start : start + chunk_size] = (
            points[start : start + chunk_size] @ centroids.T - bias
        ).argmax(axis=1)
    residuals = points - centroids[labels]
    return labels, (
        arrays.row_dots(points, centroids[labels])
        if by_cosine
        else arrays.row_dots(residuals, residuals)
    )


def _split_subvectors(vectors: pa.Array, centroids: np.ndarray) -> list[np.ndarray]:
    n_subspaces, _, subvector_width = centroids.shape
    return np.split(
        arrays.to_matrix(vectors, n_subspaces * subvector_width), n_subspaces, axis=1
    )


def _sum_by_cluster(labels: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum the rows of ``values`` by cluster label."""
    return np.column_stack([np.bincount(labels, column, count) for column in values.T])


class _ClusterAccumulator:
    """Running aggregates for each cluster in every subspace.

    ``totals`` holds the point count, score sum and vector sum. ``worst`` holds the largest error and its point.
    """

    SCHEMA = "centre bigint, totals array<double>, worst array<double>"

    def __init__(self, n_subspaces: int, count: int, subvector_width: int):
        self.totals, self.worst = (
            np.zeros((n_subspaces * count, n_stats + subvector_width))
            for n_stats in (2, 1)
        )

    def add(
        self, cluster_ids: np.ndarray, totals: np.ndarray, worst: np.ndarray
    ) -> None:
        """Accumulate points or partial aggregates. If points tie for a cluster's largest error, keep the last."""
        width = totals.shape[1]
        np.add.at(
            self.totals.reshape(-1),
            (cluster_ids[:, None] * width + np.arange(width)).ravel(),
            totals.ravel(),
        )
        np.maximum.at(self.worst[:, 0], cluster_ids, worst[:, 0])
        is_worst = worst[:, 0] == self.worst[cluster_ids, 0]
        self.worst[cluster_ids[is_worst]] = worst[is_worst]

    def absorb(self, batches: Iterable[pa.RecordBatch]) -> _ClusterAccumulator:
        """Merge the partial aggregates that other accumulators emit from ``rows``."""
        for batch in batches:
            totals, worst = (
                arrays.to_matrix(batch[name], values.shape[1])
                for name, values in self._columns().items()
            )
            self.add(arrays.to_numpy(batch["centre"]), totals, worst)
        return self

    def rows(self) -> Iterator[pa.RecordBatch]:
        """Yield a batch with one row per non-empty cluster."""
        non_empty_ids = np.flatnonzero(self.totals[:, 0])
        columns = {
            name: arrays.to_vectors(values[non_empty_ids])
            for name, values in self._columns().items()
        }
        yield pa.record_batch({"centre": non_empty_ids, **columns})

    def _columns(self) -> dict[str, np.ndarray]:
        return {"totals": self.totals, "worst": self.worst}


def _update_centroids(
    centroids: np.ndarray, counts: np.ndarray, sums: np.ndarray, by_cosine: bool
) -> np.ndarray:
    """Recompute each centroid as the mean of its points. Empty clusters keep their current centroid."""
    if by_cosine:
        return np.where(
            sums.any(axis=-1, keepdims=True), arrays.normalize_rows(sums), centroids
        )
    return np.where(
        counts[:, None] > 0, sums / np.maximum(counts[:, None], 1), centroids
    )


@dataclass(frozen=True)
class _ClusterStats:
    """Statistics from one pass over a subspace: the total score and each cluster's count, sum and farthest point."""

    centres: np.ndarray
    by_cosine: bool
    counts: np.ndarray
    fit: float
    sums: np.ndarray
    worst_gaps: np.ndarray
    worst_points: np.ndarray

    @property
    def stragglers(self) -> np.ndarray:
        """The highest-error points to use for reseeding, at most one per empty cluster."""
        n_to_reseed = min(
            np.count_nonzero(self.counts == 0),
            np.count_nonzero(self.worst_gaps > _DISTANCE_EPSILON),
        )
        return self.worst_points[
            np.argsort(-self.worst_gaps.round(12), kind="stable")[:n_to_reseed]
        ]

    def improved(self) -> np.ndarray:
        """Return the next iteration's centroids, reseeding empty clusters from the highest-error points.

        Any remaining empty clusters duplicate an existing centroid that wins the tie-break.
        """
        centroids = _update_centroids(
            self.centres, self.counts, self.sums, self.by_cosine
        )
        empty_ids = np.flatnonzero(self.counts == 0)
        centroids[empty_ids] = centroids[np.argmax(self.counts > 0)]
        centroids[empty_ids[: len(self.stragglers)]] = self.stragglers
        return centroids

    def reduced(self, count: int, seed: int) -> np.ndarray:
        """Reduce the cluster means to ``count`` centroids with weighted k-means++ (Arthur and Vassilvitskii, 2007)."""
        non_empty = self.counts > 0
        means = _update_centroids(self.centres, self.counts, self.sums, self.by_cosine)[
            non_empty
        ]
        weights = self.counts[non_empty]
        centroids = np.repeat(means[:1], count, axis=0)
        if len(means) <= count:
            centroids[: len(means)] = means
            return centroids
        rng = np.random.default_rng(seed)
        min_sq_distances = np.full(len(means), np.inf)
        for i in range(1, count):
            residuals = means - centroids[i - 1]
            min_sq_distances = np.minimum(
                min_sq_distances, arrays.row_dots(residuals, residuals)
            )
            cumulative_weights = np.cumsum(min_sq_distances * weights)
            centroids[i] = means[
                np.searchsorted(
                    cumulative_weights, rng.random() * cumulative_weights[-1]
                )
            ]
        for _ in range(_INIT_ITERATIONS):
            labels = _find_nearest_centroids(means, centroids, self.by_cosine)[0]
            previous_centroids = centroids
            sums = _sum_by_cluster(labels, self.sums[non_empty], count)
            centroids = _update_centroids(
                centroids, np.bincount(labels, weights, count), sums, self.by_cosine
            )
            if np.array_equal(previous_centroids, centroids):
                break
        return centroids


def _sample_distinct_vectors(
    movies: DataFrame, width: int, sample_size: int, by_cosine: bool, seed: int
) -> np.ndarray:
    """Sample about ``sample_size`` distinct vectors by hash, so that duplicates do not bias the sample."""
    hash_fraction = pmod(xxhash64("vector", lit(seed)), lit(2**53)) / 2**53
    hashed_df = movies.select("vector", hash_fraction.alias("draw"))
    n_distinct = hashed_df.agg(approx_count_distinct("draw")).first()[0]
    sample = (
        hashed_df.filter(col("draw") * n_distinct < sample_size)
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    vectors = arrays.to_matrix(sample["vector"], width)
    return vectors[vectors.any(axis=1)] if by_cosine else vectors


@dataclass(frozen=True, eq=False)
class Codebooks:
    """One equally sized codebook per contiguous subvector, with shape (subspaces, centroids, subvector width)."""

    centres: np.ndarray = field(repr=False)
    by_cosine: bool

    @classmethod
    def fit(
        cls,
        movies: DataFrame,
        width: int,
        count: int,
        n_subspaces: int,
        by_cosine: bool,
        seed: int = 0,
    ) -> Codebooks:
        """Fit ``count`` centroids per subspace on the full ``vector`` column of a materialized table."""
        require(
            count > 0 and n_subspaces > 0 and width % n_subspaces == 0,
            "a vector must divide evenly into its slices",
        )
        n_candidates = max(count * _CANDIDATES_PER_CENTRE, _MIN_CANDIDATES)
        require(
            n_candidates * width * 8 <= _MAX_CENTRE_BYTES,
            f"{count} centres are too many to broadcast",
        )
        candidates = _sample_distinct_vectors(
            movies, width, n_candidates, by_cosine, seed
        )
        if not len(candidates):
            return cls(
                np.tile(np.eye(1, width // n_subspaces), (n_subspaces, count, 1)),
                by_cosine,
            )
        candidate_stats = cls(
            np.stack(np.split(candidates, n_subspaces, axis=1)), by_cosine
        )._tallies(movies)
        return cls(
            np.stack([stats.reduced(count, seed) for stats in candidate_stats]),
            by_cosine,
        )._converged(movies)

    @cached_property
    def _shared(self) -> Broadcast:
        return SparkContext.getOrCreate().broadcast(self.centres)

    def _converged(self, movies: DataFrame) -> Codebooks:
        """Run Lloyd's iterations until every subspace converges.

        Each subspace keeps the first centroids that need no reseeding and whose next score change is within tolerance.
        """
        tolerance = _COSINE_TOLERANCE if self.by_cosine else _DISTANCE_TOLERANCE
        current_stats, converged = self._tallies(movies), {}
        for _ in range(_MAX_ITERATIONS):
            updated_stats = Codebooks(
                np.stack([stats.improved() for stats in current_stats]), self.by_cosine
            )._tallies(movies)
            for subspace, (current, updated) in enumerate(
                zip(current_stats, updated_stats)
            ):
                if not len(current.stragglers) and abs(
                    updated.fit - current.fit
                ) <= max(tolerance * abs(current.fit), 1e-9):
                    converged.setdefault(subspace, current.centres)
            if len(converged) == len(current_stats):
                return Codebooks(
                    np.stack([converged[subspace] for subspace in sorted(converged)]),
                    self.by_cosine,
                )
            current_stats = updated_stats
        raise RuntimeError(f"k-means did not converge in {_MAX_ITERATIONS} passes")

    def _tallies(self, movies: DataFrame) -> list[_ClusterStats]:
        """Compute cluster statistics in one pass over all movies. Each task emits one row per non-empty cluster."""
        shape = self.centres.shape
        centroids_bc = self._shared
        by_cosine = self.by_cosine
        n_subspaces, count, _ = shape

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            accumulator = _ClusterAccumulator(*shape)
            for batch in batches:
                for subspace, points in enumerate(
                    _split_subvectors(batch["vector"], centroids_bc.value)
                ):
                    labels, scores = _find_nearest_centroids(
                        points, centroids_bc.value[subspace], by_cosine
                    )
                    errors = (
                        (2 - 2 * scores) * points.any(axis=1) if by_cosine else scores
                    )
                    totals = np.column_stack([np.ones(len(scores)), scores, points])
                    accumulator.add(
                        subspace * count + labels.astype(np.int64),
                        totals,
                        np.column_stack([errors, points]),
                    )
            return accumulator.rows()

        aggregated_df = (
            movies.select("vector")
            .mapInArrow(aggregate_partition, _ClusterAccumulator.SCHEMA)
            .repartition("centre")
            .sortWithinPartitions("centre", "worst")
            .mapInArrow(
                lambda batches: _ClusterAccumulator(*shape).absorb(batches).rows(),
                _ClusterAccumulator.SCHEMA,
            )
        )
        accumulator = _ClusterAccumulator(*shape).absorb(
            aggregated_df.toArrow().to_batches()
        )
        totals = accumulator.totals
        worst = accumulator.worst
        require(np.isfinite(totals).all(), "vectors must hold finite numbers only")
        return [
            _ClusterStats(
                centroids,
                by_cosine,
                sub_totals[:, 0],
                sub_totals[:, 1].sum(),
                sub_totals[:, 2:],
                sub_worst[:, 0],
                sub_worst[:, 1:],
            )
            for centroids, sub_totals, sub_worst in zip(
                self.centres,
                np.split(totals, n_subspaces),
                np.split(worst, n_subspaces),
            )
        ]

    def assign(self, vector: Column | str) -> Column:
        """Return each subvector's nearest centroid (``codes``) and its similarity or squared error (``fits``)."""
        centroids_bc = self._shared
        by_cosine = self.by_cosine

        @arrow_udf("struct<codes: array<int>, fits: array<double>>")
        def assign_centroids(vectors: pa.Array) -> pa.Array:
            assignments = [
                _find_nearest_centroids(*pair, by_cosine)
                for pair in zip(
                    _split_subvectors(vectors, centroids_bc.value), centroids_bc.value
                )
            ]
            columns = [
                arrays.to_vectors(np.column_stack(values))
                for values in zip(*assignments)
            ]
            return pa.StructArray.from_arrays(columns, ["codes", "fits"])

        return assign_centroids(vector)

    def decoder(self) -> Callable[[pa.Array], np.ndarray]:
        """Return an executor-side function that reconstructs vectors from a column of codes."""
        centroids_bc, (n_subspaces, _, subvector_width) = (
            self._shared,
            self.centres.shape,
        )

        def decode(codes: pa.Array) -> np.ndarray:
            subvectors = centroids_bc.value[
                np.arange(n_subspaces), arrays.flat(codes).reshape(-1, n_subspaces)
            ]
            return subvectors.reshape(-1, n_subspaces * subvector_width)

        return decode

    def decode(self, codes: Column | str) -> Column:
        """Reconstruct a vector from its list of codes."""
        decoder = self.decoder()

        @arrow_udf("array<double>")
        def decode_vectors(code_lists: pa.Array) -> pa.Array:
            return arrays.to_vectors(decoder(code_lists))

        return decode_vectors(codes)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``slice`` and ``code``, holding the centroid in ``centre``."""
        subspace_ids, codes = np.indices(self.centres.shape[:2], np.int32).reshape(
            2, -1
        )
        centroids = arrays.to_vectors(self.centres.reshape(len(codes), -1))
        return spark.createDataFrame(
            pa.table({"slice": subspace_ids, "code": codes, "centre": centroids})
        ).coalesce(1)

    def write(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the output of ``to_table`` to ``path`` and return the table read back from storage."""
        return write_table(self.to_table(spark), path)

    @classmethod
    def read(cls, spark: SparkSession, path: str, by_cosine: bool) -> Codebooks:
        """Load codebooks saved by ``write``."""
        df = read_committed_table(
            spark, path, "slice int, code int, centre array<double>"
        )
        table = df.toArrow().sort_by([("slice", "ascending"), ("code", "ascending")])
        shape = table["slice"][-1].as_py() + 1, table["code"][-1].as_py() + 1, -1
        return cls(arrays.flat(table["centre"]).reshape(shape), by_cosine)
