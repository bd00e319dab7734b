"""Near-duplicate embedding detection using a pivot-permutation index (Amato and Savino, 2008).

Each vector's signature is the ordered list of its nearest pivots, and the vector is added to the inverted lists of
the first few. Within a list, pairs whose signatures share enough pivots are candidates and are verified by cosine
similarity. Each tile of a list emits a link count and local component per member, so pairs are never materialized
as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    xxhash64,
    zeroifnull,
)

from reelrank.kernels import arrays
from reelrank.llm.components import connected_components, merge
from reelrank.llm.tiles import SLICE_ROWS, group_into_tiles
from reelrank.operators.joins import join_by_id
from reelrank.session import estimate_input_bytes, task_count
from reelrank.settings import require
from reelrank.sources.scratch import stage

_PIVOT_RANGE = (1 << 10, 1 << 16)
# Minimum pivot dimension, so that low-dimensional vectors have the same probability of sharing a pivot.
_MIN_WIDTH = 64
_MAX_SCORES_PER_CHUNK = 1 << 21
_BLOCK_ROWS = 512
_VECTOR_KEY = ["digest", "second_digest"]


@dataclass(frozen=True)
class PivotIndex:
    """Index that posts each vector under the first ``n_lists`` pivots of its signature.

    A signature holds the ``length`` nearest of ``n_pivots`` pivots. Pivots are random directions, so the probability
    of finding a pair depends only on its angle, not on how the data clusters, and every task can regenerate them
    from the seed.
    """

    n_pivots: int
    n_lists: int
    length: int
    min_shared: int
    seed: int = 0

    @classmethod
    def sized(
        cls, n_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> PivotIndex:
        """Build an index that finds a pair exactly at the threshold with probability ``recall``, at any table size.

        The pivot count grows with the square root of the row count, balancing signature cost against list scan cost.
        """
        n_pivots = int(np.clip(8 * math.isqrt(n_vectors), *_PIVOT_RANGE))
        for n_lists in range(1, 128):
            if (
                1 - _shared_pivot_probability(n_lists / n_pivots, threshold)
            ) ** n_lists <= 1 - recall:
                length = 2 * n_lists
                p_shared = _shared_pivot_probability(length / n_pivots, threshold)
                lower_bound = length * p_shared - 3 * math.sqrt(
                    length * p_shared * (1 - p_shared)
                )
                return cls(
                    n_pivots, n_lists, length, max(1, math.ceil(lower_bound)), seed
                )
        raise ValueError(
            f"a recall of {recall} is out of reach at a threshold of {threshold}"
        )

    def pivots(self, width: int) -> np.ndarray:
        """Return a matrix with one column per pivot. Vectors with fewer dimensions are treated as zero-padded."""
        matrix = np.random.default_rng(self.seed).standard_normal(
            (self.n_pivots, max(width, _MIN_WIDTH)), np.float32
        )
        matrix *= arrays.inverse_norms(matrix)
        return matrix[:, :width].T

    def describe(self, vector: Column) -> Column:
        """Return a vector's signature: the indices of its nearest pivots, nearest first."""

        @arrow_udf("array<int>")
        def nearest_pivots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pivots = np.empty((0, 0))
            for batch in batches:
                for vectors in arrays.chunks(
                    batch, _MAX_SCORES_PER_CHUNK // self.n_pivots
                ):
                    widths = arrays.list_lengths(vectors)
                    signatures = np.empty((len(vectors), self.length), np.int32)
                    for width in np.unique(widths):
                        pivots = pivots if len(pivots) == width else self.pivots(width)
                        scores = (
                            _rescale_vectors(vectors.filter(widths == width)).astype(
                                np.float32
                            )
                            @ pivots
                        )
                        nearest = np.argpartition(scores, -self.length)[
                            :, -self.length :
                        ]
                        order = np.argsort(-np.take_along_axis(scores, nearest, 1))
                        signatures[widths == width] = np.take_along_axis(
                            nearest, order, 1
                        )
                    yield arrays.to_vectors(signatures)

        return nearest_pivots(vector)

    def candidates(self, left: np.ndarray, right: np.ndarray, pivot: int) -> np.ndarray:
        """Return a mask of the signature pairs to verify in this pivot's inverted list.

        Candidates share enough pivots but no lower-numbered list, so each pair is verified only once.
        """
        lists = left[:, : self.n_lists]
        n_earlier = _count_shared_pivots(
            np.where(lists < pivot, lists, -1), right[:, : self.n_lists], self.n_pivots
        )
        return (_count_shared_pivots(left, right, self.n_pivots) >= self.min_shared) & (
            n_earlier == 0
        )


def _shared_pivot_probability(fraction: float, cosine: float) -> float:
    """Return the probability that a pivot in one vector's nearest ``fraction`` is also in another's at this cosine."""
    normal = NormalDist()
    std = math.sqrt(max(1 - cosine**2, 1e-12))
    cutoff = normal.inv_cdf(1 - fraction)
    quantiles = (np.arange(64) + 0.5) / 64
    return float(
        np.mean(
            [
                normal.cdf((cosine * normal.inv_cdf(1 - fraction * q) - cutoff) / std)
                for q in quantiles
            ]
        )
    )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to avoid overflow and underflow when squaring."""
    matrix = arrays.flat(vectors).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, n_pivots: int
) -> np.ndarray:
    """Count the pivots shared by each pair of left and right rows using inverted lists. Entries of -1 are ignored."""
    used_pivots = np.unique(right)
    pivot_to_list = np.zeros(n_pivots + 1, np.intp)
    pivot_to_list[used_pivots] = np.arange(len(used_pivots)) + 1
    inverted_lists = np.zeros((len(used_pivots) + 1, len(right)), np.uint8)
    inverted_lists[pivot_to_list[right], np.arange(len(right))[:, None]] = 1
    return sum(inverted_lists[list_ids] for list_ids in pivot_to_list[left].T)


def _link_tile(tile: pa.Table, index: PivotIndex, threshold: float) -> pa.Table:
    """Return the tile's linked members, each with its linked row count and the smallest node in its local component."""
    tile = tile.sort_by("node")
    list_id, low, high = (tile[name][0].as_py() for name in ("list_id", "low", "high"))
    vectors = _rescale_vectors(tile["vector"])
    signatures = arrays.flat(tile["pivots"]).reshape(len(tile), -1)
    norms = np.sqrt(arrays.row_dots(vectors, vectors))
    copies = arrays.to_numpy(tile["copies"])
    sides = [
        np.flatnonzero(arrays.to_numpy(tile["slice"]) == slice_id)
        for slice_id in (low, high)
    ]
    blocks = [
        [
            side[start : start + _BLOCK_ROWS]
            for start in range(0, len(side), _BLOCK_ROWS)
        ]
        for side in sides
    ]
    n_links = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for rows, columns in (
        combinations_with_replacement(blocks[0], 2) if low == high else product(*blocks)
    ):
        is_candidate = index.candidates(
            signatures[rows], signatures[columns], list_id % index.n_pivots
        )
        is_candidate = np.triu(is_candidate, 1) if rows is columns else is_candidate
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        is_candidate = is_candidate[row_mask][:, column_mask]
        cosines = (
            vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
        )
        left, right = np.nonzero(is_candidate & (cosines >= threshold))
        left, right = rows[left], columns[right]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        labels = merge(labels, left, right)
    members = {name: tile[name] for name in (*_VECTOR_KEY, "node")}
    return pa.table(
        {**members, "root": tile["node"].take(labels), "n_links": n_links}
    ).filter(n_links > 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    seed: int = 0,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, computed in double precision, is at least ``threshold``.

    Returns, for every row, ``vec_id``, ``n_links`` (the number of other rows directly linked), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is its own). Pairs below the threshold are
    never linked. A pair exactly at the threshold is found with probability ``recall``, more similar pairs with higher
    probability, and identical vectors always.

    Vectors that are null, empty or zero, or that contain a null, NaN or infinity, are never linked. Rows with a null
    id are kept and never linked. Vectors of different dimensions are not compared. Duplicate rows link to each other,
    and linked rows with the same id share a component. Other columns are ignored.
    """
    require(
        0 < threshold <= 1 and 0 < recall < 1,
        "threshold and recall must lie between 0 and 1",
    )
    vector = col("embedding")
    vec_id = col("vec_id").cast("bigint").alias("vec_id")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_usable = vec_id.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digests = [xxhash64(lit(name), vector).alias(name) for name in _VECTOR_KEY]
    rows = embeddings.select(
        vec_id, vector.alias("vector"), is_usable.alias("usable"), *digests
    )

    index = PivotIndex.sized(embeddings.count(), threshold, recall, seed)
    distinct = rows.filter("usable").groupBy("vector", *_VECTOR_KEY)
    distinct = distinct.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    distinct = distinct.repartition(
        task_count(rows.sparkSession, estimate_input_bytes(rows)), "digest"
    )
    distinct = stage(distinct.withColumn("pivots", index.describe(col("vector"))))

    postings = distinct.withColumn(
        "list_id", explode(F.slice("pivots", 1, index.n_lists))
    )
    postings = postings.withColumn(
        "list_id", size("vector").cast("bigint") * index.n_pivots + col("list_id")
    )
    linked = group_into_tiles(postings, col("digest"), slice_rows).applyInArrow(
        lambda tile: _link_tile(tile, index, threshold),
        "digest bigint, second_digest bigint, node bigint, root bigint, n_links bigint",
    )
    linked = stage(linked)

    degrees = linked.groupBy(*_VECTOR_KEY).agg(F.sum("n_links").alias("n_links"))
    components = distinct.select(*_VECTOR_KEY, "node", "copies").join(
        degrees, _VECTOR_KEY, "left"
    )
    components = join_by_id(
        components, connected_components(linked.select("node", "root")), "node", "left"
    ).select(
        *_VECTOR_KEY,
        lit(True).alias("usable"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("root", "node").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    return rows.join(stage(components), [*_VECTOR_KEY, "usable"], "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
