"""Assign the members of a cell index to blocks and route each query to the blocks it must search.

Cells are packed into blocks of bounded size, and oversized cells span several blocks. When many movies share an
identical vector, only those with the smallest ids can appear in a typical result. The remaining *spare* duplicates
go into a second part of their cell, which is searched only by queries with a large ``top_k`` or many exclusions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from reelrank.kernels import arrays
from reelrank.kernels.ranking import SCORE_SCALE
from reelrank.operators.cell_index import CellIndex
from reelrank.operators.joins import broadcast_if_small
from reelrank.operators.search import Queries
from reelrank.operators.skew import HotKeys
from reelrank.session import HOT_KEY_ROWS, TILE_ROWS, get_size_limit
from reelrank.sources.scratch import stage
from reelrank.sources.tables import create_local_df

# Largest rank for which Spark applies the window group limit on the map side.
_MAX_LEADING_COPIES = 1000
_CHUNK_SCORES = 1 << 20
# Tolerance for rounding error in angles near zero, so the upper bound never prunes a cell incorrectly.
_BOUND_SLACK = 1e-6


def _with_parts(members: DataFrame, leading_copies: int) -> DataFrame:
    """Add a ``part`` column: ``2 * cell``, plus 1 for spare duplicates."""
    members = members.withColumn("part", col("cell") * 2)
    hot_keys = HotKeys.find(
        members.select(xxhash64("vector").alias("digest")), "digest"
    )
    if not hot_keys:
        return members
    members = members.withColumn("digest", xxhash64("vector"))
    rank = row_number().over(Window.partitionBy("vector").orderBy("movie_id"))
    cutoff_rows = (
        hot_keys.hot_rows(members)
        .withColumn("place", rank)
        .filter(col("place") == leading_copies)
    )
    cutoffs = stage(
        cutoff_rows.select("vector", col("movie_id").alias("cut")), lasting=True
    )
    cutoffs = broadcast_if_small(cutoffs, 8 * size("vector"))
    part = col("part") + when(col("movie_id") > col("cut"), 1).otherwise(0)
    return (
        members.join(cutoffs, "vector", "left")
        .withColumn("part", part)
        .drop("digest", "cut")
    )


def _similarity_upper_bound(similarity: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Return the highest possible score within ``radius`` of a centroid, given the query-centroid ``similarity``."""
    return (
        np.cos(np.maximum(np.arccos(similarity.clip(-1, 1)) - radius, 0)) + _BOUND_SLACK
    )


class PartMap:
    """Routing metadata for tasks: each cell's centroid, size and angular radius, and each part's blocks."""

    def __init__(
        self,
        stats: pa.Table,
        centroids: np.ndarray,
        block_rows: int,
        leading_copies: int,
    ):
        self.leading_copies = leading_copies
        self.part, self._part_size, similarity = map(
            arrays.to_numpy, stats.sort_by("part").columns
        )
        cells, self.cell_of_part = np.unique(self.part // 2, return_inverse=True)
        self.centroid = centroids[cells]
        self.size = np.zeros(len(cells), np.int64)
        self.radius = np.zeros(len(cells))
        np.add.at(self.size, self.cell_of_part, self._part_size)
        np.maximum.at(self.radius, self.cell_of_part, np.arccos(similarity.clip(-1, 1)))
        self.is_spare = self.part % 2 == 1
        self.first_block, self.n_blocks = self.blocks(block_rows)

    def blocks(self, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each part's first block and block count, for blocks of about ``block_rows`` movies."""
        first_block = arrays.starts(self._part_size) // block_rows
        return first_block, np.maximum(
            1, np.cumsum(self._part_size) // block_rows - first_block
        )

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per query and group of consecutive probed parts that share the same blocks."""
        for batch in batches:
            for chunk in arrays.chunks(
                batch, 1 + _CHUNK_SCORES // (1 + len(self.part))
            ):
                probe_mask = self._visits(chunk)
                is_deep = arrays.to_numpy(chunk["is_deep"])
                query_idx, part_idx = np.nonzero(
                    probe_mask[:, self.cell_of_part]
                    & (is_deep[:, None] | ~self.is_spare)
                )
                group_keys = np.stack(
                    [query_idx, self.first_block[part_idx], self.n_blocks[part_idx]]
                )
                starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
                yield (
                    chunk.take(query_idx[starts])
                    .append_column(
                        "n_scanned",
                        pa.array((probe_mask @ self.size)[query_idx[starts]]),
                    )
                    .append_column("first_block", pa.array(group_keys[1, starts]))
                    .append_column("n_blocks", pa.array(group_keys[2, starts]))
                    .append_column(
                        "parts",
                        arrays.to_lists(
                            self.part[part_idx], np.diff(starts, append=len(query_idx))
                        ),
                    )
                )

    def visits(self, queries: pa.Table) -> np.ndarray:
        """Return a boolean (query, cell) mask of the cells each query probes."""
        return np.vstack(
            list(
                map(
                    self._visits,
                    arrays.chunks(queries, 1 + _CHUNK_SCORES // (1 + len(self.part))),
                )
            )
        )

    def may_reach(
        self, cell: int, unit_vectors: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return whether the cell could contain a movie that meets each unit vector's minimum score."""
        return (
            _similarity_upper_bound(
                unit_vectors @ self.centroid[cell], self.radius[cell]
            )
            >= min_scores
        )

    def _visits(self, queries: pa.RecordBatch | pa.Table) -> np.ndarray:
        similarity = (
            arrays.normalize_rows(
                arrays.to_matrix(queries["vector"], self.centroid.shape[1])
            )
            @ self.centroid.T
        )
        order = np.argsort(-np.rint(similarity * SCORE_SCALE), axis=1, kind="stable")
        selected = (
            np.arange(len(self.size)) < arrays.to_numpy(queries["probes"])[:, None]
        )
        selected |= (
            np.cumsum(self.size[order], axis=1) - self.size[order]
            < arrays.to_numpy(queries["reach"])[:, None]
        )
        nearest = np.zeros_like(selected)
        np.put_along_axis(nearest, order, selected, axis=1)
        if "floor" not in queries.schema.names:
            return nearest
        return ~nearest & (
            _similarity_upper_bound(similarity, self.radius)
            >= arrays.to_numpy(queries["floor"])[:, None]
        )


class Router:
    """Routes queries to the blocks of one index. ``members`` holds its members with their ``part`` and ``block``."""

    def __init__(self, index: CellIndex):
        spark = index.members.sparkSession
        leading_copies = min(
            _MAX_LEADING_COPIES, 1 + get_size_limit(spark, HOT_KEY_ROWS)
        )
        self._parted = _with_parts(index.members, leading_copies)
        stats = (
            self._parted.groupBy("part").agg(count("*"), F.min("similarity")).toArrow()
        )
        self.map = PartMap(
            stats,
            index.cells.centres[0],
            get_size_limit(spark, TILE_ROWS),
            leading_copies,
        )
        self.members = self.in_blocks(get_size_limit(spark, TILE_ROWS))

    def in_blocks(self, block_rows: int) -> DataFrame:
        """Return the members with their ``part`` and ``block``, for blocks of about ``block_rows`` movies."""
        blocks = np.column_stack([self.map.part, *self.map.blocks(block_rows)]).tolist()
        layout = create_local_df(
            self._parted.sparkSession,
            blocks,
            "part int, first_block bigint, n_blocks bigint",
        )
        block = col("first_block") + pmod(xxhash64("movie_id"), "n_blocks")
        return self._parted.join(broadcast(layout), "part").withColumn("block", block)

    def routes(self, queries: Queries) -> DataFrame:
        """Return one row per query and ``block``, with the ``parts`` to search and the query's total ``n_scanned``.

        A query searches its ``probes`` nearest cells, adding more until they contain at least ``reach`` movies. A query
        with a ``floor`` has already searched those, and probes every other cell whose score upper bound meets it.
        """
        vectors = queries.vectors.withColumn("is_deep", lit(False))
        if self.map.is_spare.any():
            with_counts = vectors.join(
                queries.exclusions.groupBy("query_id").count(), "query_id", "left"
            )
            search_depth = coalesce("count", lit(0)) + col("top_k")
            vectors = with_counts.withColumn(
                "is_deep", search_depth > self.map.leading_copies
            ).drop("count")
        input_schema = ", ".join(f"{name} {dtype}" for name, dtype in vectors.dtypes)
        routing_schema = (
            "n_scanned bigint, first_block bigint, n_blocks bigint, parts array<int>"
        )
        blocks = sequence("first_block", col("first_block") + col("n_blocks") - 1)
        return (
            vectors.mapInArrow(self.map.route, f"{input_schema}, {routing_schema}")
            .withColumn("block", explode(blocks))
            .drop("first_block", "n_blocks", "probes", "reach", "is_deep")
        )
