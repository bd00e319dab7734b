"""Block nested-loop search, for when routing queries to blocks would shuffle more than the queries and index combined.

Queries are distributed once into partitions of bounded size (lanes). Each lane is a task that scans the materialized
index blocks sequentially and keeps only its running top-k, so no replicated vectors or partial results are shuffled.
The cross join pairs whole lanes with whole blocks; a query is still scored only against the cells that it probes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from reelrank.kernels import arrays
from reelrank.kernels.ranking import (
    Matches,
    TopKAccumulator,
    find_candidates,
    merge_top_k,
)
from reelrank.operators.routing import PartMap, Router
from reelrank.operators.search import Queries, to_query_block, iter_query_chunks
from reelrank.session import TILE_ROWS, get_size_limit
from reelrank.sources.scratch import stage

# A lane holds top-k results as well as queries, so its row limit is the tile size divided by this factor.
_LANES_PER_TILE = 4
# A task has several blocks in flight at once, so blocks are also smaller than a tile.
_BLOCKS_PER_TILE = 16
_CHUNK_PAIRS = 1024
# Each row is a whole block. Use one Parquet row group per row, so that readers and writers buffer one block at a time.
_BLOCK_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class _Block:
    """An index block sorted by part and movie id. Ranking uses the original vectors or those decoded from codes."""

    def __init__(self, members: pa.Table, width: int, decode: Callable | None):
        self.ids = arrays.to_numpy(members["movie_id"])
        self.vectors = arrays.to_matrix(members["vector"], width)
        self.ranked_by = (
            arrays.normalize_rows(decode(members["codes"])) if decode else self.vectors
        )
        self.parts, offsets = np.unique(
            arrays.to_numpy(members["part"]), return_index=True
        )
        self.spans = [slice(*bounds) for bounds in pairwise([*offsets, len(self.ids)])]


class _QueryGroup:
    """Queries with similar ``top_k`` and their running results during the block scan."""

    def __init__(self, table: pa.Table, layout: PartMap, method: str):
        self._layout, self._method = layout, method
        self._ids = table["query_id"].combine_chunks()
        self._top_k = arrays.to_numpy(table["top_k"])
        queries = to_query_block(table, layout.centroid.shape[1])
        self._queries = (
            queries._replace(top_k=arrays.to_numpy(table["reach"]))
            if method == "codes"
            else queries
        )
        self._is_deep = (
            arrays.list_lengths(table["excluded"]) + self._queries.top_k
            > layout.leading_copies
        )
        self._visits = (
            None if method == "exact" else np.packbits(layout.visits(table).T, axis=1)
        )
        self._lists = TopKAccumulator(self._queries)

    def search(self, block: _Block) -> None:
        """Merge the block's candidates into the running top-k, computing exact reranking scores while it is loaded."""
        for part, span in zip(block.parts, block.spans):
            ids = block.ids[span]
            for matches in find_candidates(
                self._queries, self._visitors(part), ids, block.ranked_by[span]
            ):
                self._lists.add(
                    matches, self._true_scores(matches, ids, block.vectors[span])
                )
            self._lists.trim()

    def results(self) -> pa.RecordBatch:
        """Return the final top-k results for each query."""
        matches, rank = merge_top_k([self._lists.best()], self._top_k)
        columns = [self._ids.take(matches.row), rank, matches.movie_id, matches.score]
        return pa.record_batch(columns, ["query_id", "rank", "movie_id", "score"])

    def _true_scores(
        self, matches: Matches, ids: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        if self._method != "codes":
            return matches.score
        scores = np.empty(len(matches.row))
        movie_indices = np.searchsorted(ids, matches.movie_id)
        for chunk in (
            slice(start, start + _CHUNK_PAIRS)
            for start in range(0, len(scores), _CHUNK_PAIRS)
        ):
            scores[chunk] = arrays.row_dots(
                self._queries.vectors[matches.row[chunk]], vectors[movie_indices[chunk]]
            )
        return scores

    def _visitors(self, part: int) -> np.ndarray:
        part_index = np.searchsorted(self._layout.part, part)
        cell = self._layout.cell_of_part[part_index]
        if self._visits is None:
            probe_mask = self._layout.may_reach(
                cell, self._queries.vectors, self._queries.floor
            )
        else:
            probe_mask = np.unpackbits(self._visits[cell], count=len(self._top_k))
        return np.flatnonzero(
            probe_mask & self._is_deep
            if self._layout.is_spare[part_index]
            else probe_mask
        )


def materialize_blocks(router: Router, with_codes: bool) -> DataFrame:
    """Materialize the index entries as one serialized row per block."""

    def serialize_block(members: pa.Table) -> pa.Table:
        return pa.table(
            {
                "members": [
                    arrays.pack(
                        members.sort_by(
                            [("part", "ascending"), ("movie_id", "ascending")]
                        )
                    )
                ]
            }
        )

    members = router.in_blocks(
        math.ceil(
            get_size_limit(router.members.sparkSession, TILE_ROWS) / _BLOCKS_PER_TILE
        )
    )
    blocks = members.select(
        "block", "part", "movie_id", "vector", *["codes"] * with_codes
    ).groupBy("block")
    return stage(
        blocks.applyInArrow(serialize_block, "members binary"),
        lasting=True,
        options=_BLOCK_OPTIONS,
    )


def sweep_search(
    queries: Queries,
    n_tile_rows: int,
    blocks: DataFrame,
    layout: PartMap,
    method: str,
    decode: Callable | None = None,
) -> DataFrame:
    """Return the top-k for nonzero queries with ``probes`` and ``reach``. ``n_tile_rows`` is their total size."""
    spark = blocks.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    lane_rows = max(1, get_size_limit(spark, TILE_ROWS) // _LANES_PER_TILE)
    n_partitions = n_cores * math.ceil(n_tile_rows / lane_rows / n_cores)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrays.configure_allocator()
        if batches := list(batches):
            yield pa.record_batch(
                {"lane": [arrays.pack(pa.Table.from_batches(batches))]}
            )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.configure_allocator()
        groups = []
        for members, lane in (
            pair for batch in batches for pair in zip(batch["members"], batch["lane"])
        ):
            if not groups:
                chunks = iter_query_chunks(
                    arrays.unpack(lane.as_py()), layout.size.sum()
                )
                groups = [_QueryGroup(chunk, layout, method) for chunk in chunks]
            block = _Block(
                arrays.unpack(members.as_buffer()), layout.centroid.shape[1], decode
            )
            for group in groups:
                group.search(block)
        while groups:
            yield groups.pop().results()
        pa.system_memory_pool().release_unused()

    vectors, exclusions = (
        df.repartition(n_partitions, "query_id")
        for df in (queries.vectors, queries.exclusions)
    )
    exclusion_lists = exclusions.groupBy("query_id").agg(
        collect_set("movie_id").alias("excluded")
    )
    lanes = vectors.join(exclusion_lists.hint("merge"), "query_id", "left").repartition(
        n_partitions, "query_id"
    )
    # With the blocks in one partition and one lane per query partition, the cross join runs one task per lane.
    pairs = blocks.coalesce(1).crossJoin(
        lanes.mapInArrow(serialize_partition, "lane binary").hint(
            "shuffle_replicate_nl"
        )
    )
    is_first_in_partition = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    pairs = pairs.withColumn("lane", when(is_first_in_partition, col("lane")))
    return pairs.mapInArrow(
        scan_blocks,
        f"query_id {queries.id_type}, rank int, movie_id bigint, score double",
    )
