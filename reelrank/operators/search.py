"""Batch top-k cosine similarity search with a per-query ``top_k`` and exclusions.

Results have ``query_id``, a 1-based ``rank``, ``movie_id`` and ``score``. Exclusions are applied before top-k
truncation, and a zero vector scores 0 against every vector.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    rint,
    row_number,
    struct,
)

from reelrank.kernels import arrays
from reelrank.kernels.ranking import (
    SCORE_SCALE,
    QueryBlock,
    find_candidates,
    merge_top_k,
)
from reelrank.operators.joins import join_by_id
from reelrank.operators.vector_table import VectorTable
from reelrank.session import estimate_input_bytes, task_count

_CHUNK_RESULTS = 1 << 18


@dataclass(frozen=True)
class Queries:
    """A query batch. ``vectors`` has a ``vector`` and ``top_k`` per ``query_id``; ``exclusions`` has movies to omit.

    Exclusions are (query, movie) rows, so a query may have any number of them. Duplicates and unknown ids are ignored.
    """

    vectors: DataFrame
    exclusions: DataFrame

    @classmethod
    def without_exclusions(cls, vectors: DataFrame) -> Queries:
        """Create queries with an empty exclusions table."""
        return cls(
            vectors,
            vectors.selectExpr("query_id", "bigint(null) AS movie_id").filter("false"),
        )

    @property
    def id_type(self) -> str:
        """The Spark SQL type of ``query_id``, which may be a struct."""
        return self.vectors.schema["query_id"].dataType.simpleString()

    def with_columns(self, **columns: Column) -> Queries:
        """Return a copy with columns added to or replaced in ``vectors``."""
        return Queries(self.vectors.withColumns(columns), self.exclusions)

    def union(self, other: Queries) -> Queries:
        """Return the union with another query batch. Query ids must not overlap."""
        return Queries(
            self.vectors.unionByName(other.vectors),
            self.exclusions.unionByName(other.exclusions),
        )

    def repeated(self, levels: Sequence[int]) -> Queries:
        """Replicate each query once per level, with the composite id ``(id, level)``."""

        def explode_levels(df: DataFrame) -> DataFrame:
            exploded = df.withColumn("level", explode(lit(list(levels))))
            return exploded.withColumn(
                "query_id", struct(col("query_id").alias("id"), "level")
            ).drop("level")

        return Queries(explode_levels(self.vectors), explode_levels(self.exclusions))

    def attach_exclusions(self, df: DataFrame, movies: DataFrame) -> DataFrame:
        """Add an ``excluded`` array of movie ids to each query row.

        ``movies`` has the searchable ids and any columns that partition the catalogue. Each array only contains
        movies from the row's own catalogue partition, which bounds its size.
        """
        join_keys = [
            "query_id",
            *(name for name in movies.columns if name != "movie_id"),
        ]
        matched_exclusions = join_by_id(self.exclusions, movies, "movie_id")
        exclusion_lists = matched_exclusions.groupBy(*join_keys).agg(
            collect_set("movie_id").alias("excluded")
        )
        return df.join(exclusion_lists, join_keys, "left")


def iter_query_chunks(
    table: pa.Table | pa.RecordBatch, n_movies: int
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Split query rows into chunks with similar ``top_k`` and a bounded total result count."""
    result_counts = np.minimum(arrays.to_numpy(table["top_k"]), n_movies).astype(
        np.int64
    )
    order = np.argsort(result_counts, kind="stable")
    chunk_ids = arrays.starts(result_counts[order]) // _CHUNK_RESULTS
    return map(table.take, np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1))


def to_query_block(table: pa.Table | pa.RecordBatch, width: int) -> QueryBlock:
    """Convert Arrow query rows to a ``QueryBlock`` of NumPy arrays."""
    arrays.configure_allocator()
    block = QueryBlock.of(
        arrays.to_matrix(table["vector"], width),
        arrays.to_numpy(table["top_k"]),
        arrays.parent_indices(arrays.list_lengths(table["excluded"])),
        arrays.flat(table["excluded"]),
    )
    if "floor" in table.schema.names:
        block.floor[:] = arrays.to_numpy(table["floor"])
    return block


def best_matches(matches: DataFrame, max_top_k: int, *extra_cols: str) -> DataFrame:
    """Merge partial results into the final top-k for each query. Each row must include its query's ``top_k``.

    ``max_top_k`` is an upper bound on ``top_k``. The constant limit lets Spark prune rows before the shuffle.
    """
    rank_window = Window.partitionBy("query_id").orderBy(
        rint(col("score") * SCORE_SCALE).desc(), "movie_id"
    )
    ranked = matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= max_top_k
    )
    return ranked.filter(col("rank") <= col("top_k")).select(
        "query_id", "rank", "movie_id", "score", *extra_cols
    )


def broadcast_search(queries: Queries, movies: VectorTable) -> DataFrame:
    """Run an exact top-k search over a catalogue within the broadcast limit. Scores are never shuffled."""
    broadcast_movies = movies.broadcast
    width = movies.width

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = broadcast_movies.value
        for chunk in chain.from_iterable(
            iter_query_chunks(batch, len(ids)) for batch in batches
        ):
            block = to_query_block(chunk, width)
            matches, rank = merge_top_k(
                find_candidates(block, np.arange(len(chunk)), ids, vectors[:-1]),
                block.top_k,
            )
            query_ids = chunk["query_id"].take(matches.row)
            yield pa.record_batch(
                [query_ids, rank, *matches[1:]],
                ["query_id", "rank", "movie_id", "score"],
            )

    n_tasks = task_count(
        queries.vectors.sparkSession, estimate_input_bytes(queries.vectors)
    )
    query_df = queries.vectors.select("query_id", "vector", "top_k").repartition(
        n_tasks, "query_id"
    )
    query_df = queries.attach_exclusions(
        query_df, broadcast(movies.rows.select(col("id").alias("movie_id")))
    )
    schema = f"query_id {queries.id_type}, rank int, movie_id bigint, score double"
    return query_df.coalesce(n_tasks).mapInArrow(search_partition, schema)
