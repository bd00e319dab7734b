"""Distributed nearest-neighbour search over the cell index, for catalogues of any size.

Each query is routed to the blocks of the cells it probes, and a hot block's queries are salted into buckets (lanes).
Each (block, lane) pair is a tile: a bounded matrix product that emits only each query's top-k matches. This shuffles
only the probed blocks but replicates each query per block, so large query batches use ``sweep_search`` instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    zeroifnull,
)

from reelrank.functions.vectors import collect_in_order, dot, l2_normalize
from reelrank.kernels import arrays
from reelrank.kernels.ranking import NO_SCORE_FLOOR, find_candidates, merge_top_k
from reelrank.operators.cell_index import CellIndex
from reelrank.operators.clustering import Codebooks
from reelrank.operators.joins import join_by_id
from reelrank.operators.numbering import NumberedRows, number_by_id
from reelrank.operators.routing import Router
from reelrank.operators.search import (
    Queries,
    best_matches,
    to_query_block,
    iter_query_chunks,
)
from reelrank.operators.sweep import materialize_blocks, sweep_search
from reelrank.session import ROUTED_BYTES, TILE_ROWS, get_size_limit, task_count
from reelrank.settings import DEFAULTS, SearchSettings, require
from reelrank.sources.scratch import stage
from reelrank.sources.tables import create_local_df

# When sizing tiles, a query counts as one row per this many requested results.
_RESULTS_PER_LOAD_UNIT = 64
# Default probe count and refine factor for an index with up to _BASE_CELLS cells.
_BASE_CELLS, _BASE_PROBES, _BASE_REFINE = 8, 8, 4
# Quantisation error shifts ranks even for a small top_k, so the default shortlist has this many extra candidates.
_SHORTLIST_MARGIN = 32


def _score_tile(
    routes: pa.Table, members: pa.Table, width: int, decode: Callable | None
) -> pa.Table:
    """Return each routed query's top-k matches among the members of the parts it probes."""
    members = members.sort_by([("part", "ascending"), ("movie_id", "ascending")])
    movie_ids = arrays.to_numpy(members["movie_id"])
    member_parts = arrays.to_numpy(members["part"])
    # Movie vectors have unit length, so normalising the decoded vectors removes magnitude error from the estimates.
    vectors = (
        arrays.normalize_rows(decode(members["codes"]))
        if decode
        else arrays.to_matrix(members["vector"], width)
    )

    def score_chunk(chunk: pa.Table) -> pa.Table:
        query_block, probed_parts, candidates = (
            to_query_block(chunk, width),
            arrays.flat(chunk["parts"]),
            [],
        )
        order = np.argsort(probed_parts, kind="stable")
        query_idx, probed_parts = (
            arrays.parent_indices(arrays.list_lengths(chunk["parts"]))[order],
            probed_parts[order],
        )
        for part in np.unique(member_parts):
            member_slice, query_slice = (
                slice(*np.searchsorted(parts, [part, part + 1]))
                for parts in (member_parts, probed_parts)
            )
            candidates += find_candidates(
                query_block,
                query_idx[query_slice],
                movie_ids[member_slice],
                vectors[member_slice],
            )
        matches, _ = merge_top_k(candidates, query_block.top_k)
        query_rows = chunk.select(["query_id", "top_k"]).take(matches.row)
        return query_rows.append_column("movie_id", [matches.movie_id]).append_column(
            "score", [matches.score]
        )

    return pa.concat_tables(map(score_chunk, iter_query_chunks(routes, len(movie_ids))))


def _estimate_load(count_column: str, tile_rows: int) -> Column:
    return ceil(least(count_column, lit(tile_rows)) / _RESULTS_PER_LOAD_UNIT)


def _allocate_tiles(routes: DataFrame) -> DataFrame:
    """Allocate enough lanes per probed ``block`` to bound tile size and use all tasks, numbered from ``first_tile``."""
    spark = routes.sparkSession
    tile_rows = get_size_limit(spark, TILE_ROWS)
    block_loads = sorted(
        routes.groupBy("block").agg(F.sum(_estimate_load("top_k", tile_rows))).collect()
    )
    rows_per_lane = min(
        tile_rows, 1 + sum(n_rows for _, n_rows in block_loads) // task_count(spark)
    )
    allocations, first_tile = [], 0
    for block, n_rows in block_loads:
        n_lanes = math.ceil(n_rows / rows_per_lane)
        allocations.append((block, n_lanes, first_tile))
        first_tile += n_lanes
    return broadcast(
        create_local_df(spark, allocations, "block bigint, n_lanes int, first_tile int")
    )


def _is_nonzero_vector() -> Column:
    return exists("vector", lambda x: x != 0)


def _get_query_stats(queries: Queries) -> tuple[int, int]:
    """Return the maximum ``top_k`` and the number of zero vectors."""
    return queries.vectors.agg(
        coalesce(F.max("top_k"), lit(1)), count_if(~_is_nonzero_vector())
    ).first()


class CellSearch:
    """Exact and approximate search over a cell index. Queries are read more than once, so materialise them first.

    Search parameters depend only on the settings and the index, so a query's results are independent of its batch.
    """

    def __init__(self, index: CellIndex, search: SearchSettings = DEFAULTS.search):
        _, n_cells, self._width = index.cells.centres.shape
        scale_factor = math.sqrt(max(n_cells / _BASE_CELLS, 1))
        self.index = index
        self.search = search
        self._router = Router(index)
        self.probes = search.probes or math.ceil(_BASE_PROBES * scale_factor)
        self.refine = search.refine or math.ceil(_BASE_REFINE * scale_factor)
        self._slack = 0 if search.refine else _SHORTLIST_MARGIN

    def exact(self, queries: Queries) -> DataFrame:
        """Return exact top-k results, using a score lower bound from each query's nearest cells to prune the rest."""
        (max_k, n_zero), nonzero_queries = _get_query_stats(queries), self._directed(
            queries
        )
        if (sweep_results := self._swept(nonzero_queries, "exact")) is not None:
            return (
                sweep_results.unionByName(best_matches(self._ties(queries), max_k))
                if n_zero
                else sweep_results
            )
        first_pass = stage(best_matches(self._matches(nonzero_queries), max_k, "top_k"))
        thresholds = first_pass.filter(col("rank") == col("top_k")).select(
            "query_id", col("score").alias("floor")
        )
        query_vectors = nonzero_queries.vectors.join(
            thresholds, "query_id", "left"
        ).fillna({"floor": NO_SCORE_FLOOR})
        matches = self._matches(Queries(query_vectors, queries.exclusions)).unionByName(
            first_pass.drop("rank")
        )
        return best_matches(
            matches.unionByName(self._ties(queries)) if n_zero else matches, max_k
        )

    def approximate(self, queries: Queries) -> DataFrame:
        """Return top-k results from the nearest cells only. The ``codes`` method scores only a shortlist exactly."""
        (max_k, n_zero), nonzero_queries = _get_query_stats(queries), self._directed(
            queries
        )
        use_codes = self.search.method == "codes"
        error_message = (
            "this index has no codes; build it with the search method 'codes'"
        )
        require(not use_codes or self.index.quantiser is not None, error_message)
        if (
            sweep_results := self._swept(
                nonzero_queries, "codes" if use_codes else "cells"
            )
        ) is not None:
            return (
                sweep_results.unionByName(best_matches(self._ties(queries), max_k))
                if n_zero
                else sweep_results
            )
        matches = (
            self._shortlisted(nonzero_queries, max_k)
            if use_codes
            else self._matches(nonzero_queries)
        )
        return best_matches(
            matches.unionByName(self._ties(queries)) if n_zero else matches, max_k
        )

    def probe_sweep(
        self, queries: Queries, exact_results: DataFrame, probe_counts: Sequence[int]
    ) -> DataFrame:
        """Return the scanned movie count, results and recall against ``exact_results`` per query and ``n_probes``."""
        probe_queries = queries.repeated(probe_counts).with_columns(
            probes=col("query_id.level"), reach=lit(0)
        )
        ranked_ids = collect_in_order("movie_id", "rank")
        routes = stage(self._router.routes(probe_queries))
        results = best_matches(
            self._matches(probe_queries, routes=routes), _get_query_stats(queries)[0]
        )
        results = results.groupBy("query_id").agg(ranked_ids.alias("movie_ids"))
        scan_counts = routes.groupBy("query_id").agg(
            F.max("n_scanned").alias("n_scanned")
        )
        ground_truth = exact_results.groupBy(col("query_id").alias("id")).agg(
            ranked_ids.alias("exact_ids")
        )
        movie_ids, exact_ids = (
            coalesce(name, array()) for name in ("movie_ids", "exact_ids")
        )
        recall = try_divide(
            size(array_intersect(movie_ids, exact_ids)), size(exact_ids)
        )
        return (
            probe_queries.vectors.select("query_id", "query_id.*")
            .join(results, "query_id", "left")
            .join(scan_counts, "query_id", "left")
            .join(ground_truth, "id", "left")
            .select(
                col("id").alias("query_id"),
                col("level").alias("n_probes"),
                size(exact_ids).alias("n_exact"),
                coalesce("n_scanned", lit(0)).alias("n_scanned"),
                movie_ids.alias("movie_ids"),
                coalesce(recall, lit(1.0)).alias("recall"),
            )
        )

    def _directed(self, queries: Queries) -> Queries:
        """Return the nonzero queries, each set to probe its nearest cells and at least enough to fill its shortlist."""
        shortlist_size = col("top_k").cast("bigint") * self.refine + self._slack
        nonzero_queries = Queries(
            queries.vectors.filter(_is_nonzero_vector()), queries.exclusions
        )
        return nonzero_queries.with_columns(
            probes=lit(self.probes), reach=shortlist_size
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        return materialize_blocks(
            self._router, with_codes=self.index.quantiser is not None
        )

    def _swept(self, queries: Queries, method: str) -> DataFrame | None:
        """Run a sweep search, or return None if the worst-case shuffle size for routing is within the limit.

        The estimate counts one copy of each query vector per block, plus one vector per shortlist entry.
        """
        spark = queries.vectors.sparkSession
        layout = self._router.map
        use_codes = method == "codes"
        n_blocks = int((layout.first_block + layout.n_blocks).max(initial=0))
        copies = lit(n_blocks) + (
            least("reach", lit(int(layout.size.sum()))) if use_codes else 0
        )
        load = _estimate_load(
            "reach" if use_codes else "top_k", get_size_limit(spark, TILE_ROWS)
        )
        n_copies, n_rows = queries.vectors.agg(
            zeroifnull(F.sum(copies)), F.sum(load)
        ).first()
        if n_copies * self._width * 8 <= get_size_limit(spark, ROUTED_BYTES):
            return None
        decode = self.index.quantiser.decoder() if use_codes else None
        return sweep_search(queries, n_rows, self._blocks, layout, method, decode)

    @cached_property
    def _by_id(self) -> NumberedRows:
        return number_by_id(self.index.members.select("movie_id"), "movie_id")

    def _ties(self, queries: Queries) -> DataFrame:
        """Match zero-vector queries to the smallest non-excluded movie ids, since all movies tie at a score of 0."""
        zero_queries = queries.vectors.filter(~_is_nonzero_vector()).select(
            "query_id", "top_k"
        )
        exclusions = queries.exclusions.join(zero_queries, "query_id", "left_semi")
        n_candidates = least(
            col("top_k") + zeroifnull("count"), lit(max(self._by_id.count, 1))
        )
        with_counts = zero_queries.join(
            exclusions.groupBy("query_id").count(), "query_id", "left"
        )
        positions = with_counts.withColumn(
            "position", explode(sequence(lit(0), n_candidates - 1))
        )
        eligible = join_by_id(positions, self._by_id.rows, "position").join(
            exclusions, ["query_id", "movie_id"], "left_anti"
        )
        return eligible.select("query_id", "top_k", "movie_id", lit(0.0).alias("score"))

    def _shortlisted(self, queries: Queries, max_k: int) -> DataFrame:
        """Shortlist candidates for each query using PQ codes, then rescore them with the full vectors."""
        approx_matches = self._matches(
            queries.with_columns(top_k=col("reach")), self.index.quantiser
        )
        unit_queries = queries.vectors.select(
            "query_id", "top_k", l2_normalize("vector").alias("direction")
        )
        movie_vectors = self.index.members.select("movie_id", "vector")
        shortlist = join_by_id(
            best_matches(approx_matches, max_k * self.refine + self._slack),
            movie_vectors,
            "movie_id",
        )
        score = dot("direction", "vector").alias("score")
        return shortlist.join(unit_queries, "query_id").select(
            "query_id", "top_k", "movie_id", score
        )

    def _matches(
        self,
        queries: Queries,
        quantiser: Codebooks | None = None,
        routes: DataFrame | None = None,
    ) -> DataFrame:
        """Return each query's ``top_k`` matches per probed tile, scored from PQ codes if a quantiser is given."""
        routes = stage(self._router.routes(queries)) if routes is None else routes
        members = self._router.members
        width = self._width
        decode = quantiser and quantiser.decoder()
        allocations = _allocate_tiles(routes)
        n_tasks = task_count(routes.sparkSession)
        salted_tile = col("first_tile") + pmod(F.hash("query_id"), "n_lanes")
        all_tiles = explode(
            sequence("first_tile", col("first_tile") + col("n_lanes") - 1)
        )

        def group_by_tile(df: DataFrame, tile: Column) -> GroupedData:
            tiled = (
                df.join(allocations, "block")
                .withColumn("tile", tile)
                .drop(*allocations.columns)
            )
            return tiled.repartitionById(n_tasks, "tile").groupBy("tile")

        query_groups = group_by_tile(
            queries.attach_exclusions(routes, members.select("movie_id", "block")),
            salted_tile,
        )
        member_groups = group_by_tile(
            members.select(
                "block", "part", "movie_id", "codes" if quantiser else "vector"
            ),
            all_tiles,
        )
        return query_groups.cogroup(member_groups).applyInArrow(
            lambda left, right: _score_tile(left, right, width, decode),
            routes.select("query_id", "top_k")
            .schema.add("movie_id", "long")
            .add("score", "double"),
        )
