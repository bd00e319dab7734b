"""Tests that a batched sweep returns the same rankings as routed search without replicating queries per block."""

from dataclasses import replace

import pytest
from reelrank.operators.cell_index import CellIndex
from reelrank.operators.cell_search import CellSearch
from reelrank.operators.routing import Router
from reelrank.operators.search import Queries
from reelrank.queries import evaluation, search
from reelrank.session import HOT_KEY_ROWS, ROUTED_BYTES, TILE_ROWS
from reelrank.sources.scratch import stage
from reelrank.sources.tables import create_local_df
from tests.compare import (
    assert_valid_rankings,
    assert_same_rows,
    group_ranked_lists,
    collect_rows,
)
from tests.conftest import override_spark_conf
from tests.test_cell_search import (
    EXCLUDED_IDS,
    QUERY_VECTORS,
    ELIGIBLE_MOVIES,
    FAST_SEARCH_SETTINGS,
    MOVIES,
    TOP_K,
)

SMALL_BLOCKS = {TILE_ROWS: "100", HOT_KEY_ROWS: "30"}
QUERIES = [
    evaluation.compare_pooling_modes,
    evaluation.select_checkpoint,
    search.ann_search,
    evaluation.evaluate_checkpoint,
]


@pytest.fixture(scope="module")
def index(spark):
    movies_df = stage(
        create_local_df(
            spark, list(MOVIES.items()), "movie_id bigint, vector array<double>"
        )
    )
    fitted_index = CellIndex.fit(movies_df, 12, FAST_SEARCH_SETTINGS)
    return replace(fitted_index, members=stage(fitted_index.members))


@pytest.fixture(scope="module")
def queries(spark):
    query_rows = [
        (query_id, 3 * QUERY_VECTORS[query_id], top_k)
        for query_id, top_k in TOP_K.items()
    ]
    exclusion_rows = [
        (query_id, movie_id)
        for query_id in EXCLUDED_IDS
        for movie_id in [*EXCLUDED_IDS[query_id], None, -1]
    ]
    return Queries(
        create_local_df(
            spark, query_rows, "query_id bigint, vector array<double>, top_k int"
        ),
        create_local_df(spark, exclusion_rows, "query_id bigint, movie_id bigint"),
    )


def test_exact_sweep_returns_true_top_k(spark, index, queries, monkeypatch):
    monkeypatch.delattr(Router, "routes")
    with override_spark_conf(spark, {**SMALL_BLOCKS, ROUTED_BYTES: "0"}):
        assert_valid_rankings(
            group_ranked_lists(
                collect_rows(CellSearch(index, FAST_SEARCH_SETTINGS).exact(queries)),
                "query_id",
            ),
            ELIGIBLE_MOVIES,
            TOP_K,
        )


@pytest.mark.parametrize(
    ("method", "effort"), [("cells", 1), ("codes", 1), ("codes", None)]
)
def test_approximate_sweep_matches_routed_search(
    spark, index, queries, method, effort, monkeypatch
):
    with override_spark_conf(spark, SMALL_BLOCKS):
        searcher = CellSearch(
            index,
            replace(FAST_SEARCH_SETTINGS, method=method, probes=effort, refine=effort),
        )
        routed_rows = collect_rows(searcher.approximate(queries))
        monkeypatch.delattr(Router, "routes")
        with override_spark_conf(spark, {ROUTED_BYTES: "0"}):
            assert_same_rows(collect_rows(searcher.approximate(queries)), routed_rows)
