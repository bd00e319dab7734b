"""Tests for index search on clustered vectors, a third of which are duplicates of a single vector."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from reelrank.kernels.arrays import normalize_rows
from reelrank.operators.catalogue import Catalogue
from reelrank.operators.cell_index import CellIndex
from reelrank.operators.cell_search import CellSearch
from reelrank.operators.clustering import Codebooks
from reelrank.operators.routing import Router
from reelrank.operators.search import Queries
from reelrank.session import BROADCAST_BYTES, HOT_KEY_ROWS, TILE_ROWS
from reelrank.settings import SearchSettings
from reelrank.sources.scratch import stage
from reelrank.sources.tables import create_local_df
from tests.brute_force import get_top_movies
from tests.compare import (
    assert_valid_rankings,
    assert_kmeans_converged,
    group_ranked_lists,
    collect_rows,
)
from tests.conftest import override_spark_conf

FAST_SEARCH_SETTINGS = SearchSettings(
    method="codes", cells=48, subspaces=2, probes=1, refine=1
)

_rng = np.random.default_rng(7)
VECTORS = normalize_rows(
    _rng.normal(size=(20, 12))[_rng.integers(0, 20, 1500)]
    + 0.6 * _rng.normal(size=(1500, 12))
)
VECTORS[::3], VECTORS[5:7] = VECTORS[0], 0
MOVIES = dict(enumerate(VECTORS))
QUERY_VECTORS = np.vstack([VECTORS[:40], normalize_rows(_rng.normal(size=(40, 12)))])
TOP_K = {query_id: 150 if query_id in (0, 5, 41) else 10 for query_id in range(80)}
EXCLUDED_IDS = {
    query_id: [
        movie_id
        for movie_id, _ in get_top_movies(
            QUERY_VECTORS[query_id], MOVIES, top_k=query_id
        )
    ]
    for query_id in TOP_K
}
ELIGIBLE_MOVIES = {
    query_id: get_top_movies(
        QUERY_VECTORS[query_id], MOVIES, EXCLUDED_IDS[query_id], len(MOVIES)
    )
    for query_id in TOP_K
}


@pytest.fixture(scope="module")
def movies(spark):
    return stage(
        create_local_df(
            spark, list(MOVIES.items()), "movie_id bigint, vector array<double>"
        )
    )


@pytest.fixture(scope="module")
def index(spark, movies, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("index"))
    CellIndex.fit(movies, 12, FAST_SEARCH_SETTINGS).write(index_dir)
    with override_spark_conf(spark, {TILE_ROWS: "100", HOT_KEY_ROWS: "30"}):
        yield CellIndex.read(spark, index_dir)


@pytest.fixture(scope="module")
def queries(spark):
    vectors = [
        (query_id, 3 * QUERY_VECTORS[query_id], top_k)
        for query_id, top_k in TOP_K.items()
    ]
    exclusions = [
        (query_id, movie_id)
        for query_id in EXCLUDED_IDS
        for movie_id in EXCLUDED_IDS[query_id]
    ]
    return Queries(
        create_local_df(
            spark, vectors, "query_id bigint, vector array<double>, top_k int"
        ),
        create_local_df(spark, exclusions, "query_id bigint, movie_id bigint"),
    )


def test_index_is_deterministic_regardless_of_partitioning(movies, index):
    rebuilt_index = CellIndex.fit(movies.repartition(3), 12, FAST_SEARCH_SETTINGS)
    assert index.cells.centres.shape == (
        1,
        48,
        12,
    ) and index.quantiser.centres.shape == (2, 256, 6)
    assert np.allclose(rebuilt_index.cells.centres, index.cells.centres)
    assert np.allclose(rebuilt_index.quantiser.centres, index.quantiser.centres)


def test_exact_search_matches_brute_force_with_minimal_probes(index, queries):
    assert_valid_rankings(
        group_ranked_lists(
            collect_rows(CellSearch(index, FAST_SEARCH_SETTINGS).exact(queries)),
            "query_id",
        ),
        ELIGIBLE_MOVIES,
        TOP_K,
    )


def test_scans_all_duplicates_only_for_large_top_k_or_many_exclusions(index, queries):
    router = Router(index)
    assert (
        max(count for _, count in router.members.groupBy("block").count().collect())
        < 300
    )
    routes_df = router.routes(queries.with_columns(probes=lit(1), reach=lit(0)))
    probed_df = routes_df.select("query_id", "block", explode("parts").alias("part"))
    candidate_counts = dict(
        probed_df.join(router.members, ["block", "part"])
        .groupBy("query_id")
        .count()
        .collect()
    )
    large_top_k_count = candidate_counts[0]
    baseline_count = candidate_counts[3]
    many_exclusions_count = candidate_counts[39]
    assert baseline_count < 100 and large_top_k_count == many_exclusions_count >= 499


@pytest.mark.parametrize("method", ["cells", "codes"])
def test_default_search_has_high_recall_regardless_of_batch_and_size_limits(
    index, queries, method
):
    settings = replace(FAST_SEARCH_SETTINGS, method=method, probes=None, refine=None)
    movies_df = index.members.selectExpr(
        "movie_id", "'' AS movie_text", "vector AS text_vector"
    )

    def search(query_batch: Queries) -> dict:
        return group_ranked_lists(
            collect_rows(
                replace(Catalogue.of(movies_df, 12, settings), index=index).search(
                    query_batch
                )
            ),
            "query_id",
        )

    rankings = search(queries)
    assert_valid_rankings(rankings, ELIGIBLE_MOVIES, TOP_K, min_recall=0.95)
    with override_spark_conf(
        movies_df.sparkSession, {BROADCAST_BYTES: "0", TILE_ROWS: "700"}
    ):
        subset_rankings = search(
            Queries(queries.vectors.filter("query_id % 20 = 5"), queries.exclusions)
        )
    assert len(subset_rankings) == 4 and all(
        dict(ranking) == pytest.approx(dict(rankings[query_id]))
        for query_id, ranking in subset_rankings.items()
    )


def test_approximate_search_respects_explicit_settings_and_returns_exact_scores(
    index, queries
):
    rankings = group_ranked_lists(
        collect_rows(CellSearch(index, FAST_SEARCH_SETTINGS).approximate(queries)),
        "query_id",
    )
    assert_valid_rankings(rankings, ELIGIBLE_MOVIES, TOP_K, min_recall=0.3)
    with pytest.raises(AssertionError, match="found"):
        assert_valid_rankings(rankings, ELIGIBLE_MOVIES, TOP_K, min_recall=0.9)


def test_routing_runs_once_and_skips_zero_vectors(index, queries, monkeypatch):
    original_routes, route_dfs = Router.routes, []
    monkeypatch.setattr(
        Router,
        "routes",
        lambda *args: route_dfs.append(original_routes(*args)) or route_dfs[-1],
    )
    zero_vector_queries = Queries(
        queries.vectors.filter("query_id IN (5, 6)"), queries.exclusions
    )
    rankings = group_ranked_lists(
        collect_rows(
            CellSearch(index, FAST_SEARCH_SETTINGS).approximate(zero_vector_queries)
        ),
        "query_id",
    )
    assert_valid_rankings(
        rankings, {query_id: ELIGIBLE_MOVIES[query_id] for query_id in (5, 6)}, TOP_K
    )
    assert [df.count() for df in route_dfs] == [0]


@pytest.mark.parametrize(
    ("count", "slices", "by_cosine"), [(128, 1, True), (256, 6, False)]
)
def test_heavy_duplication_leaves_no_empty_clusters(spark, count, slices, by_cosine):
    distinct_vectors = normalize_rows(np.random.default_rng(8).normal(size=(200, 48)))
    counts_df = create_local_df(
        spark,
        list(zip(distinct_vectors, [59_801] + [1] * 199)),
        "vector array<double>, copies int",
    )
    movies_df = stage(
        counts_df.select(explode(array_repeat("vector", "copies")).alias("vector"))
    )
    vectors = np.vstack([distinct_vectors, np.tile(distinct_vectors[0], (59_800, 1))])
    codebooks = Codebooks.fit(movies_df, 48, count, slices, by_cosine)
    for points, centroids in zip(np.split(vectors, slices, 1), codebooks.centres):
        assert_kmeans_converged(
            points,
            centroids[
                (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
            ],
            by_cosine,
        )


def test_empty_clusters_are_reseeded_from_unsampled_rows(spark):
    vectors = np.random.default_rng(9).normal(size=(20_000, 2))
    vectors[40:, 1] = 0
    movies_df = stage(
        create_local_df(spark, list(zip(vectors)), "vector array<double>")
    )
    assert [
        len(np.unique(centroids))
        for centroids in Codebooks.fit(movies_df, 2, 16, 2, by_cosine=False).centres
    ] == [16, 16]
