import math

import numpy as np
import pytest

from reelrank.llm import queries, queries_sql
from reelrank.llm.components import connected_components
from reelrank.llm.embedding_dedup import PivotIndex, find_near_duplicate_vectors
from reelrank.sources.tables import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.conftest import override_spark_conf
from tests.llm.corpora import find_connected_components, run_sql, write_tables

SCHEMA = "vec_id bigint, embedding array<double>"


def sample_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def clustered(tmp_path_factory) -> str:
    """Write unrelated vectors, a near-duplicate cluster, exact duplicates, a chain, near misses and invalid vectors."""
    rng = np.random.default_rng(1)
    unrelated = rng.normal(size=(60, 32))
    chain = [rng.normal(size=(1, 32))]
    for _ in range(12):
        chain.append(sample_vectors_at_cosine(chain[-1], 0.93, rng))
    cluster = sample_vectors_at_cosine(np.tile(unrelated[0], (70, 1)), 0.995, rng)
    near_misses = sample_vectors_at_cosine(unrelated[5:25], 0.895, rng)
    vectors = np.vstack(
        [unrelated, cluster, cluster[:5], [unrelated[1]] * 30, *chain, near_misses]
    ).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [None, *vectors[0][1:]],
        [math.nan] * 32,
        [math.inf, *vectors[0][1:]],
        [1.0, 2.0],
    ]
    vectors += [*edge_cases, *edge_cases, [2.0, 4.1]]
    ids = (rng.permutation(len(vectors)) - 9) * 5_000_000_011
    columns = {"vec_id": ids, "embedding": vectors, "node": ids}
    return write_tables(tmp_path_factory.mktemp("vectors"), embeddings=columns)


def test_links_and_components_match_all_pairs_sql(spark, clustered):
    expected = run_sql(clustered, queries_sql.EMBEDDING_DUPLICATES, "embeddings")
    assert max(row["n_links"] for row in expected) == 75
    assert_same_rows(
        collect_rows(queries.embedding_duplicates(spark, clustered)), expected
    )
    small_tiles_df = find_near_duplicate_vectors(
        spark.read.parquet(f"{clustered}/embeddings.parquet"), slice_rows=16
    )
    assert_same_rows(collect_rows(small_tiles_df), expected)


def test_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 64))
    vectors = np.vstack(
        [vectors, sample_vectors_at_cosine(vectors, 0.9001, rng)]
    ).tolist()
    actual = collect_rows(
        find_near_duplicate_vectors(
            create_local_df(spark, list(enumerate(vectors)), SCHEMA)
        )
    )
    assert all(
        row["component_id"] == row["vec_id"] % 400 for row in actual if row["n_links"]
    )
    assert 0.97 * 800 <= sum(row["n_links"] for row in actual) <= 800


@pytest.mark.parametrize("n_vectors, width", [(100, 2), (10**6, 256), (10**10, 64)])
def test_recall_holds_across_index_sizes_and_dimensions(n_vectors, width):
    index = PivotIndex.sized(n_vectors, 0.9, 0.995)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(100, width))
    pivots = index.pivots(width)
    left, right = (
        np.argsort(-side @ pivots)[:, : index.length]
        for side in (vectors, sample_vectors_at_cosine(vectors, 0.9, rng))
    )
    candidate_counts = [
        sum(
            index.candidates(left_pivots[None], right_pivots[None], pivot).item()
            for pivot in shared_pivots
        )
        for left_pivots, right_pivots in zip(left, right)
        for shared_pivots in [
            set(left_pivots[: index.n_lists]) & set(right_pivots[: index.n_lists])
        ]
    ]
    assert max(candidate_counts) == 1 and sum(candidate_counts) >= 95


def test_handles_edge_case_ids_extreme_values_and_empty_input(spark):
    rows = [
        (1, [1e200, 1e200]),
        (1, [1e200, 1e200]),
        (0, [1e-200, 1e-200]),
        (None, [1.0, 1.0]),
        (1, [1.0, -1.0]),
    ]
    actual = [
        tuple(row.values())
        for row in collect_rows(
            find_near_duplicate_vectors(create_local_df(spark, rows, SCHEMA))
        )
    ]
    expected = [
        (1, 2, 0, False),
        (1, 2, 0, False),
        (0, 2, 0, True),
        (None, 0, None, True),
        (1, 0, 0, False),
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert find_near_duplicate_vectors(create_local_df(spark, [], SCHEMA)).count() == 0


def test_connected_components_handles_long_chains_and_hub_across_partitions(spark):
    shuffled = np.random.default_rng(4).permutation(np.arange(40, 140)).tolist()
    edges = [
        *zip(range(39), range(1, 40)),
        *zip(shuffled, shuffled[1:]),
        *((299, n) for n in range(150, 300)),
    ]
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    expected = {
        node: min(component)
        for node, component in enumerate(find_connected_components(300, edges))
        if min(component) < node
    }
    assert len(actual) == len(expected) and dict(actual) == expected
