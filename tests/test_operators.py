"""Unit tests for individual operators on small inputs with known results."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import count_if, lit, struct, transform

from reelrank.functions.hashing import training_index
from reelrank.functions.texts import movie_text, split_genres, tokenize, user_text
from reelrank.functions.vectors import attention_mask, pad, l2_normalize
from reelrank.operators import batching, history, metrics, splits
from reelrank.operators.catalogue import Catalogue
from reelrank.operators.cell_index import default_cell_count
from reelrank.operators.joins import DuplicateKeyError, lookup_records, validated_join
from reelrank.operators.numbering import number_by_id
from reelrank.operators.search import Queries
from reelrank.settings import DEFAULTS, SplitSettings
from reelrank.sources.tables import create_local_df
from tests.compare import group_ranked_lists, collect_rows
from tests.conftest import override_spark_conf

SECONDS_PER_DAY = 86_400


def test_temporal_split_keeps_ties_together_and_uses_largest_groups_for_validation(
    spark, either_route
):
    days = {
        **dict.fromkeys("afgh", range(5)),
        "b": [0, 1, 2, 3, 3],
        "c": range(10),
        "d": [0],
        "e": range(4),
        None: [0],
    }
    rows = [
        (visitor, day, datetime(2020, 1, 1) + timedelta(day))
        for visitor in days
        for day in days[visitor]
    ]
    visits_df = create_local_df(
        spark, rows, "visitor string, day int, at timestamp_ntz"
    )
    split_rows = splits.temporal_split(
        visits_df, SplitSettings(group="visitor", order="at")
    ).collect()
    assert len(split_rows) == len(rows) - 1 and all(
        row.is_train + row.is_val + row.is_test == 1 for row in split_rows
    )
    assert {(row.visitor, row.day) for row in split_rows if row.is_val} == {
        ("c", 8),
        ("c", 9),
    }
    assert {(row.visitor, row.day) for row in split_rows if row.is_test} == {
        (visitor, 4) for visitor in "afgh"
    }


@pytest.mark.parametrize(
    ("train_share", "val_share", "expected"),
    [(0.5, 0.5, (7, 5, 2)), (0.3, 1, (5, 9, 0)), (1, 0.2, (14, 0, 0))],
)
def test_split_fractions_are_configurable(
    spark, either_route, train_share, val_share, expected
):
    rows = [
        (user_id, i * 40_000)
        for user_id, count in ((1, 10), (2, 4))
        for i in range(count)
    ]
    settings = SplitSettings(train_share=train_share, val_share=val_share)
    split_df = splits.temporal_split(
        create_local_df(spark, rows, "user_id bigint, epoch_s int"), settings
    )
    assert tuple(split_df.agg(*map(count_if, splits.FLAGS[:3])).first()) == expected


def test_history_window_bounds_are_exclusive(spark, either_route):
    day_by_movie = {10: 0, 12: 1, 11: 1, 13: 28, 14: 29, 15: 60}
    expected = {10: [], 11: [10], 12: [10], 13: [11, 12], 14: [13], 15: []}
    rows = [
        (1, movie_id, 3, day * SECONDS_PER_DAY)
        for movie_id, day in day_by_movie.items()
    ]
    ratings_df = create_local_df(
        spark, rows, "user_id bigint, movie_id bigint, rating int, epoch_s int"
    )
    full_history_df = history.with_window_history(
        ratings_df, struct(*history.TIMELINE_ORDER), 28 * SECONDS_PER_DAY
    )
    assert (
        dict(full_history_df.select("movie_id", "history.movie_id").collect())
        == expected
    )
    truncated_rows = history.with_recent_history(
        ratings_df, 28 * SECONDS_PER_DAY, limit=1
    ).collect()
    recent_history = {
        row.movie_id: (row.n_window, row.history_ids) for row in truncated_rows
    }
    assert recent_history == {
        movie_id: (len(history_ids), history_ids[-1:])
        for movie_id, history_ids in expected.items()
    }


def test_deduplicate_ratings_keeps_latest_across_int32_range(spark):
    int_min, int_max = -(2**31), 2**31 - 1
    rows = [
        (1, int_min, int_max),
        (1, int_max, int_min),
        (2, -1, -3),
        (2, -1, -2),
        (2, -2, 5),
        (3, int_min, int_min),
        (4, int_max, int_max),
    ]
    latest_df = history.deduplicate_ratings(
        create_local_df(spark, rows, "movie_id bigint, epoch_s int, rating int")
    )
    assert sorted(latest_df.collect()) == [
        (1, int_min, 2),
        (2, -2, 3),
        (3, int_min, 1),
        (4, int_max, 1),
    ]


def test_text_serialization_and_tokenization(spark):
    rows = [('Zhavrolix "2"/é (2001)', "Heist|Road Trip|", "X", 37, None, "00917")]
    schema = "title string, genres string, gender string, age int, occupation int, zipcode string"
    df = create_local_df(spark, rows, schema).withColumn(
        "genres", split_genres("genres")
    )
    result = df.select(movie_text(), user_text(), tokenize("title")).first()
    assert (
        result.movie_text
        == r'{"title":"Zhavrolix \"2\"/é (2001)","genres":["Heist","Road Trip",""]}'
    )
    assert (
        result.user_text
        == '{"gender":"X","age":37,"occupation":null,"zipcode":"00917"}'
    )
    assert result[2] == ["zhavrolix", "2", "é", "2001"]


def test_training_indexes_can_collide(spark):
    ids_df = create_local_df(spark, [(3119116513,), (3849851414,)], "id bigint")
    assert [row[0] for row in ids_df.select(training_index("id")).collect()] == [
        4084666324
    ] * 2


def test_training_index_matches_xxhash32_for_all_id_lengths(spark):
    ids = [
        0,
        -(2**63),
        2**63 - 1,
        *(sign * 7**power for power in range(23) for sign in (1, -1)),
    ]
    hashed_df = create_local_df(spark, list(zip(ids)), "id bigint").select(
        "id", training_index("id")
    )
    assert dict(hashed_df.collect()) == {
        id_: xxhash.xxh32_intdigest(str(id_)) for id_ in ids
    }


def test_padding_attention_mask_and_l2_normalization(spark):
    df = create_local_df(
        spark,
        [([7], [[3.0, 4.0], [0.0, -0.0]])],
        "flat array<int>, nested array<array<double>>",
    )
    length, pad_value = lit(3), lit(0)
    padded_nested = transform(
        "nested", lambda vector: pad(vector, length, pad_value, "start")
    )
    assert df.select(
        pad("flat", length, pad_value),
        pad("flat", length, pad_value, "start"),
        padded_nested,
    ).first() == (
        [7, 0, 0],
        [0, 0, 7],
        [[0, 3, 4], [0, 0, 0]],
    )
    assert df.select(
        attention_mask("nested"), transform("nested", l2_normalize)
    ).first() == ([1, 0], [[0.6, 0.8], [0, 0]])


def test_validated_join_rejects_duplicate_keys_except_nulls(spark):
    fact_df = create_local_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    dim_df = create_local_df(
        spark, [(1, "a"), (None, "b"), (None, "c")], "key int, value string"
    )
    assert Counter(
        row.value for row in validated_join(fact_df, dim_df, ["key"]).collect()
    ) == {"a": 2, None: 2}
    with pytest.raises(DuplicateKeyError):
        validated_join(dim_df, fact_df, ["key"])
    with pytest.raises(DuplicateKeyError):
        validated_join(fact_df, dim_df, ["key"], "one_to_one")


def test_strict_lookup_raises_on_missing_id(spark):
    movies_df = create_local_df(spark, [(0, "a")], "movie_id bigint, movie_text string")
    assert lookup_records(
        movies_df.select("movie_id"), movies_df, "movie_id", strict=True
    ).collect() == [(0, "a", True)]
    with pytest.raises(Exception, match="movie_id not found: 5"):
        lookup_records(
            create_local_df(spark, [(0,), (5,)], "movie_id bigint"),
            movies_df,
            "movie_id",
            strict=True,
        ).count()


def test_row_numbers_follow_id_order_for_skewed_ids(spark):
    ids = [-(2**63), -4, *range(50), 2**62 + 1, 2**62 + 2, 2**63 - 1]
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "7"}):
        numbered = number_by_id(
            create_local_df(spark, [(id_,) for id_ in reversed(ids)], "id bigint"), "id"
        )
    assert sorted(numbered.rows.collect()) == [
        (id_, row_number) for row_number, id_ in enumerate(ids)
    ]


def test_shuffles_are_balanced_independent_and_reproducible(spark):
    df = spark.range(4001).toDF("row_id")
    shuffled_pdf = (
        batching.shuffle_and_shard(df, epochs=2, shards=8, seed=5)
        .toPandas()
        .sort_values(["epoch", "row_id"])
    )
    rerun_pdf = (
        batching.shuffle_and_shard(df.repartition(5), 2, 8, seed=5)
        .toPandas()
        .sort_values(["epoch", "row_id"])
    )
    assert shuffled_pdf.values.tolist() == rerun_pdf.values.tolist()
    for _, shard in shuffled_pdf.groupby(["epoch", "shard"]):
        assert sorted(shard.pos) == list(range(len(shard))) and len(shard) in (500, 501)
    correlations = np.corrcoef(
        [*shuffled_pdf.pos.to_numpy().reshape(2, -1), np.arange(4001)]
    )
    assert np.abs(np.triu(correlations, 1)).max() < 5 / np.sqrt(4001)
    assert batching.shuffle_and_shard(df, epochs=0, shards=8).isEmpty()
    with pytest.raises(ValueError, match="epochs"):
        batching.shuffle_and_shard(df, epochs=-1, shards=8)


def test_negatives_are_uniform_and_resampled_each_epoch(spark):
    examples_df = spark.range(40_000).toDF("row_id")
    negative_pool_df = spark.range(300).toDF("movie_id")
    epoch0_pdf, epoch1_pdf = (
        batching.assign_batches(examples_df, negative_pool_df, epoch=epoch)
        .orderBy("row_id")
        .toPandas()
        for epoch in (0, 1)
    )
    assert set(Counter(epoch0_pdf.neg_movie_id).values()) == {133, 134}
    assert sorted(epoch0_pdf.batch_id * 32 + epoch0_pdf.slot) == list(range(40_000))
    assert (
        epoch0_pdf.neg_movie_id.values == epoch1_pdf.neg_movie_id.values
    ).mean() < 0.01
    assert batching.assign_batches(examples_df, negative_pool_df.limit(0)).isEmpty()


def test_search_applies_exclusions_before_top_k_and_breaks_ties_by_lowest_id(
    spark, either_route
):
    vectors = [[1.0, 0.0], [0.8, 0.6], [0.8, -0.6], [-1.0, 0.0]]
    movies_df = create_local_df(
        spark, list(enumerate(vectors)), "movie_id bigint, text_vector array<double>"
    )
    queries = Queries(
        create_local_df(
            spark,
            [(q, [5.0, 0.0], 2) for q in "abcd"],
            "query_id string, vector array<double>, top_k int",
        ),
        create_local_df(
            spark,
            list(zip("bbcccdddd", [0, 0, 0, 1, 2, 0, 1, 2, 3])),
            "query_id string, movie_id bigint",
        ),
    )
    results_df = Catalogue.of(movies_df.withColumn("movie_text", lit("")), 2).search(
        queries
    )
    assert group_ranked_lists(collect_rows(results_df), "query_id") == {
        "a": [(0, 1), (1, 0.8)],
        "b": [(1, 0.8), (2, 0.8)],
        "c": [(3, -1)],
    }


def test_ranking_metrics_match_hand_computed_values(spark):
    rankings_df = create_local_df(
        spark,
        [(1, rank, 10 * rank) for rank in range(1, 6)],
        "user_id int, rank int, movie_id int",
    )
    relevance_df = create_local_df(
        spark,
        [(1, 20, 5), (1, 40, 3), (1, 50, 4)],
        "user_id int, movie_id int, relevance int",
    )
    actual = (
        metrics.compute_ranking_metrics(rankings_df, relevance_df, top_k=4)
        .select(*metrics.METRICS)
        .first()
    )
    assert actual == pytest.approx((0.492777, 2 / 3, 0.5, 0.5, 1, 0.5), abs=1e-6)


def test_default_cell_counts():
    assert [default_cell_count(n) for n in (0, 1, 3, 4, 15, 16, 4000, 4096)] == [
        1,
        1,
        1,
        2,
        2,
        4,
        32,
        64,
    ]


@pytest.mark.parametrize(
    "changes",
    [
        dict(loss={"name": "hinge"}),
        dict(encoder={"pooling": "median"}),
        dict(encoder={"heads": 5}),
        dict(split={"train_share": 0}),
        dict(search={"top_k": 0}),
        dict(model={}),
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        DEFAULTS.updated(**changes)


def test_rejects_unknown_subset(spark):
    with pytest.raises(ValueError, match="unknown subset"):
        splits.read_subset(spark, ["nowhere"], "dev")
