"""Tests that batching examples with a single shuffle leaves the batches unchanged."""

import pytest

from reelrank.operators import numbering
from reelrank.operators.batching import collate, assign_batches
from tests.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.conftest import override_spark_conf


def assert_no_shuffle_after_window(batches_df):
    plan = get_executed_plan(batches_df)
    assert "Exchange" not in plan[: plan.index("Window")]


@pytest.mark.parametrize(
    ("n_rows", "batch_size"), [(0, 4), (9, 1), (70, 32), (5000, 3), (900, 200)]
)
def test_gathered_option_does_not_change_batches(
    spark, either_route, n_rows, batch_size, monkeypatch
):
    monkeypatch.setattr(numbering, "_MOST_STEPS", 5000)
    examples_df = spark.range(n_rows).toDF("row_id")
    negative_pool_df = spark.range(11).toDF("movie_id")
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "7"}):
        batch_dfs = (
            collate(
                assign_batches(
                    examples_df, negative_pool_df, batch_size, gathered=gathered
                )
            )
            for gathered in (True, False)
        )
        assert_same_rows(*map(collect_rows, batch_dfs))
