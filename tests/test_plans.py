"""Tests for physical plan structure and task failure handling."""

import math
import re
import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, lit, rand, size, spark_partition_id, when

from reelrank.operators import history, skew, splits
from reelrank.operators.joins import join_by_id
from reelrank.operators.vector_table import VectorTable, map_with_vectors
from reelrank.queries import (
    batches,
)
from reelrank.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.compare import get_executed_plan
from tests.conftest import override_spark_conf

NO_BROADCAST_JOINS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = {
    **NO_BROADCAST_JOINS,
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_hot_user_rows_stay_distributed_across_partitions(spark):
    user_id = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500).alias("user_id")
    events_df = spark.range(0, 60_000, numPartitions=6).select(
        user_id, (col("id") % 7).alias("epoch_s")
    )
    hot_user_df = (
        splits.mark_training(events_df)
        .withColumn("task", spark_partition_id())
        .filter("user_id = -1")
    )
    assert (
        max(count for _, count in hot_user_df.groupBy("task").count().collect()) < 4_000
    )


def test_skew_join_splits_hot_key_when_lookup_is_already_partitioned(spark):
    fact_df = spark.range(12_000).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key"), rand(1)
    )
    with override_spark_conf(spark, TINY_PARTITIONS):
        joined_df = join_by_id(fact_df, fact_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 12_000 and "skew=true" in get_executed_plan(
            joined_df
        )


def test_large_vector_table_deduplicates_vectors_per_block(spark):
    vectors = VectorTable(
        spark.range(9_000).withColumn("v", array(col("id") + 0.5)), "id", "v", 1
    )
    df = spark.range(4_000).withColumn("ids", array("id", lit(7), lit(-1) - col("id")))

    def lookup_vectors(batches, read_vectors):
        for batch in batches:
            yield batch.select(["id"]).append_column(
                "vectors", read_vectors(batch["ids"]).reshape(-1, 3).tolist()
            )

    with override_spark_conf(spark, {**NO_BROADCAST_JOINS, BROADCAST_BYTES: "0"}):
        result_df = map_with_vectors(
            df,
            {"ids": vectors},
            lookup_vectors,
            "id bigint, vectors array<double>",
            "id",
        )
        assert "BroadcastExchange" not in get_executed_plan(result_df)
        assert dict(result_df.collect()) == {i: [i + 0.5, 7.5, 0] for i in range(4_000)}
        assert (
            vectors.named_by(df.withColumn("block", col("id") % 2), "ids").count()
            == 4_001
        )
        with pytest.raises(ValueError, match="too many to broadcast"):
            _ = vectors.broadcast


def test_burst_within_one_period_is_split_across_partitions_in_time_order(spark):
    events_df = spark.range(900).selectExpr(
        "id AS row_id", "1L AS user_id", "int(id div 300) AS epoch_s"
    )
    with override_spark_conf(spark, {HOT_KEY_ROWS: "100"}):
        history_df = history.with_window_history(events_df, col("row_id"), 1000)
        rows = history_df.select(
            "epoch_s", size("history"), spark_partition_id()
        ).collect()
    assert [row[:2] for row in rows] == [
        (epoch_s, 300 * epoch_s) for epoch_s in range(3) for _ in range(300)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 450
