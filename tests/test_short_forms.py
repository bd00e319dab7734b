"""Tests that vector tables above the broadcast limit use a compact representation without changing results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from reelrank.operators.features import movie_text_vectors
from reelrank.operators.vector_table import VectorTable, map_with_vectors
from reelrank.queries import batches, features
from reelrank.session import BROADCAST_BYTES
from tests.compare import get_executed_plan
from tests.conftest import override_spark_conf

QUERIES = [
    batches.training_examples,
    features.user_features,
]


def test_block_results_are_streamed_with_bounded_memory(spark):
    vectors = VectorTable(
        spark.range(10).withColumn("v", array(col("id") + 0.5)), "id", "v", 1
    )
    df = spark.range(2_000).withColumn("ids", array(col("id") % 10))

    def generate_large_batches(tables, _):
        baseline_bytes = pa.total_allocated_bytes()
        for table in tables:
            allocated_bytes = [pa.total_allocated_bytes() - baseline_bytes] * len(table)
            yield pa.record_batch(
                {"held": allocated_bytes, "filler": [bytes(10_000)] * len(table)}
            )

    with override_spark_conf(
        spark,
        {BROADCAST_BYTES: "0", "spark.sql.execution.arrow.maxRecordsPerBatch": "50"},
    ):
        result_df = map_with_vectors(
            df,
            {"ids": vectors},
            generate_large_batches,
            "held bigint, filler binary",
            "id",
        )
        assert (
            "CoGroups" not in get_executed_plan(result_df)
            and result_df.agg(F.max("held")).first()[0] < 3_000_000
        )
