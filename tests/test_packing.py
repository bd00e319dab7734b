"""Tests that shuffling examples as packed columns reduces disk usage and preserves every row."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from reelrank.operators import batching
from reelrank.operators.packing import repartition_packed
from reelrank.sources.tables import create_local_df
from tests.test_gathered_batches import assert_no_shuffle_after_window
from tests.test_waves import list_shuffle_files

EDGE_CASE_SCHEMA = (
    "id bigint, task int, small int, ids array<bigint>, share double, note string"
)
EDGE_CASE_ROWS = [
    (-(2**63), 0, -(2**31), [2**63 - 1, None, -1, 0], 0.5, "é"),
    (2**63 - 1, 0, 2**31 - 1, None, None, None),
    (None, 0, None, [], -1.5, ""),
    (2**32, 0, 128, [2**40, 255, 256], 2.0, "a"),
    (0, 1, 0, [], 0.0, "b"),
    (None, 5, None, None, None, None),
]


def collect_with_partition_ids(df):
    return sorted(map(repr, df.withColumn("partition", spark_partition_id()).collect()))


@pytest.mark.parametrize("n_rows", [0, len(EDGE_CASE_ROWS)])
def test_repartition_packed_preserves_extreme_values_and_nulls(spark, n_rows):
    df = create_local_df(spark, EDGE_CASE_ROWS[:n_rows], EDGE_CASE_SCHEMA).coalesce(1)
    repartitioned_df = repartition_packed(df, 3, "task")
    assert repartitioned_df.dtypes == df.dtypes
    assert collect_with_partition_ids(repartitioned_df) == collect_with_partition_ids(
        df.repartitionById(3, "task")
    )


def test_repartition_packed_handles_hot_key_exceeding_task_buffer(spark):
    ids = sequence(col("id") * 977, col("id") * 977 + col("id") % 9)
    df = spark.range(25_000, numPartitions=1).select(
        "id", lit(1).alias("task"), ids.alias("ids")
    )
    checksum = count("*"), bit_xor(xxhash64(*df.columns))
    assert (
        repartition_packed(df, 2, "task", held_bytes=1 << 20).agg(*checksum).first()
        == df.agg(*checksum).first()
    )


def test_chunked_batching_shuffles_once_and_reduces_shuffle_bytes(spark):
    rng, n_rows = np.random.default_rng(0), 60_000
    id_columns = {
        name: rng.integers(upper_bound, size=n_rows)
        for name, upper_bound in {"user_id": 10**6, "movie_id": 10**5}.items()
    }
    examples_df = spark.createDataFrame(
        pa.table({"row_id": rng.permutation(n_rows), **id_columns})
    )
    negative_pool_df = spark.range(11).toDF("movie_id")

    def measure_shuffle_bytes(n_chunks):
        chunks = list(
            map(
                batching.collate,
                batching.assign_batches_in_chunks(
                    examples_df, negative_pool_df, n_chunks
                ),
            )
        )
        existing_files = list_shuffle_files(spark)
        for chunk_df in chunks:
            assert_no_shuffle_after_window(chunk_df)
        assert (
            sum(batch.batch_size for chunk_df in chunks for batch in chunk_df.collect())
            == n_rows
        )
        return sum(
            path.stat().st_size for path in list_shuffle_files(spark) - existing_files
        )

    assert measure_shuffle_bytes(2) < 0.7 * measure_shuffle_bytes(1)
