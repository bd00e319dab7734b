"""Tests that shuffling large logs in chunks (waves) keeps only one on disk at a time and preserves results."""

import time
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from reelrank import session
from reelrank.functions import hashing
from reelrank.operators import batching
from reelrank.sources import scratch
from reelrank.sources.tables import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.conftest import override_spark_conf

TINY_WAVES = {"spark.reelrank.waveBytes": "1"}
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.fixture(autouse=True)
def three_waves_at_most(monkeypatch):
    monkeypatch.setattr(session, "_MOST_WAVES", 3, raising=False)


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


@pytest.mark.parametrize(("n_rows", "batch_size"), [(0, 4), (5, 32), (2000, 3)])
def test_chunked_batching_matches_unchunked_batching(
    spark, either_route, n_rows, batch_size
):
    input_df = spark.range(n_rows).toDF("row_id")
    pool_df = spark.range(11).toDF("movie_id")
    chunks = map(
        batching.collate,
        batching.assign_batches_in_chunks(input_df, pool_df, 3, batch_size),
    )
    expected = collect_rows(
        batching.collate(batching.assign_batches(input_df, pool_df, batch_size))
    )
    assert_same_rows(
        [batch for chunk_df in chunks for batch in collect_rows(chunk_df)], expected
    )


def test_boundary_digests_fall_in_correct_bucket_range(spark):
    boundaries = {
        ((bucket << 32) // 7 + offset) % 2**32
        for bucket in range(7)
        for offset in (-1, 0, 1)
    }
    keys_df = create_local_df(
        spark,
        [(f"{boundary:08x}{digit * 24}",) for boundary in boundaries for digit in "0f"],
        "key string",
    )
    for start, end in [(0, 1), (1, 4), (4, 7)]:
        expected = hashing.digest_bucket(col("key"), 7).between(start, end - 1)
        assert keys_df.filter(
            hashing.in_digest_buckets(col("key"), start, end, 7) != expected
        ).isEmpty()


def test_shuffle_files_are_cleaned_up_between_chunks(spark):
    existing_files = list_shuffle_files(spark)
    leftover_files = []

    def record_leftovers_and_shuffle(df):
        deadline = time.monotonic() + 5
        while (
            list_shuffle_files(spark) - existing_files and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        leftover_files.append(list_shuffle_files(spark) - existing_files)
        return df.repartition(2, "id")

    staged_df = scratch.stage_waves(
        [spark.range(start, start + 50) for start in (0, 50, 100)],
        record_leftovers_and_shuffle,
    )
    assert (
        leftover_files == [set()] * 3
        and spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    )
    assert sorted(row.id for row in staged_df.collect()) == list(range(150))


def test_shuffle_cleanup_respects_explicit_session_config(spark):
    with override_spark_conf(
        spark, {SHUFFLE_CLEANUP_KEY: "false"}
    ), session.shuffle_cleanup(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
