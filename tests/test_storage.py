"""Tests for tables, stores and bundles across failures, reruns and rebuilds."""

import re
import shutil
from dataclasses import replace
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from reelrank.plans.export import export_bundle
from reelrank.plans.refresh import refresh_items, refresh_users
from reelrank.session import run_concurrently
from reelrank.sources.scratch import create_scratch_dir, scratch_step
from reelrank.sources.storage import exists
from reelrank.sources.tables import read_table, create_local_df
from reelrank.stores import change_table
from reelrank.stores.change_table import ChangeTable
from tests.brute_force import encode, get_top_movies
from tests.compare import get_executed_plan
from tests.conftest import override_spark_conf


def list_data_files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def fail_before_commit(monkeypatch, table_name: str) -> None:
    """Make a change to the given table fail after its files are written, but before it is committed."""
    original_write = change_table.write_table

    def write_and_fail(df, path):
        result = original_write(df, path)
        if f"/{table_name}/_changes/" in path:
            Path(path, "_SUCCESS").unlink()
            raise InterruptedError
        return result

    monkeypatch.setattr(change_table, "write_table", write_and_fail)


def test_changes_apply_idempotently_in_order_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_table, "MAX_PENDING_CHANGES", 2)
    schema = "key int, value string"
    upsert_table = ChangeTable(spark, f"{tmp_path}/latest", schema, ["key"])
    append_table = ChangeTable(
        spark, f"{tmp_path}/journal", schema, order=["key"], follows=upsert_table
    )
    assert upsert_table.read().isEmpty()
    changes = zip(
        "zyzxw",
        [[(1, "a"), (2, "a")], [(2, "b")], [(1, "again")], [(3, "c")], [(3, "d")]],
    )
    for change_id, rows in changes:
        for table in (append_table, upsert_table):
            table.apply(change_id, create_local_df(spark, rows, schema))
    assert sorted(upsert_table.read().collect()) == [(1, "a"), (2, "b"), (3, "d")]
    assert sorted(row.value for row in append_table.read().collect()) == list("aabcd")
    assert any("_snapshots" in path for path in upsert_table.read().inputFiles())
    assert upsert_table.read(
        only=create_local_df(spark, [(2,)], "key int")
    ).collect() == [(2, "b")]


def test_scratch_dirs_use_shared_storage_and_cleanup_is_scoped_to_step(spark):
    existing_dir = create_scratch_dir(spark, "test")
    assert existing_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    with scratch_step():
        [step_dir], persistent_dir = run_concurrently(
            spark, lambda: create_scratch_dir(spark, "test")
        ), create_scratch_dir(spark, "test", True)
    assert [
        exists(spark, directory)
        for directory in (existing_dir, step_dir, persistent_dir)
    ] == [True, False, True]


@pytest.mark.parametrize(
    ("n_keys", "pushed"), [(3, "In(key"), (300, "LessThanOrEqual(key,598)")]
)
def test_key_lookup_uses_predicate_pushdown(spark, tmp_path, n_keys, pushed):
    table = ChangeTable(spark, f"{tmp_path}/table", "key bigint", ["key"])
    table.replace(spark.range(1000).toDF("key"))
    filtered_df = table.read(only=spark.range(0, 2 * n_keys, 2).toDF("key"))
    assert filtered_df.count() == n_keys and pushed in get_executed_plan(filtered_df)


def test_small_batch_reads_and_compacts_only_affected_buckets(spark, tmp_path):
    table = ChangeTable(spark, f"{tmp_path}/table", "key bigint, value bigint", ["key"])
    batch_df = create_local_df(spark, [(5, -1), (99_999, -2)], "key int, value int")
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        table.replace(spark.range(100_000).selectExpr("id AS key", "1 AS value"))
    all_files = table.read().inputFiles()
    assert (
        len(all_files) >= 16
        and len(table.read(only=batch_df.select("key")).inputFiles()) <= 3
    )
    table.apply("batch", batch_df)
    table.compact()
    assert 0 < len(set(table.read().inputFiles()) - set(all_files)) <= 3
    assert table.read().agg(count("*"), F.sum("value")).first() == (100_000, 99_995)
    assert sorted(table.read(only=batch_df.select("key")).collect()) == [
        (5, -1),
        (99_999, -2),
    ]
