"""A merge-on-read Parquet table that supports upserts without rewriting existing data.

Each change is written to its own labelled directory and becomes visible once Spark commits the write. An interrupted
write therefore leaves the previous state readable, writes are idempotent per label, and nothing is modified in place.
Concurrent writers are not supported.

A table larger than one file split is partitioned into hash buckets. Key lookups scan only the matching buckets, and
compaction rewrites only the buckets that have changed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelrank.operators.joins import build_key_filter
from reelrank.session import estimate_input_bytes, get_split_bytes, repartition_by_keys
from reelrank.settings import require
from reelrank.sources.storage import (
    list_committed_names,
    is_committed,
    list_partition_values,
    write_table,
)
from reelrank.sources.tables import create_local_df

# Maximum number of changes merged on read. Once it is reached, the next write first compacts them into a snapshot.
MAX_PENDING_CHANGES = 64
_MAX_BUCKETS = 1 << 14


class _BaseSnapshot(NamedTuple):
    """The base data for reads: the path of each bucket and the number of changes already compacted."""

    folders: dict[str, str]
    n_buckets: int
    n_folded: int


class ChangeTable:
    """A table sorted by ``order``. Changes are upserted on ``keys``, or appended if there are no keys.

    A table that ``follows`` a leader table commits together with it: the follower's change is written first and
    becomes visible only when the leader's is committed. ``bucket_by`` defaults to the first column of ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        follows: ChangeTable | None = None,
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.order = list(order or keys)
        self._leader, self._bucket_by = follows or self, bucket_by or self.order[0]

    def exists(self) -> bool:
        """Return whether ``replace`` has committed. Until then, the table consists only of its changes."""
        return is_committed(self.spark, self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, sorting the rows so that key lookups can skip data using Parquet statistics."""
        self._write(self._conform(df), self.path, self._buckets_for(df))

    def labels(self) -> list[str]:
        """Return the labels of all committed changes, oldest first."""
        return [name.split("-", 1)[1] for name in self._changes()]

    def has(self, label: str) -> bool:
        """Return whether the change with this label has been committed."""
        return label in self.labels()

    def apply(self, label: str, df: DataFrame) -> None:
        """Write a change, skipping it if its label is already committed."""
        require(
            re.fullmatch(r"[\w.-]+", label) is not None,
            f"{label!r} can't be part of a folder name",
        )
        if self.has(label):
            return
        n_changes = len(self._changes())
        if n_changes - self._base().n_folded >= MAX_PENDING_CHANGES:
            self.compact()
        change_df = self._conform(df).sortWithinPartitions(*self.order)
        write_table(change_df, f"{self.path}/_changes/{n_changes:010d}-{label}")

    def compact(self) -> None:
        """Compact all pending changes into a new base snapshot."""
        base = self._base()
        n_changes = len(self._changes())
        current_df = self.read()
        if n_changes == base.n_folded:
            return
        n_buckets = max(base.n_buckets, self._buckets_for(current_df))
        if n_buckets == base.n_buckets:
            changes_df = self.spark.read.schema(self.schema).parquet(
                *self._pending(base)
            )
            current_df = self._merged(
                self._holding(base, changes_df), self._pending(base)
            )
        self._write(current_df, f"{self.path}/_snapshots/{n_changes:010d}", n_buckets)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to match ``only``, whose columns must be immutable per row."""
        base = self._base()
        return self._merged(self._holding(base, only), self._pending(base), only)

    def _merged(
        self,
        base_paths: list[str],
        pending_paths: list[str],
        only: DataFrame | None = None,
    ) -> DataFrame:
        if not base_paths and not pending_paths:
            return create_local_df(self.spark, [], self.schema.toDDL())
        key_filter = (lambda df: df) if only is None else build_key_filter(only)
        reader = self.spark.read.schema(self.schema)
        if len(base_paths + pending_paths) == 1 or not self.keys:
            return self._conform(
                key_filter(reader.parquet(*base_paths, *pending_paths))
            )
        changes_df = key_filter(
            reader.parquet(*pending_paths).withColumn(
                "file", col("_metadata.file_path")
            )
        )
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("file"))
        )
        latest_df = self._conform(
            repartition_by_keys(changes_df, *self.keys)
            .withColumn("age", row_num)
            .filter("age = 1")
        )
        if not base_paths:
            return latest_df
        return latest_df.unionByName(
            key_filter(reader.parquet(*base_paths)).join(
                changes_df, self.keys, "left_anti"
            )
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing columns with null."""
        input_columns, cast_exprs = set(df.columns), []
        for field in self.schema:
            source_expr = field.name if field.name in input_columns else "null"
            cast_exprs.append(
                f"cast({source_expr} AS {field.dataType.simpleString()}) AS {field.name}"
            )
        return df.selectExpr(*cast_exprs)

    def _changes(self) -> list[str]:
        return list_committed_names(self.spark, f"{self._leader.path}/_changes")

    def _pending(self, base: _BaseSnapshot) -> list[str]:
        return [
            f"{self.path}/_changes/{name}" for name in self._changes()[base.n_folded :]
        ]

    def _buckets_for(self, df: DataFrame) -> int:
        """Return a power-of-two bucket count, so that the table is rebucketed only when it doubles in size."""
        return min(
            1 << (estimate_input_bytes(df) // get_split_bytes(self.spark)).bit_length(),
            _MAX_BUCKETS,
        )

    def _bucket(self, n_buckets: int) -> Column:
        bucket_key = col(self._bucket_by).cast(self.schema[self._bucket_by].dataType)
        return format_string(
            f"%dof{n_buckets}", pmod(xxhash64(bucket_key), lit(n_buckets))
        )

    def _write(self, df: DataFrame, path: str, n_buckets: int) -> None:
        if n_buckets == 1:
            write_table(df.orderBy(*self.order), path)
        else:
            bucketed_df = df.withColumn("bucket", self._bucket(n_buckets))
            write_table(bucketed_df.orderBy("bucket", *self.order), path, ["bucket"])

    def _base(self) -> _BaseSnapshot:
        """Resolve the latest version of each bucket. A write that changes the bucket count replaces all buckets."""
        snapshots = list_committed_names(self.spark, f"{self.path}/_snapshots")
        n_buckets, folders = 1, {}
        for path in [self.path] * self.exists() + [
            f"{self.path}/_snapshots/{name}" for name in snapshots
        ]:
            buckets = list_partition_values(self.spark, path, "bucket")
            new_n_buckets = int(buckets[0].split("of")[1]) if buckets else 1
            new_folders = {bucket: f"{path}/bucket={bucket}" for bucket in buckets} or {
                "0of1": path
            }
            n_buckets, folders = new_n_buckets, (
                folders | new_folders if new_n_buckets == n_buckets else new_folders
            )
        return _BaseSnapshot(folders, n_buckets, int(snapshots[-1]) if snapshots else 0)

    def _holding(self, base: _BaseSnapshot, df: DataFrame | None) -> list[str]:
        """Return the paths of the buckets that may contain these rows (bucket pruning)."""
        if df is None or base.n_buckets == 1 or self._bucket_by not in df.columns:
            return list(base.folders.values())
        matching_buckets = {
            row[0]
            for row in df.select(self._bucket(base.n_buckets)).distinct().collect()
        }
        return [
            folder
            for bucket, folder in base.folders.items()
            if bucket in matching_buckets
        ]
