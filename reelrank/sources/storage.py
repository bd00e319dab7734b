"""Read and write Parquet tables and small files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelrank.settings import require


class MaterializedTable(NamedTuple):
    """A table read from storage, with an outcome indicating whether it was ``reused`` or ``written`` by this run."""

    rows: DataFrame
    outcome: str


def resolve_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_committed_names(
    spark: SparkSession, base_dir: str, table_name: str = ""
) -> list[str]:
    """Return the sorted names of subdirectories that are committed tables, or contain a committed ``table_name``."""
    marker = f"{table_name}/_SUCCESS".lstrip("/")
    fs, pattern = resolve_path(spark, f"{base_dir}/*/{marker}")
    marker_paths = (
        status.getPath().toString() for status in fs.globStatus(pattern) or []
    )
    return sorted(
        path.removesuffix(f"/{marker}").rsplit("/", 1)[1] for path in marker_paths
    )


def list_partition_values(
    spark: SparkSession, table_path: str, partition_col: str
) -> list[str]:
    """List a partition column's values from the table's partition directory names."""
    fs, pattern = resolve_path(spark, f"{table_path}/{partition_col}=*")
    return [
        status.getPath().getName().split("=", 1)[1]
        for status in fs.globStatus(pattern) or []
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory with a rename, so that it appears at the target atomically."""
    fs, target_path = resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 1 << 20) -> bytes:
    """Read a small file."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    require(
        fs.getFileStatus(hadoop_path).getLen() <= max_bytes,
        f"{path} is larger than {max_bytes} bytes",
    )
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a JSON file."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file."""
    return json.loads(read_bytes(spark, path))


def is_committed(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table has a ``_SUCCESS`` marker, which Spark creates only after a write completes."""
    return exists(spark, f"{table_path}/_SUCCESS")


def read_committed_table(
    spark: SparkSession, table_path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table, raising ``FileNotFoundError`` if it is missing or uncommitted."""
    if not is_committed(spark, table_path):
        raise FileNotFoundError(f"{table_path} is missing or unfinished")
    return spark.read.load(table_path, "parquet", schema)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Overwrite the entire table with ``rows`` and return a DataFrame backed by the written files."""
    rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **(options or {})
    ).parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    overwrite: bool = False,
    options: dict[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> MaterializedTable:
    """Reuse the table if it is committed and ``overwrite`` is false; otherwise build and write it."""
    if not overwrite and is_committed(spark, path):
        return MaterializedTable(spark.read.parquet(path), "reused")
    return MaterializedTable(
        write_table(build(), path, partition_by, options), "written"
    )
