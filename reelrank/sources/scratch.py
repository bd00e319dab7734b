"""Scratch storage for intermediate results shared by multiple query plans.

Data is written under the shared checkpoint directory. Local sessions without one use the warehouse directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import shuffle_cleanup
from reelrank.settings import require
from reelrank.sources.storage import resolve_path, write_table

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_step_scratch_dirs: ContextVar[list | None] = ContextVar(
    "scratch folders of the current step", default=None
)
_job_scratch_dirs: ContextVar[list | None] = ContextVar(
    "lasting scratch folders of the current job", default=None
)


def create_scratch_dir(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Create a directory that is deleted when the current ``scratch_step`` (``scratch_job`` if ``lasting``) exits.

    If that scope is not active, the directory is deleted when the application exits.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not base_dir:
        require(
            sc.master.startswith("local"),
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share",
        )
        base_dir = spark.conf.get("spark.sql.warehouse.dir")
    scratch_dir = f"{base_dir.rstrip('/')}/reelrank-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if (
        tracked_dirs := (_job_scratch_dirs if lasting else _step_scratch_dirs).get()
    ) is not None:
        tracked_dirs.append((fs, hadoop_path))
    return scratch_dir


@contextmanager
def _cleanup_scope(scope: ContextVar[list | None]) -> Iterator[None]:
    tracked_dirs: list = []
    token = scope.set(tracked_dirs)
    try:
        yield
    finally:
        scope.reset(token)
        for fs, hadoop_path in tracked_dirs:
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_step() -> Iterator[None]:
    """Delete step-scoped scratch directories when a step, such as a micro-batch or an epoch, exits."""
    with _cleanup_scope(_step_scratch_dirs):
        yield


@contextmanager
def scratch_job() -> Iterator[None]:
    """Delete all of a job's scratch directories on exit, including those created with ``lasting=True``."""
    with _cleanup_scope(_job_scratch_dirs), scratch_step():
        yield


def stage(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    lasting: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Materialize a DataFrame as a scratch table to truncate its lineage and survive executor loss."""
    return write_table(
        df,
        f"{create_scratch_dir(df.sparkSession, 'stage', lasting)}/rows",
        partition_by,
        options,
    )


def stage_waves(
    waves: Sequence[DataFrame],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Transform each wave and materialize the results as a single scratch table."""
    return write_waves(
        waves,
        f"{create_scratch_dir(waves[0].sparkSession, 'stage')}/rows",
        transform,
        options,
    )


def write_waves(
    waves: Sequence[DataFrame],
    table_path: str,
    transform: Callable[[DataFrame], DataFrame],
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Transform each wave and append it to a new table, cleaning up shuffle and scratch files after every wave."""
    spark = waves[0].sparkSession
    for wave in waves:
        with scratch_step(), shuffle_cleanup(spark):
            result_df = transform(wave)
            result_df.write.mode("append").options(**(options or {})).parquet(
                table_path
            )
    return spark.read.schema(result_df.schema).parquet(table_path)
