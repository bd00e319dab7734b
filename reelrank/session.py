"""Spark session setup and size thresholds that select execution strategies without affecting results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

BROADCAST_BYTES = "spark.reelrank.broadcastBytes"
HOT_KEY_ROWS = "spark.reelrank.hotKeyRows"
ROUTED_BYTES = "spark.reelrank.routedBytes"
TILE_ROWS = "spark.reelrank.tileRows"
WAVE_BYTES = "spark.reelrank.waveBytes"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 64 << 20,
    HOT_KEY_ROWS: 10_000,
    ROUTED_BYTES: 32 << 20,
    TILE_ROWS: 65_536,
    WAVE_BYTES: 64 << 20,
}

# IDs and numeric columns expand to 10-50x their on-disk size during a sort or aggregation.
_STORED_BYTES_PER_TASK = 8 << 20
# Each wave rescans the full input, so cap the wave count to keep total work linear in the input size.
_MOST_WAVES = 8

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_FALLBACK_CONF = {
    # By default, AQE only splits a skewed join when doing so adds no extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Arrow batches are copied several times in transfer to Python, and workers retain their peak batch memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Epochs and micro-batches repeat more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("reelrank").config(
        map={**_SESSION_DEFAULTS, **(conf or {})}
    )
    return tune((builder.master(master) if master else builder).getOrCreate())


def tune(spark: SparkSession) -> SparkSession:
    """Force skew join optimisation and cap the Arrow batch size, without overriding explicit session config."""
    for name, value in _FALLBACK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return a size limit from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULT_LIMITS[name])))


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the broadcast threshold."""
    return n_bytes <= get_size_limit(spark, BROADCAST_BYTES)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's source tables from plan statistics, ignoring unknown sizes."""
    unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < unknown_size)


def get_split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes."""
    return spark._jconf.filesMaxPartitionBytes()


def _task_count_by_size(spark: SparkSession, n_bytes: int) -> int:
    return math.ceil(n_bytes / min(get_split_bytes(spark), _STORED_BYTES_PER_TASK))


def task_count(spark: SparkSession, n_bytes: int = 0) -> int:
    """Return the partition count for a CPU-bound stage that AQE would otherwise coalesce due to its small input.

    This is the maximum of the default parallelism, any explicitly configured shuffle partition count, and the
    number of tasks needed for ``n_bytes``.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(
        spark.sparkContext.defaultParallelism,
        int(shuffle_partitions or 0),
        _task_count_by_size(spark, n_bytes),
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the grouping keys, scaling the partition count to keep the data per task constant.

    Inputs that need at most one task per core are returned unchanged and left to AQE.
    """
    spark = df.sparkSession
    n_tasks = _task_count_by_size(spark, estimate_input_bytes(df))
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > spark.sparkContext.defaultParallelism
        else df
    )


def wave_count(df: DataFrame, expansion_factor: int = 1) -> int:
    """Return the number of waves (chunks shuffled sequentially) to use to limit peak shuffle disk usage.

    ``expansion_factor`` is the ratio of shuffle size to on-disk input size.
    """
    n_waves = math.ceil(
        expansion_factor
        * estimate_input_bytes(df)
        / max(get_size_limit(df.sparkSession, WAVE_BYTES), 1)
    )
    return min(max(n_waves, 1), _MOST_WAVES)


def split_into_waves(df: DataFrame, key: str) -> list[DataFrame]:
    """Split rows into waves by key hash. Spark pushes the filter below the shuffles of windows over that key."""
    n_waves = wave_count(df)
    wave_id = pmod(xxhash64(key), lit(n_waves))
    return [df.filter(wave_id == i) for i in range(n_waves)] if n_waves > 1 else [df]


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless it is explicitly configured.

    Without cleanup, shuffle files remain until the plan that produced them is garbage collected.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
