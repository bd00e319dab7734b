"""Assign consecutive, globally ordered row numbers without a single-partition sort.

Rows are range-partitioned. A row's number is its index within its range plus the row count of all preceding ranges.
"""

from __future__ import annotations

import math
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    row_number,
    when,
)

from reelrank.functions.hashing import digest_bucket, in_digest_buckets
from reelrank.kernels import arrays
from reelrank.operators.packing import repartition_packed
from reelrank.session import estimate_input_bytes, task_count

# Digest buckets (steps) per range, as a multiple of the batch size. At this value, only about one range in 3,000
# has no bucket that starts on a batch boundary.
_STEPS_PER_RUN_ROW = 8
_MOST_STEPS = 1 << 20


class NumberedRows(NamedTuple):
    """Rows with a consecutive, zero-based ``position``, and the total row count."""

    rows: DataFrame
    count: int


def _long_array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _with_position(
    df: DataFrame, key: Column, offsets: list[int], n_tasks: int, packed: bool = False
) -> DataFrame:
    local_index = row_number().over(Window.partitionBy("sort_range").orderBy(key)) - 1
    position = get(_long_array_literal(offsets), "sort_range") + local_index
    if packed:
        return repartition_packed(df, n_tasks, "sort_range").withColumn(
            "position", position
        )
    return df.repartitionById(n_tasks, "sort_range").withColumn("position", position)


def _number_rows(
    df: DataFrame, key: Column, range_id: Column, n_ranges: int
) -> NumberedRows:
    ranged_df = df.withColumn("sort_range", range_id)
    sizes = dict(ranged_df.groupBy("sort_range").count().collect())
    offsets = list(
        accumulate((sizes.get(index, 0) for index in range(n_ranges)), initial=0)
    )
    n_tasks = task_count(df.sparkSession, estimate_input_bytes(df))
    return NumberedRows(
        _with_position(ranged_df, key, offsets, n_tasks).drop("sort_range"), offsets[-1]
    )


def number_by_digest(
    df: DataFrame, digest: Column, section: Column | int = 0, n_sections: int = 1
) -> NumberedRows:
    """Number rows by zero-based ``section``, then by a unique hexadecimal digest that distributes them evenly."""
    n_buckets = task_count(df.sparkSession, estimate_input_bytes(df))
    return _number_rows(
        df,
        digest,
        digest_bucket(digest, n_buckets) + section * n_buckets,
        n_buckets * n_sections,
    )


def number_in_batches(
    df: DataFrame, digest: Column, batch_size: int, n_waves: int = 1
) -> list[DataFrame]:
    """Number rows as in ``number_by_digest``, keeping each batch in one ``sort_range`` and therefore in one task.

    Rows are counted in fine-grained digest buckets, and each range starts at its first bucket aligned to a multiple
    of ``batch_size`` rows. If that needs too many buckets, ranges are not aligned and ``sort_range`` is omitted.

    Returns up to ``n_waves`` DataFrames of consecutive ranges. With multiple waves, each shuffles only its own rows,
    using ``repartition_packed``.
    """
    n_tasks, buckets_per_range = (
        task_count(df.sparkSession, estimate_input_bytes(df)),
        _STEPS_PER_RUN_ROW * batch_size,
    )
    if n_waves > 1:
        # Each wave waits for the previous wave's last task, so give every core the same number of tasks.
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_tasks = math.ceil(n_tasks / n_cores) * n_cores
    if not 0 < n_tasks * buckets_per_range <= _MOST_STEPS:
        return [number_by_digest(df, digest).rows]
    n_ranges = n_tasks * min(n_waves, _MOST_STEPS // (n_tasks * buckets_per_range))
    bucketed_df = df.withColumn(
        "sort_step", digest_bucket(digest, n_ranges * buckets_per_range)
    )
    bucket_ids, counts = map(
        arrays.to_numpy, bucketed_df.groupBy("sort_step").count().toArrow().columns
    )
    sizes = np.zeros(n_ranges * buckets_per_range, np.int64)
    sizes[bucket_ids] = counts
    offsets = arrays.starts(sizes)
    aligned_buckets = np.flatnonzero(offsets % batch_size == 0)
    bounds = aligned_buckets[
        np.unique(aligned_buckets // buckets_per_range, return_index=True)[1]
    ]

    next_bound_idx = np.searchsorted(bounds, np.arange(n_ranges) * buckets_per_range)
    nominal_range = expr(f"int(sort_step div {buckets_per_range})")
    is_below_bound = col("sort_step") < get(
        _long_array_literal(np.append(bounds, len(sizes))[next_bound_idx].tolist()),
        nominal_range,
    )
    range_id = (
        get(_long_array_literal(next_bound_idx.tolist()), nominal_range)
        - is_below_bound.cast("int")
    ).cast("int")
    ranged_df = bucketed_df.withColumn("sort_range", range_id).drop("sort_step")
    spans = list(pairwise([*bounds[::n_tasks].tolist(), len(sizes)]))
    waves = (
        [
            ranged_df.filter(in_digest_buckets(digest, *span, len(sizes)))
            for span in spans
        ]
        if spans[1:]
        else [ranged_df]
    )
    return [
        _with_position(wave, digest, offsets[bounds].tolist(), n_tasks, n_waves > 1)
        for wave in waves
    ]


def number_by_id(df: DataFrame, id_column: str) -> NumberedRows:
    """Number rows by a unique integer column, range-partitioning on its quantiles to handle any distribution."""
    n_ranges = task_count(df.sparkSession, estimate_input_bytes(df))
    probabilities = [(index + 1) / n_ranges for index in range(n_ranges)]
    bounds = _long_array_literal(
        df.agg(percentile_approx(id_column, probabilities, 100 * n_ranges)).first()[0]
        or [0]
    )
    key = col(id_column)
    search_steps = lit([1 << bit for bit in reversed(range(n_ranges.bit_length()))])

    def bisect(low: Column, step: Column) -> Column:
        return when(get(bounds, low + step - 1) < key, low + step).otherwise(low)

    return _number_rows(df, key, aggregate(search_steps, lit(0), bisect), n_ranges + 1)
