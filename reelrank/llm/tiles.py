"""Split posting lists into bounded-size tiles to spread the comparisons for a skewed list across many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelrank.operators.joins import broadcast_if_small
from reelrank.sources.scratch import stage

SLICE_ROWS = 4096


def group_into_tiles(
    postings: DataFrame, slice_key: Column, slice_rows: int = SLICE_ROWS
) -> GroupedData:
    """Group postings into tiles so that any two rows with the same ``list_id`` share at least one tile.

    Each list is hash-partitioned by ``slice_key`` into slices of about ``slice_rows`` rows, identified by the added
    ``slice`` column. Tile (``list_id``, ``low``, ``high``) contains two slices, or one if ``low`` equals ``high``.
    Most lists fit in a single tile.
    """
    slice_counts = postings.groupBy("list_id").agg(
        ceil(count("*") / slice_rows).cast("int").alias("n_slices")
    )
    skewed_lists = broadcast_if_small(
        stage(slice_counts.filter(col("n_slices") > 1)), 16
    )
    with_slice_counts = postings.join(skewed_lists, "list_id", "left").fillna(
        {"n_slices": 1}
    )
    replicated = with_slice_counts.select(
        *postings.columns,
        pmod(xxhash64(slice_key), "n_slices").cast("int").alias("slice"),
        explode(sequence(lit(0), col("n_slices") - 1)).alias("other"),
    )
    tiled = replicated.withColumns(
        {"low": least("slice", "other"), "high": greatest("slice", "other")}
    )
    return tiled.drop("other").groupBy("list_id", "low", "high")
