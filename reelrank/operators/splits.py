"""Temporal split: train on each group's earliest rows, and validate on the largest groups' held-out rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    octet_length,
    rank,
    shiftright,
)
from pyspark.sql.types import NumericType

from reelrank.functions.times import epoch_seconds
from reelrank.operators.joins import broadcast_if_small
from reelrank.operators.skew import HotKeys
from reelrank.session import repartition_by_keys
from reelrank.settings import DEFAULTS, SUBSETS, SplitSettings, require_choice
from reelrank.sources.scratch import stage
from reelrank.sources.tables import create_local_df

FLAGS = tuple(f"is_{subset}" for subset in SUBSETS)

# A hot group's timestamps are first counted in coarse bins of 2 ** _SPAN_BITS units (about 18 hours for seconds).
_SPAN_BITS = 16


class HoldoutSize(NamedTuple):
    """A holdout size, the fraction of groups with a smaller holdout, and whether it qualifies for validation."""

    n_held_out: int
    share_below: float
    is_val: bool


def in_subset(subset: str) -> Column:
    """Return the flag column for a subset. Filtering by it drops rows whose flag is false or null."""
    require_choice("subset", subset, SUBSETS)
    return col(f"is_{subset}")


def read_subset(
    spark: SparkSession,
    paths: Sequence[str],
    subset: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read one subset from several flagged Parquet tables, with predicate pushdown and column pruning."""
    flag = in_subset(subset)
    return spark.read.parquet(*paths).filter(flag).select(*columns)


def mark_training(
    rows: DataFrame, split: SplitSettings = DEFAULTS.split, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``is_train`` and the per-group counts ``n_train`` and ``n_held_out``.

    A row is in the training set if less than ``train_share`` of its group is strictly earlier, so ties stay together.
    Rows with a null group key or timestamp are dropped.
    """
    rows = rows.dropna(subset=[split.group, split.order])
    if hot is None or hot.column != split.group:
        hot = HotKeys.find(rows, split.group)
    return hot.route(
        rows, lambda df: _mark_by_rank(df, split), lambda df: _mark_by_cutoff(df, split)
    )


def _mark_by_rank(rows: DataFrame, split: SplitSettings) -> DataFrame:
    rank_window = Window.partitionBy(split.group).orderBy(split.order)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        repartition_by_keys(rows, split.group)
        .withColumns(
            {
                "n_earlier": rank().over(rank_window) - 1,
                "n_rows": F.count("*").over(group_window),
            }
        )
        .withColumn("is_train", col("n_earlier") / col("n_rows") < split.train_share)
        .withColumn("n_train", count_if("is_train").over(group_window))
        .withColumn("n_held_out", col("n_rows") - col("n_train"))
        .drop("n_earlier", "n_rows")
    )


def _find_cutoff_bin(bins: DataFrame, split: SplitSettings) -> DataFrame:
    """Return the histogram bin in which each hot group's cumulative fraction of rows reaches ``train_share``.

    ``bins`` has a ``count`` per group and ``bin``, the group's ``n_rows``, and the ``n_skipped`` before its first bin.
    The result is one row per hot key, so it is materialized once and broadcast if it is small.
    """
    running_count = col("n_skipped") + F.sum("count").over(
        Window.partitionBy(split.group).orderBy("bin")
    )
    cutoffs = (
        bins.withColumn("n_through", running_count)
        .withColumn("n_before", col("n_through") - col("count"))
        .filter(col("n_before") / col("n_rows") < split.train_share)
        .filter(col("n_through") / col("n_rows") >= split.train_share)
    )
    return broadcast_if_small(
        stage(cutoffs),
        octet_length(col(split.group).cast("string")) + 8 * len(cutoffs.columns),
    )


def _mark_by_cutoff(rows: DataFrame, split: SplitSettings) -> DataFrame:
    """Flag each hot group's training rows using a cutoff from a two-level histogram, to avoid shuffling the rows."""
    time = col(split.order)
    is_numeric = isinstance(rows.schema[split.order].dataType, NumericType)
    time_bin = shiftright(
        time.cast("bigint") if is_numeric else epoch_seconds(time), _SPAN_BITS
    ).alias("bin")

    n_rows = F.sum("count").over(Window.partitionBy(split.group))
    coarse_bins = (
        rows.groupBy(split.group, time_bin)
        .count()
        .withColumns({"n_rows": n_rows, "n_skipped": lit(0)})
    )
    cutoff_bins = _find_cutoff_bin(coarse_bins, split)

    cutoff_bin_rows = rows.select(split.group, time_bin, time.alias("time")).join(
        cutoff_bins, [split.group, "bin"]
    )
    fine_bins = cutoff_bin_rows.groupBy(
        split.group, "time", "n_rows", "n_before"
    ).count()
    cutoff_times = _find_cutoff_bin(
        fine_bins.withColumnsRenamed({"time": "bin", "n_before": "n_skipped"}), split
    )

    split_cols = {
        "is_train": time <= col("bin"),
        "n_held_out": col("n_rows") - col("n_train"),
    }
    cutoffs = cutoff_times.select(
        split.group, "bin", "n_rows", col("n_through").alias("n_train")
    )
    return rows.join(cutoffs, split.group).withColumns(split_cols).drop("bin", "n_rows")


def holdout_counts(
    flagged_df: DataFrame, split: SplitSettings = DEFAULTS.split
) -> DataFrame:
    """Return ``n_held_out`` for each group that has held-out rows."""
    return (
        flagged_df.filter(~col("is_train"))
        .groupBy(split.group)
        .agg(F.count("*").alias("n_held_out"))
    )


def _holdout_size_distribution(
    groups: DataFrame, split: SplitSettings
) -> list[HoldoutSize]:
    """Rank groups using a histogram of holdout sizes. N rows produce at most sqrt(2N) distinct sizes."""
    histogram = sorted(
        groups.filter(col("n_held_out") > 0).groupBy("n_held_out").count().collect()
    )
    n_groups = sum(count for _, count in histogram)
    n_below = 0
    sizes = []
    for size, count in histogram:
        sizes.append(
            HoldoutSize(
                size, n_below / n_groups, n_below / n_groups >= 1 - split.val_share
            )
        )
        n_below += count
    return sizes


def validation_condition(
    groups: DataFrame, split: SplitSettings = DEFAULTS.split
) -> Column:
    """Build the predicate on ``n_held_out`` that selects validation groups, given one row per group."""
    val_sizes = [
        size.n_held_out
        for size in _holdout_size_distribution(groups, split)
        if size.is_val
    ]
    return col("n_held_out") >= min(val_sizes) if val_sizes else lit(False)


def validation_groups(
    flagged_df: DataFrame, split: SplitSettings = DEFAULTS.split
) -> DataFrame:
    """Return ``n_held_out``, ``share_below`` and ``is_val`` for each group that has held-out rows."""
    groups = holdout_counts(flagged_df, split)
    sizes = create_local_df(
        flagged_df.sparkSession,
        _holdout_size_distribution(groups, split),
        "n_held_out bigint, share_below double, is_val boolean",
    )
    return groups.join(broadcast(sizes), "n_held_out").select(
        split.group, *HoldoutSize._fields
    )


def with_subset_flags(
    flagged_df: DataFrame, split: SplitSettings = DEFAULTS.split
) -> DataFrame:
    """Add the remaining subset flags. Each row is in exactly one of train, val and test, and always in predict."""
    is_held_out = ~col("is_train")
    is_val_group = validation_condition(holdout_counts(flagged_df, split), split)
    flags = {
        "is_val": is_held_out & is_val_group,
        "is_test": is_held_out & ~is_val_group,
        "is_predict": lit(True),
    }
    return flagged_df.withColumns(flags).drop("n_train", "n_held_out")


def temporal_split(
    rows: DataFrame, split: SplitSettings = DEFAULTS.split, hot: HotKeys | None = None
) -> DataFrame:
    """Split each group chronologically and add the four subset flags."""
    return with_subset_flags(mark_training(rows, split, hot), split).select(
        *rows.columns, *FLAGS
    )
