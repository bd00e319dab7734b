"""User rating histories: before each rating, per train/holdout split, and most recent.

A user's ratings are ordered by time, then rating, then movie. A rating's lookback window excludes both bounds: it
contains ratings that are strictly earlier, by strictly less than the window length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    flatten,
    floor,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    reverse,
    row_number,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
)

from reelrank.functions.times import utc_time
from reelrank.functions.vectors import collect_in_order
from reelrank.operators.skew import HotKeys
from reelrank.operators.timelines import Timelines, user_range
from reelrank.session import repartition_by_keys

TIMELINE_ORDER = ("epoch_s", "rating", "movie_id")

_SORT_PERIOD_SECONDS = 28 * 24 * 3600


def activity_entry() -> Column:
    """Build the struct for a rating in a ``history`` or ``target`` list. Entries sort in timeline order."""
    return struct(utc_time("epoch_s").alias("ts"), "rating", "movie_id", "movie_text")


def period_index(window_s: int) -> Column:
    """Bucket time by window length, so that a rating's window lies within its own period and the previous one."""
    return floor(col("epoch_s") / window_s)


def with_window_history(
    ratings: DataFrame,
    entry: Column,
    window_s: int,
    hot_keys: HotKeys | None = None,
    user_attributes: DataFrame | None = None,
    n_buckets: int = 1,
) -> DataFrame:
    """Add ``history`` (the ``entry`` of every rating in the window, oldest first) and any ``user_attributes`` columns.

    Lists are attached to the ratings only after the single shuffle. User attributes and the lookback rows for a hot
    user's time slice are shuffled once per partition. Each output partition is sorted by ``user_bucket``, user and
    time, and a hot user's slices get consecutive dedicated partitions.
    """
    timelines = Timelines.plan(
        ratings, HotKeys.find(ratings, "user_id") if hot_keys is None else hot_keys
    )
    derived_cols = {"second": col("epoch_s").cast("bigint"), "entry": entry}
    context_dfs = [] if user_attributes is None else [timelines.repeat(user_attributes)]
    if timelines.hot:
        lookback_df = timelines.reached(
            ratings.withColumns(derived_cols).select(
                "user_id", "epoch_s", "second", "entry"
            ),
            window_s,
        )
        lookback_entries = sort_array(collect_list(struct("second", "entry"))).alias(
            "nearby"
        )
        context_dfs.append(lookback_df.groupBy("user_id", "task").agg(lookback_entries))
    combined_df = timelines.deal(ratings)
    for context_df in context_dfs:
        combined_df = combined_df.unionByName(context_df, allowMissingColumns=True)
    partitioned_df = combined_df.withColumn(
        "user_bucket", user_range(n_buckets)
    ).repartitionById(timelines.n_tasks, "task")

    timeline_window = Window.partitionBy("user_bucket", "user_id", "task").orderBy(
        "second"
    )
    unbounded_window = timeline_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context_cols = [
        name
        for context_df in context_dfs
        for name in context_df.columns
        if name not in ("user_id", "task")
    ]
    window_cols = {
        name: first(name, ignorenulls=True).over(unbounded_window)
        for name in context_cols
    }
    non_hot_entry = when(col("task") < timelines.n_shared, col("entry"))
    window_cols["history"] = collect_list(non_hot_entry).over(
        timeline_window.rangeBetween(1 - window_s, -1)
    )
    history = sort_array("history")
    if timelines.hot:
        in_window = F.filter(
            "nearby", lambda x: (col("second") - x["second"]).between(1, window_s - 1)
        )
        history = coalesce(in_window["entry"], history)
    windowed_df = (
        partitioned_df.withColumns(derived_cols)
        .withColumns(window_cols)
        .filter(col("second").isNotNull())
    )
    return windowed_df.withColumn("history", history).drop(
        "second", "entry", "task", "nearby"
    )


def get_latest_ratings(
    ratings: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest ``limit`` ratings per key. Spark limits each key map-side, so none can overload a task."""
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, TIMELINE_ORDER))
    return ratings.withColumn("recency", row_number().over(newest_first)).filter(
        col("recency") <= limit
    )


def with_recent_history(
    ratings: DataFrame, window_s: int, limit: int, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``n_window``, the row count of each rating's window, and ``history_ids``, its latest movies, newest first.

    Unlike the full history, the cost per rating is constant regardless of how active the user is.
    """
    hot_keys = HotKeys.find(ratings, "user_id") if hot_keys is None else hot_keys
    return hot_keys.route(
        ratings,
        lambda df: _recent_history_by_row(df, window_s, limit),
        lambda df: _recent_history_by_second(df, window_s, limit),
    )


def _window_row_count(
    count: Column, timeline_window: WindowSpec, window_s: int
) -> Column:
    """Count rows in the window by subtracting two running totals, since Spark recomputes a sliding frame per row."""

    def running_total(seconds_back: int) -> Column:
        return coalesce(
            F.sum(count).over(
                timeline_window.rangeBetween(Window.unboundedPreceding, -seconds_back)
            ),
            lit(0),
        )

    return running_total(1) - running_total(window_s)


def _take_most_recent(oldest_first: Column, limit: int) -> Column:
    return F.slice(reverse(oldest_first), 1, least("n_window", lit(limit)).cast("int"))


def _recent_history_by_row(ratings: DataFrame, window_s: int, limit: int) -> DataFrame:
    """Compute recent history on the first row of each second and copy it to the other rows in that second.

    Only the first row's frame is guaranteed to contain strictly earlier ratings.
    """
    user_window = Window.partitionBy("user_id")
    timeline_window = user_window.orderBy("second", *TIMELINE_ORDER[1:])
    is_first_in_second = ~lag("second").over(timeline_window).eqNullSafe(col("second"))
    preceding_ids = when(
        is_first_in_second,
        collect_list("movie_id").over(timeline_window.rowsBetween(-limit, -1)),
    )
    propagated_ids = first("earlier", ignorenulls=True).over(
        Window.partitionBy("user_id", "second")
    )
    return (
        repartition_by_keys(ratings, "user_id")
        .withColumn("second", col("epoch_s").cast("bigint"))
        .withColumn("earlier", preceding_ids)
        .withColumn(
            "n_window",
            _window_row_count(lit(1), user_window.orderBy("second"), window_s),
        )
        .withColumn("history_ids", _take_most_recent(propagated_ids, limit))
        .drop("second", "earlier")
    )


def _recent_history_by_second(
    ratings: DataFrame, window_s: int, limit: int
) -> DataFrame:
    """Compute recent history for hot users: aggregate to one bounded row per second, then partition by period."""
    keys = ["user_id", "epoch_s"]
    latest_ids = collect_in_order("movie_id", "recency", descending=True).alias(
        "movie_ids"
    )
    per_second_df = (
        get_latest_ratings(ratings, keys, limit)
        .groupBy(*keys)
        .agg(latest_ids)
        .join(ratings.groupBy(*keys).count(), keys)
    )
    periods = array(period_index(window_s), period_index(window_s) + 1)
    timeline_window = Window.partitionBy("user_id", "period").orderBy("second")
    preceding_ids = flatten(
        collect_list("movie_ids").over(timeline_window.rowsBetween(-limit, -1))
    )
    history_df = (
        per_second_df.select("*", posexplode(periods).alias("is_context", "period"))
        .withColumn("second", col("epoch_s").cast("bigint"))
        .withColumns(
            {
                "n_window": _window_row_count(col("count"), timeline_window, window_s),
                "earlier": preceding_ids,
            }
        )
        .filter(col("is_context") == 0)
    )
    return ratings.join(
        history_df.select(
            *keys,
            "n_window",
            _take_most_recent(col("earlier"), limit).alias("history_ids"),
        ),
        keys,
    )


def collect_timeline_lists(
    ratings: DataFrame,
    keys: Sequence[str],
    max_cols: Sequence[str] = (),
    **entries: Column,
) -> DataFrame:
    """Per key, collect the non-null values of each of ``entries`` into a list and take the max of each of ``max_cols``.

    Entries must sort by time. They are sorted within each period in parallel, then the sorted lists are concatenated.
    """
    max_aggs = [F.max(name).alias(name) for name in max_cols]
    per_period_df = ratings.groupBy(
        *keys, period_index(_SORT_PERIOD_SECONDS).alias("period")
    ).agg(
        *(
            sort_array(collect_list(entry)).alias(name)
            for name, entry in entries.items()
        ),
        *max_aggs,
    )
    list_aggs = (
        flatten(collect_in_order(name, "period")).alias(name) for name in entries
    )
    return per_period_df.groupBy(*keys).agg(*list_aggs, *max_aggs)


def _drop_timestamps(entries: str) -> Column:
    return transform(entries, lambda entry: entry.dropFields("epoch_s")).alias(entries)


def collect_split_targets(split_ratings: DataFrame) -> DataFrame:
    """Collect every (rating, movie_id) per user and split into ``target``, in timeline order."""
    targets_df = collect_timeline_lists(
        split_ratings, ["user_id", "is_train"], target=struct(*TIMELINE_ORDER)
    )
    return targets_df.select("user_id", "is_train", _drop_timestamps("target"))


def collect_history_and_target(
    split_ratings: DataFrame, entry: Column, max_cols: Sequence[str] = ()
) -> DataFrame:
    """Per user, collect the ``entry`` of training ratings into ``history`` and of held-out ratings into ``target``."""
    history = when(col("is_train"), entry)
    target = when(~col("is_train"), entry)
    return collect_timeline_lists(
        split_ratings, ["user_id"], max_cols, history=history, target=target
    )


def pivot_split_targets(split_ratings: DataFrame) -> DataFrame:
    """Return one row per user with the two ``collect_split_targets`` lists as ``training`` and ``held_out``."""
    targets_df = collect_history_and_target(
        split_ratings, struct(*TIMELINE_ORDER)
    ).select("user_id", *map(_drop_timestamps, ("history", "target")))
    return targets_df.toDF("user_id", "training", "held_out")


def deduplicate_ratings(ratings: DataFrame, *keys: str) -> DataFrame:
    """Keep the latest ``rating`` per key and movie (the highest on a tie), with the row count as ``n_entries``."""
    latest_rating = F.max(struct("epoch_s", "rating"))["rating"]
    if {dtype for _, dtype in ratings.select("epoch_s", "rating").dtypes} == {"int"}:
        # Pack time and rating into one bigint to keep the buffer fixed-width and avoid a sort-based aggregation.
        packed = shiftleft(col("epoch_s").cast("bigint"), 32).bitwiseOR(
            col("rating").cast("bigint") + 2**31
        )
        latest_rating = (pmod(F.max(packed), lit(2**32)) - 2**31).cast("int")
    return ratings.groupBy(*keys, "movie_id").agg(
        latest_rating.alias("rating"), F.count("*").alias("n_entries")
    )
