"""Build shuffled training batches with negative sampling. Only ids are shuffled; vectors are joined last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_repeat,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from reelrank.functions.hashing import shuffle_key
from reelrank.functions.vectors import attention_mask, pad, zeros
from reelrank.operators.history import with_recent_history
from reelrank.operators.joins import broadcast_if_small, with_join_hint, can_broadcast
from reelrank.operators.numbering import (
    number_by_digest,
    number_by_id,
    number_in_batches,
)
from reelrank.operators.skew import HotKeys
from reelrank.operators.splits import in_subset, mark_training, temporal_split
from reelrank.session import estimate_input_bytes, task_count, run_concurrently
from reelrank.settings import DEFAULTS, Settings, require
from reelrank.sources.scratch import stage

_ID_BYTES = 8
# Maps each example column to its array column in a collated batch.
_BATCH_LISTS = {
    "row_id": "row_ids",
    "rating": "ratings",
    "user_id": "user_ids",
    "movie_id": "movie_ids",
    "neg_movie_id": "neg_movie_ids",
}


def _int_div(column: str, divisor: int) -> Column:
    return expr(f"{column} div {divisor}")


def filter_ratings_by_subset(
    log: DataFrame,
    subset: str = "train",
    settings: Settings = DEFAULTS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the ratings in the given subset."""
    split_fn = mark_training if subset == "train" else temporal_split
    condition = in_subset(subset)
    return split_fn(log, settings.split, hot).filter(condition).select(*log.columns)


def build_point_in_time_examples(
    log: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the training ratings, each with the user's ``history_ids`` as of the rating time.

    Every rating before a training rating is also in the training set, so held-out ratings can be dropped first.
    """
    settings.split.require_user_timelines()
    hot_keys = HotKeys.find(log, "user_id")
    train_ratings = filter_ratings_by_subset(log, "train", settings, hot_keys)
    return with_recent_history(
        train_ratings,
        settings.examples.window_s,
        settings.encoder.history_len,
        hot_keys,
    ).drop("n_window")


def build_negative_pool(
    movies: DataFrame, ratings: DataFrame, subset: str = "train"
) -> DataFrame:
    """Return candidate movie ids for negative sampling. For training, only movies in ``ratings`` are eligible."""
    ids = movies.select("movie_id")
    return (
        ids.join(ratings.select("movie_id").distinct(), "movie_id", "left_semi")
        if subset == "train"
        else ids
    )


def shuffle_and_shard(
    df: DataFrame, epochs: int, shards: int, seed: int = 0
) -> DataFrame:
    """Repeat rows per ``epoch``, reshuffle each epoch by ``row_id``, and assign ``shard`` and ``pos`` round-robin."""
    require(epochs >= 0, "epochs must not be negative")
    require(shards > 0, "shards must be positive")
    epoch = col("epoch")
    repeated = df.withColumn(
        "epoch", explode(lit(list(range(epochs))).cast("array<int>"))
    )
    numbered = number_by_digest(
        repeated, shuffle_key("row_id", seed, epoch), epoch, epochs
    )
    epoch_offset = epoch.cast("bigint") * (numbered.count // max(epochs, 1))
    shuffled = numbered.rows.withColumn("position", col("position") - epoch_offset)
    shard_cols = {
        "shard": (col("position") % shards).cast("int"),
        "pos": _int_div("position", shards),
    }
    return shuffled.withColumns(shard_cols).drop("position")


def assign_batches(
    examples: DataFrame,
    negative_pool: DataFrame,
    batch_size: int = DEFAULTS.examples.batch_size,
    seed: int = 0,
    epoch: int = 0,
    gathered: bool = False,
) -> DataFrame:
    """Shuffle examples and add ``batch_id``, ``slot`` and ``neg_movie_id``. An empty pool yields no rows.

    Negatives are assigned round-robin from the shuffled pool, so each movie is used equally often regardless of
    popularity. They aren't checked against the user's ratings.

    Set ``gathered`` when passing the result to ``collate``. Where possible, it keeps each batch in one partition and
    adds that partition's ``sort_range``, which avoids another shuffle.
    """
    return assign_batches_in_chunks(
        examples, negative_pool, 1, batch_size, seed, epoch, gathered
    )[0]


def assign_batches_in_chunks(
    examples: DataFrame,
    negative_pool: DataFrame,
    n_waves: int,
    batch_size: int = DEFAULTS.examples.batch_size,
    seed: int = 0,
    epoch: int = 0,
    gathered: bool = True,
) -> list[DataFrame]:
    """Return the rows of ``assign_batches``, split into up to ``n_waves`` chunks of whole batches if ``gathered``."""
    require(n_waves > 0, "n_waves must be positive")
    sort_key = shuffle_key("row_id", seed, epoch)

    def shuffle_examples() -> list[DataFrame]:
        if gathered:
            return number_in_batches(examples, sort_key, batch_size, n_waves)
        return [number_by_digest(examples, sort_key).rows]

    shuffled, negatives = run_concurrently(
        examples.sparkSession,
        shuffle_examples,
        lambda: number_by_digest(negative_pool, shuffle_key("movie_id", seed, epoch)),
    )
    position = col("position")
    batch_cols = {
        "batch_id": _int_div("position", batch_size),
        "slot": (position % batch_size).cast("int"),
        "turn": position % max(negatives.count, 1),
    }
    neg_lookup = negatives.rows.select(
        position.alias("turn"), col("movie_id").alias("neg_movie_id")
    )
    neg_lookup = with_join_hint(neg_lookup, negatives.count, _ID_BYTES)
    chunks = [
        df.withColumns(batch_cols).join(neg_lookup, "turn").drop("position", "turn")
        for df in shuffled
    ]
    return (
        chunks
        if can_broadcast(neg_lookup, negatives.count, _ID_BYTES)
        else [df.drop("sort_range") for df in chunks]
    )


def collate(dealt: DataFrame) -> DataFrame:
    """Aggregate to one record per batch, with ``batch_size`` and each example column as an array in slot order."""
    fields = [
        name for name in dealt.columns if name not in ("sort_range", "batch_id", "slot")
    ]
    if "sort_range" in dealt.columns:
        grouped = dealt.groupBy("sort_range", "batch_id")
    else:
        grouped = dealt.repartition(
            task_count(dealt.sparkSession, estimate_input_bytes(dealt)), "batch_id"
        ).groupBy("batch_id")
    batches = grouped.agg(
        sort_array(collect_list(struct("slot", *fields))).alias("rows")
    )
    array_cols = [
        col("rows")[name].alias(_BATCH_LISTS.get(name, name)) for name in fields
    ]
    return batches.select("batch_id", size("rows").alias("batch_size"), *array_cols)


def nest_examples(dealt: DataFrame) -> DataFrame:
    """Reshape each example into a rating with nested ``user``, ``item`` and ``negative`` structs."""
    return dealt.select(
        "row_id",
        "batch_id",
        "slot",
        "rating",
        struct("user_id", "history_ids").alias("user"),
        struct("movie_id").alias("item"),
        struct(col("neg_movie_id").alias("movie_id")).alias("negative"),
    )


def pad_histories(batches: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Zero-pad ``history_ids`` to the longest history in each batch and add the ``present`` mask.

    Each mask has one entry for the profile and one per history position: 1 for a known id, otherwise 0.
    """

    def find_unknown_ids(ids: Column, lookup: DataFrame, key: str) -> DataFrame:
        exploded = batches.select("batch_id", explode(ids).alias(key))
        # Spark would push an anti join below the distinct, shuffling every occurrence of each id.
        flagged = (
            exploded.select(key)
            .distinct()
            .join(lookup.select(key, lit(True).alias("is_known")), key, "left")
        )
        unknown_ids = stage(flagged.filter(col("is_known").isNull()).select(key))
        unmatched = exploded.join(
            broadcast_if_small(unknown_ids, _ID_BYTES), key, "left_semi"
        )
        return unmatched.groupBy("batch_id").agg(
            collect_set(key).alias(f"unknown_{key}s")
        )

    def is_known(value: Column, key: str) -> Column:
        return when(array_contains(f"unknown_{key}s", value), 0).otherwise(1)

    def build_mask(user_id: Column, history: Column) -> Column:
        known_flags = transform(
            history, lambda movie_id: is_known(movie_id, "movie_id")
        )
        all_ones = array_repeat(lit(1), size(history))
        history_mask = when(
            arrays_overlap(history, "unknown_movie_ids"), known_flags
        ).otherwise(all_ones)
        return concat(
            array(is_known(user_id, "user_id")),
            pad(history_mask, col("longest"), lit(0)),
        )

    return (
        batches.join(
            find_unknown_ids(col("user_ids"), users, "user_id"), "batch_id", "left"
        )
        .join(
            find_unknown_ids(flatten("history_ids"), movies, "movie_id"),
            "batch_id",
            "left",
        )
        .withColumn(
            "longest", array_max(transform("history_ids", lambda ids: size(ids)))
        )
        .withColumn("present", zip_with("user_ids", "history_ids", build_mask))
        .withColumn(
            "history_ids",
            transform("history_ids", lambda ids: pad(ids, col("longest"), lit(0))),
        )
        .drop("unknown_user_ids", "unknown_movie_ids", "longest")
    )


def pad_in_batches(
    df: DataFrame,
    id_column: str,
    seq_column: str,
    width: int,
    batch_size: int,
    sides: tuple[str, ...] = ("end",),
) -> DataFrame:
    """Batch vector sequences in id order and pad them to the batch's maximum length, once per ``pad_side``."""
    max_len = col("longest")
    padded_cols = [
        struct(
            lit(side).alias("pad_side"),
            pad(seq_column, max_len, zeros(width, "float"), side).alias("padded"),
        )
        for side in sides
    ]
    return (
        number_by_id(df, id_column)
        .rows.withColumn("batch_id", _int_div("position", batch_size))
        .withColumn(
            "longest", F.max(size(seq_column)).over(Window.partitionBy("batch_id"))
        )
        .select(
            id_column,
            "batch_id",
            (max_len - size(seq_column)).alias("n_added"),
            inline(array(*padded_cols)),
        )
        .withColumn("attention_mask", attention_mask("padded"))
    )
