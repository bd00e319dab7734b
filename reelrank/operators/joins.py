"""Joins with cardinality validation. Adaptive query execution (AQE) picks the strategy and handles skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    struct,
    when,
)

from reelrank.session import fits_broadcast
from reelrank.settings import require_choice

CARDINALITIES = ("many_to_one", "one_to_one")

_MAX_LISTED_KEYS = 200
_BYTES_PER_KEY_COLUMN = 32
_BYTES_PER_BROADCAST_ROW = 64


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs more than once."""


def _force_shuffle(df: DataFrame, key: str) -> DataFrame:
    """Force a shuffle by applying a no-op to the integer join key, hiding existing partitioning from the planner.

    AQE splits a skewed partition only when both sides of the join come directly from a shuffle, and a DataFrame
    already partitioned by the key would skip its shuffle. This costs nothing when the DataFrame is broadcast.
    """
    return df.withColumn(key, col(key).bitwiseOR(0))


def join_by_id(
    fact_df: DataFrame, dimension_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a fact table with arbitrarily skewed ids to a dimension table with one row per id."""
    return fact_df.join(_force_shuffle(dimension_df, key), key, how)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Mark a stored table for broadcast if its measured size is within the limit. Otherwise its joins shuffle."""
    n_bytes = df.agg(F.sum(lit(row_bytes) + _BYTES_PER_BROADCAST_ROW)).first()[0] or 0
    return broadcast(df) if fits_broadcast(df.sparkSession, n_bytes) else df


def can_broadcast(df: DataFrame, n_rows: int, row_bytes: int) -> bool:
    """Return whether ``n_rows`` rows of ``row_bytes`` each fit within the broadcast limit."""
    return fits_broadcast(
        df.sparkSession, n_rows * (row_bytes + _BYTES_PER_BROADCAST_ROW)
    )


def with_join_hint(df: DataFrame, n_rows: int, row_bytes: int) -> DataFrame:
    """Hint a broadcast join within the broadcast limit and a sort-merge join above it, overriding Spark's estimate."""
    return df.hint("broadcast" if can_broadcast(df, n_rows, row_bytes) else "merge")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once. Keys containing a null are ignored, as they never match in a join."""
    return (
        df.select(*keys)
        .dropna()
        .groupBy(*keys)
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``DuplicateKeyError`` if it has a duplicate key."""
    duplicate = find_duplicate_keys(df, keys).first()
    if duplicate is not None:
        raise DuplicateKeyError(f"key {duplicate.asDict()} occurs more than once")
    return df


def validated_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cardinality: str = "many_to_one",
    how: str = "left",
) -> DataFrame:
    """Validate the declared cardinality and join, raising ``DuplicateKeyError`` before any rows can fan out."""
    require_choice("cardinality", cardinality, CARDINALITIES)
    if cardinality == "one_to_one":
        require_unique(left, keys)
    return left.join(require_unique(right, keys), list(keys), how)


def lookup_records(
    ids_df: DataFrame, lookup_df: DataFrame, key: str, strict: bool = False
) -> DataFrame:
    """Add the matching record and an ``is_found`` flag to each id. If ``strict``, a missing id fails the query."""
    joined_df = join_by_id(
        ids_df, lookup_df.withColumn("is_found", lit(True)), key, "left"
    ).fillna({"is_found": False})
    if not strict:
        return joined_df
    message = concat(
        lit(f"{key} not found: "), coalesce(col(key).cast("string"), lit("null"))
    )
    return joined_df.filter(when(col("is_found"), True).otherwise(raise_error(message)))


def build_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a sorted table to the given keys, using predicate pushdown to skip row groups.

    The predicate is an IN list when there are few keys, and a min/max range otherwise.
    The last key column must be an integer.
    """
    key_cols = keys_df.columns
    n_keys, min_values, max_values = keys_df.agg(
        count("*"), struct(*map(F.min, key_cols)), struct(*map(F.max, key_cols))
    ).first()
    if n_keys <= _MAX_LISTED_KEYS:
        key_rows = keys_df.collect()
        predicates = [
            col(name).isin({row[name] for row in key_rows}) for name in key_cols
        ]
    else:
        predicates = [
            col(name).between(*bounds)
            for name, bounds in zip(key_cols, zip(min_values, max_values))
        ]
    if fits_broadcast(
        keys_df.sparkSession, n_keys * len(key_cols) * _BYTES_PER_KEY_COLUMN
    ):
        keys_df = broadcast(keys_df)
    else:
        keys_df = _force_shuffle(keys_df, key_cols[-1])
    return lambda df: reduce(DataFrame.filter, predicates, df).join(
        keys_df, key_cols, "left_semi"
    )
