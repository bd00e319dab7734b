"""Data skew handling: detect hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, octet_length

from reelrank.operators.joins import broadcast_if_small
from reelrank.session import HOT_KEY_ROWS, get_size_limit
from reelrank.sources.scratch import stage

# Up to this many hot keys are inlined in the plan for predicate pushdown. Larger sets use an equivalent join.
MAX_LISTED_KEYS = 10_000


@dataclass(frozen=True)
class HotKeys:
    """All hot keys of a column, held either as literals in ``listed`` or as a DataFrame in ``table``."""

    column: str
    listed: tuple = ()
    table: DataFrame | None = None

    @classmethod
    def find(cls, df: DataFrame, column: str) -> HotKeys:
        """Detect hot keys in a single pass over the column, using partial aggregation."""
        return cls.among(df.groupBy(column).count(), column, col("count"))

    @classmethod
    def among(cls, counts: DataFrame, column: str, n_rows: Column) -> HotKeys:
        """Detect hot keys from precomputed per-key row counts."""
        hot_keys = (
            counts.dropna(subset=[column])
            .filter(n_rows > get_size_limit(counts.sparkSession, HOT_KEY_ROWS))
            .select(column)
        )
        collected = hot_keys.orderBy(column).limit(MAX_LISTED_KEYS + 1).collect()
        if len(collected) <= MAX_LISTED_KEYS:
            return cls(column, tuple(row[column] for row in collected))
        return cls(
            column,
            table=broadcast_if_small(
                stage(hot_keys), octet_length(col(column).cast("string"))
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.listed) or self.table is not None

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        if self.table is None:
            return df.filter(col(self.column).isin(*self.listed))
        return df.join(self.table, self.column, "left_semi")

    def other_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not hot."""
        if self.table is None:
            return df.filter(
                ~col(self.column).isin(*self.listed) | col(self.column).isNull()
            )
        return df.join(self.table, self.column, "left_anti")

    def route(
        self,
        df: DataFrame,
        default_fn: Callable[[DataFrame], DataFrame],
        skew_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``skew_fn`` to hot-key rows and the cheaper ``default_fn`` to the rest, then union the results."""
        return (
            default_fn(self.other_rows(df)).unionByName(skew_fn(self.hot_rows(df)))
            if self
            else default_fn(df)
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to a lookup table with one row per key, using a broadcast join to avoid shuffling hot-key rows.

        With more than ``MAX_LISTED_KEYS`` hot keys, adaptive query execution splits the skewed partitions instead.
        """
        if self.table is not None:
            return df.join(stage(lookup_df), self.column, how)
        return self.route(
            df,
            lambda other_df: other_df.join(lookup_df, self.column, how),
            lambda hot_df: hot_df.join(
                broadcast(self.hot_rows(lookup_df)), self.column, how
            ),
        )
