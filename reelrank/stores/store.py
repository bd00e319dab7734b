"""Build metadata and per-row delivery outcomes, shared by the item and user stores."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reelrank.sources.storage import exists, read_json, write_json

OUTCOME_COLUMNS = "delivery string, outcome string"


class Store:
    """A group of tables in one folder, readable only while ``store.json`` marks the build as finished."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._document = f"{folder}/store.json"

    def exists(self) -> bool:
        """Return whether the folder contains a finished build."""
        return (
            exists(self.spark, self._document)
            and read_json(self.spark, self._document)["finished"]
        )

    @contextmanager
    def _building(self, **metadata) -> Iterator[None]:
        write_json(self.spark, self._document, {"finished": False})
        yield
        write_json(self.spark, self._document, {"finished": True, **metadata})

    def _description(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"no finished store in {self.folder}")
        return read_json(self.spark, self._document)


def with_outcome(df: DataFrame, label: str, is_update: Column) -> DataFrame:
    """Tag records with the delivery label and whether they were inserted or updated."""
    outcome = when(is_update, "updated").otherwise("inserted")
    return df.withColumns({"delivery": lit(label), "outcome": outcome})


def get_delivery_outcome(label: str) -> Column:
    """Return each record's outcome (inserted, updated or unchanged). ``label`` must identify the latest delivery."""
    return when(col("delivery") == label, col("outcome")).otherwise("unchanged")
