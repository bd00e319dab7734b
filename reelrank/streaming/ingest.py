"""Streaming ingestion of rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelrank.sources.delivery import RATINGS, read_raw_lines
from reelrank.streaming.batches import writer


class RatingIngest:
    """Appends valid lines to the ``ratings`` table and invalid lines to ``quarantine``.

    Spark's file sink commits each batch exactly once, so restarts neither drop nor duplicate lines.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(
        self, input_folder: str, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the streaming queries that ingest text files from ``input_folder``."""
        lines = read_raw_lines(self.spark.readStream, input_folder)
        return [
            writer(df, f"{self.folder}/progress/{name}", interval)
            .format("parquet")
            .start(f"{self.folder}/{name}")
            for name, df in (
                ("ratings", RATINGS.accepted(lines)),
                ("quarantine", RATINGS.rejected(lines)),
            )
        ]

    def ratings(self) -> DataFrame:
        """Return the parsed ratings ingested so far."""
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in {**RATINGS.fields, "ts": "timestamp_ntz"}.items()
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/ratings")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return self.spark.read.schema("raw_line binary, reason string").parquet(
            f"{self.folder}/quarantine"
        )
