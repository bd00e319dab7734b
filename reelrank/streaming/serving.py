"""Serve a stream of requests using a model bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank.plans.serve import with_model_version
from reelrank.stores.bundle import ModelBundle
from reelrank.stores.change_table import ChangeTable
from reelrank.streaming.batches import each_batch

_SCHEMA = (
    "request_id bigint, status string, stored_text string, embedding array<double>, "
    "candidates array<struct<movie_id: bigint, movie_text: string, score: double>>, "
    "model_name string, model_version string"
)


class RequestStream:
    """Maintains ``responses``, with one row per request. Retries are deduplicated however late they arrive."""

    def __init__(self, bundle: ModelBundle, folder: str):
        self.bundle = bundle
        self.folder = folder
        self._model = bundle.recommender()
        self.table = ChangeTable(
            bundle.spark, f"{folder}/responses", _SCHEMA, order=["request_id"]
        )

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over the requests."""
        return each_batch(requests, f"{self.folder}/progress", self.answer, interval)

    def answer(self, label: str, requests: DataFrame) -> None:
        """Append responses for the requests that have not been served yet."""
        existing_responses = self.table.read(
            only=requests.select("request_id").distinct()
        )
        new_requests = requests.join(existing_responses, "request_id", "left_anti")
        self.table.apply(
            label, with_model_version(self._model.respond(new_requests), self.bundle)
        )
