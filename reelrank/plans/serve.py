"""Batch request validation and serving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelrank.operators.requests import validate
from reelrank.settings import DEFAULTS, Settings
from reelrank.sources.storage import write_table
from reelrank.stores.bundle import ModelBundle


def screen_requests(
    requests: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate requests and write the ``screened`` table in one pass, partitioned by ``is_valid``."""
    return write_table(
        validate(requests, settings), f"{output_dir}/screened", ["is_valid"]
    )


def with_model_version(responses: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add the model name and version to each response."""
    return responses.withColumns(
        {"model_name": lit(bundle.name), "model_version": lit(bundle.version)}
    )


def serve(bundle: ModelBundle, requests: DataFrame, output_dir: str) -> DataFrame:
    """Serve requests using only the bundle and write the ``responses`` table. Invalid requests don't fail the batch."""
    responses = with_model_version(bundle.recommender().respond(requests), bundle)
    return write_table(
        responses, f"{output_dir}/responses", options={"compression": "zstd"}
    )
