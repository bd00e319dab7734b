"""Export a checkpoint with its text model and stores as a new bundle version."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    flatten,
    lit,
    posexplode,
    size,
    when,
)

from reelrank.kernels.attention import weight_shapes
from reelrank.operators.text_models import TextModel, TokenVectors
from reelrank.plans.evaluate import build_stores, measure
from reelrank.session import run_concurrently
from reelrank.sources.scratch import stage
from reelrank.sources.storage import write_table
from reelrank.sources.tables import SCHEMAS, Dataset, create_local_df
from reelrank.stores.bundle import DEFAULT_MODEL_NAME, ModelBundle
from reelrank.stores.checkpoints import Checkpoint


class BundleValidationError(RuntimeError):
    """Raised when a bundle's responses are inconsistent with its source data."""


def export_bundle(
    dataset: Dataset,
    text_model: TextModel,
    checkpoint: Checkpoint,
    registry: str,
    name: str = DEFAULT_MODEL_NAME,
    verify: bool = True,
) -> ModelBundle:
    """Write a new bundle version alongside any existing ones, then load and return it.

    With ``verify``, it is published only after its validation ``metrics`` are written and it has passed
    ``validate_bundle``.
    """
    spark = dataset.log.sparkSession
    draft = ModelBundle.new(spark, registry, name)
    model, _ = run_concurrently(
        spark,
        lambda: build_stores(dataset, text_model, checkpoint, draft.folder),
        lambda: draft.write_model(checkpoint, text_model),
    )
    if verify:
        run_concurrently(
            spark,
            lambda: write_table(measure(model, ["val"]), f"{draft.folder}/metrics"),
            lambda: validate_bundle(replace(draft), dataset),
        )
    draft.publish(checkpoint)
    return ModelBundle.load(spark, registry, name, draft.version)


def validate_bundle(bundle: ModelBundle, dataset: Dataset) -> None:
    """Smoke test the saved bundle with lookup and recommendation requests for its first movie and first user.

    A recommendation list may be empty only if there is no movie left to recommend.
    """
    model = bundle.recommender()

    def build_requests(
        stored: DataFrame, source: DataFrame, key: str, endpoint: str, start_id: int
    ) -> DataFrame:
        sample = source.join(stored.agg(F.min(key).alias(key)), key).toDF(
            key, "expected"
        )
        df = sample.select(
            "*",
            posexplode(lit([endpoint, f"recommend_with_{endpoint}"])).alias(
                "place", "endpoint"
            ),
        )
        expected = when(col("place") == 0, col("expected")).alias("expected")
        return df.select(
            (col("place") + start_id).cast("bigint").alias("request_id"),
            "endpoint",
            key,
            expected,
        )

    requests = create_local_df(bundle.spark, [], SCHEMAS["requests"])
    for entity_requests in (
        build_requests(
            model.catalogue.titles, dataset.titles, "movie_id", "item_id", 0
        ),
        build_requests(
            model.audience.subset(), dataset.profiles, "user_id", "user_id", 2
        ),
    ):
        requests = requests.unionByName(entity_requests, allowMissingColumns=True)
    requests = stage(requests)
    responses = model.respond(requests).join(
        requests.select("request_id", "endpoint", "expected"), "request_id"
    )
    user_ratings = dataset.log.join(requests, "user_id", "left_semi")
    has_candidates = {
        "recommend_with_item_id": dataset.titles.count() > 1,
        "recommend_with_user_id": not dataset.titles.join(
            user_ratings, "movie_id", "left_anti"
        ).isEmpty(),
    }
    is_missing_results = col("endpoint").isin(
        *filter(has_candidates.get, has_candidates)
    ) & (size("candidates") == 0)
    is_text_mismatch = ~col("stored_text").eqNullSafe(col("expected"))
    failure = responses.filter(
        (col("status") != "ok") | is_text_mismatch | is_missing_results
    ).first()
    if failure is not None:
        raise BundleValidationError(
            f"{bundle.name}:{bundle.version} gave a wrong answer: {failure}"
        )


def describe_bundle(bundle: ModelBundle) -> DataFrame:
    """Return the record count, value count and sum of absolute values per ``component`` of the saved bundle."""
    weights = bundle.spark.read.parquet(f"{bundle.folder}/checkpoint")
    shapes = weight_shapes(bundle.checkpoint.encoder.shape)
    columns = [
        flatten(name) if len(shape) == 2 else col(name)
        for name, shape in shapes.items()
    ]
    audience = bundle.user_store.audience()
    ratings = audience.ratings_of(audience.subset()).withColumn(
        "size", F.abs(col("rating").cast("double"))
    )

    def compute_array_stats(df: DataFrame, values: Column | str) -> DataFrame:
        magnitude = aggregate(values, lit(0.0), lambda acc, x: acc + F.abs(x))
        return df.select(size(values).cast("bigint"), magnitude)

    component_stats = {
        "weights": compute_array_stats(
            weights.select(explode(array(*columns)).alias("values")), "values"
        ),
        "movies": compute_array_stats(bundle.item_store.records(), "embedding"),
        "users": ratings.groupBy("user_id")
        .agg(count("*"), F.sum("size"))
        .drop("user_id"),
    }
    if isinstance(bundle.text_model, TokenVectors):
        component_stats["tokens"] = compute_array_stats(bundle.text_model.table, "vec")
    summaries = (
        stats.toDF("n_values", "magnitude").agg(
            lit(component).alias("component"),
            lit(bundle.name).alias("model_name"),
            lit(bundle.version).alias("model_version"),
            lit(bundle.checkpoint.ckpt_id).cast("bigint").alias("ckpt_id"),
            count("*").alias("n_records"),
            F.sum("n_values").alias("n_values"),
            F.sum("magnitude").alias("magnitude"),
        )
        for component, stats in component_stats.items()
    )
    return reduce(DataFrame.unionByName, summaries).fillna(0)
