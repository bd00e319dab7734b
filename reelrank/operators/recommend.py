"""Generate and evaluate offline batch recommendations for users or movies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from reelrank.operators.audience import Audience
from reelrank.operators.catalogue import Catalogue
from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.features import embed_users
from reelrank.operators.metrics import (
    held_out_relevance,
    mean_metrics,
    compute_ranking_metrics,
)
from reelrank.operators.search import Queries
from reelrank.operators.text_models import TextModel


def _build_query_vectors(
    df: DataFrame, key: str, vector: Column | str, catalogue: Catalogue
) -> DataFrame:
    return df.select(key, vector, lit(catalogue.settings.top_k)).toDF(
        "query_id", "vector", "top_k"
    )


def recommend_unseen(
    users: DataFrame,
    audience: Audience,
    catalogue: Catalogue,
    encoder: SequenceEncoder,
    exclusions: DataFrame | None = None,
    ratings: DataFrame | None = None,
    text_model: TextModel | None = None,
) -> DataFrame:
    """Return the top movies (``rank``, ``movie_id``, ``score``) for user records that have a ``text_vector``.

    Movies in a user's training data are excluded, as is any (``user_id``, ``movie_id``) pair in ``exclusions``.
    Held-out ratings are neither encoded nor excluded, so they can be used for evaluation. Callers that reuse
    ``audience.ratings_of(users)`` should materialize it and pass it as ``ratings``. See ``embed_users`` for
    ``text_model``.
    """
    ratings = audience.ratings_of(users) if ratings is None else ratings
    all_exclusions = ratings.filter("is_train").select("user_id", "movie_id")
    if exclusions is not None:
        all_exclusions = all_exclusions.unionByName(
            exclusions.select("user_id", "movie_id")
        )
    inputs = users.select(
        "user_id", "text_vector", "recent_ids", *["user_text"] * bool(text_model)
    )
    embeddings = embed_users(inputs, catalogue.text_vectors, encoder, text_model)
    vectors = _build_query_vectors(embeddings, "user_id", "embedding", catalogue)
    results = catalogue.search(
        Queries(vectors, all_exclusions.toDF("query_id", "movie_id"))
    )
    return results.withColumnRenamed("query_id", "user_id")


def recommend_from_profiles(
    profiles: DataFrame, catalogue: Catalogue, encoder: SequenceEncoder
) -> DataFrame:
    """Return the top movies for each user based only on their profile's ``text_vector``."""
    vectors = _build_query_vectors(
        profiles, "user_id", encoder.embed_single("text_vector"), catalogue
    )
    results = catalogue.search(
        Queries.without_exclusions(vectors.toDF("query_id", "vector", "top_k"))
    )
    return results.withColumnRenamed("query_id", "user_id")


def find_similar_movies(catalogue: Catalogue) -> DataFrame:
    """Return the most similar movies for each ``seed_movie_id``, excluding the seed itself."""
    vectors = _build_query_vectors(catalogue.embedded, "movie_id", "vector", catalogue)
    self_exclusions = vectors.select("query_id", col("query_id").alias("movie_id"))
    results = catalogue.search(Queries(vectors, self_exclusions))
    return results.withColumnRenamed("query_id", "seed_movie_id")


def evaluate_lists(
    variants: dict[str, DataFrame],
    users: DataFrame,
    audience: Audience,
    ratings: DataFrame | None = None,
) -> DataFrame:
    """Compute mean ranking metrics for ``users`` per ``variant`` and ``subset``.

    ``variants`` maps each variant name to its recommendations. See ``recommend_unseen`` for ``ratings``.
    """
    combined = reduce(
        DataFrame.unionByName,
        (df.withColumn("variant", lit(name)) for name, df in variants.items()),
    )
    relevance = held_out_relevance(
        audience.ratings_of(users) if ratings is None else ratings
    )
    user_metrics = compute_ranking_metrics(
        combined, relevance, audience.settings.search.top_k, ["variant"]
    )
    user_variants = users.select(
        "user_id", "subset", explode(lit(list(variants))).alias("variant")
    )
    return mean_metrics(
        user_variants.join(user_metrics, ["variant", "user_id"], "left"),
        "variant",
        "subset",
    )
