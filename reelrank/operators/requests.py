"""Validate a DataFrame of recommender requests, apply defaults and build movie exclusion sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    expr,
    forall,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from reelrank.functions.vectors import is_valid_vector
from reelrank.operators.audience import Audience
from reelrank.operators.joins import join_by_id
from reelrank.session import task_count
from reelrank.settings import DEFAULTS, Settings

SEARCH_ENDPOINTS = (
    "search_items",
    "recommend_with_query",
    "recommend_with_item",
    "recommend_with_item_id",
    "recommend_with_user",
    "recommend_with_user_id",
)
INLINE_FEATURE_ENDPOINTS = ("recommend_with_item", "recommend_with_user")
ENDPOINTS = ("item_id", "user_id", "embed_query", *SEARCH_ENDPOINTS)
EXCLUSION_SOURCES = ("from_caller", "from_history", "from_target", "is_seed")

_ACTIVITY_FIELDS = ("ts", "rating", "movie_id", "movie_text")
_ROWS_PER_SALT = 1000


def calls_endpoint(*endpoints: str) -> Column:
    """Return a predicate matching requests to any of the given endpoints."""
    return col("endpoint").isin(*endpoints)


def _build_error_conditions(settings: Settings) -> dict[str, Column]:
    embedding_dim = settings.encoder.width

    def has_null_field(column: str) -> Column:
        return expr(
            f"exists({column}, e -> {' OR '.join(f'e.{name} IS NULL' for name in _ACTIVITY_FIELDS)})"
        )

    is_valid_sequence = size("inputs_embeds").between(
        1, settings.encoder.max_len
    ) & forall("inputs_embeds", lambda vector: is_valid_vector(vector, embedding_dim))
    needs_sequence = col("inputs_embeds").isNotNull() | calls_endpoint(
        "embed_query", "recommend_with_query"
    )
    needs_embedding = col("embedding").isNotNull() | calls_endpoint("search_items")
    return {
        "endpoint": col("endpoint").isNull() | ~calls_endpoint(*ENDPOINTS),
        "activity": has_null_field("history") | has_null_field("target"),
        "inputs_embeds": needs_sequence & ~coalesce(is_valid_sequence, lit(False)),
        "embedding": needs_embedding & ~is_valid_vector("embedding", embedding_dim),
        "exclusions": exists("exclude_item_ids", lambda movie_id: movie_id.isNull()),
        "top_k": col("top_k") < 1,
    }


def _apply_validation(requests: DataFrame, settings: Settings) -> DataFrame:
    reasons = array_compact(
        array(
            *(
                when(condition, name)
                for name, condition in _build_error_conditions(settings).items()
            )
        )
    )
    validated = requests.withColumn("reasons", reasons).withColumn(
        "is_valid", size("reasons") == 0
    )
    return validated.fillna(
        {"top_k": settings.search.top_k, "user_text": "", "movie_text": ""}
    )


def validate(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``is_valid`` and ``reasons``, apply defaults and deduplicate retries by ``request_id``."""
    return _apply_validation(requests, settings).dropDuplicates(["request_id"])


def accepted(
    requests: DataFrame, *endpoints: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid, deduplicated requests to the given endpoints, with defaults applied."""
    return (
        _apply_validation(requests.filter(calls_endpoint(*endpoints)), settings)
        .filter("is_valid")
        .dropDuplicates(["request_id"])
    )


def get_explicit_exclusions(requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``movie_id`` and ``source`` for each exclusion in the request payload."""
    has_inline_user = calls_endpoint("recommend_with_user")
    ids_by_source = {
        "from_caller": col("exclude_item_ids"),
        "from_history": when(has_inline_user, col("history.movie_id")),
        "from_target": when(has_inline_user, col("target.movie_id")),
        "is_seed": when(
            calls_endpoint("recommend_with_item", "recommend_with_item_id"),
            array("movie_id"),
        ),
    }
    sources = array(
        *(
            struct(lit(name).alias("source"), ids.alias("ids"))
            for name, ids in ids_by_source.items()
        )
    )
    return (
        requests.select("request_id", inline(sources))
        .select("request_id", explode("ids").alias("movie_id"), "source")
        .dropna(subset=["movie_id"])
    )


def _get_rated_exclusions(requests: DataFrame, audience: Audience) -> DataFrame:
    """Return ``request_id``, ``movie_id`` and ``source`` for every movie rated by each request's stored user.

    A user with many requests and many ratings causes a large join fan-out, so the join key is salted by movie.
    """
    users = audience.subset().join(
        requests.select("user_id").distinct(), "user_id", "left_semi"
    )
    salt_counts = users.select(
        "user_id",
        ceil((col("n_train") + col("n_held_out")) / _ROWS_PER_SALT).alias("n_shares"),
    )
    salt_counts = salt_counts.withColumn(
        "n_shares", least("n_shares", lit(task_count(requests.sparkSession)))
    )
    source = (
        when(col("is_train"), "from_history").otherwise("from_target").alias("source")
    )
    ratings = (
        audience.ratings_of(users).select("user_id", "movie_id", source).distinct()
    )
    ratings = join_by_id(ratings, salt_counts, "user_id").withColumn(
        "share", pmod(xxhash64("movie_id"), "n_shares")
    )
    salted_requests = join_by_id(
        requests.select("request_id", "user_id"), salt_counts, "user_id"
    )
    salted_requests = salted_requests.withColumn(
        "share", explode(sequence(lit(0), col("n_shares") - 1))
    )
    return salted_requests.join(ratings, ["user_id", "share"]).select(
        "request_id", "movie_id", "source"
    )


def build_exclusion_sets(requests: DataFrame, audience: Audience) -> DataFrame:
    """Return one row per accepted search request and excluded movie, with a flag for each exclusion source.

    Requests for an unknown user or movie id produce no rows.
    """
    by_user = calls_endpoint("recommend_with_user_id")
    by_movie = calls_endpoint("recommend_with_item_id")
    resolved_requests = (
        requests.filter(~by_user & ~by_movie)
        .unionByName(
            join_by_id(
                requests.filter(by_movie), audience.titles, "movie_id", "left_semi"
            )
        )
        .unionByName(
            join_by_id(
                requests.filter(by_user), audience.subset(), "user_id", "left_semi"
            )
        )
    )
    exclusions = get_explicit_exclusions(resolved_requests).unionByName(
        _get_rated_exclusions(requests.filter(by_user), audience)
    )
    flags = [bool_or(col("source") == name).alias(name) for name in EXCLUSION_SOURCES]
    return exclusions.groupBy("request_id", "movie_id").agg(*flags)
