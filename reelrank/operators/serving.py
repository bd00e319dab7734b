"""Batch request serving for all nine endpoints."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    length,
    lit,
    posexplode,
    reverse,
    size,
    struct,
    when,
)

from reelrank.functions.vectors import collect_in_order
from reelrank.operators.audience import Audience
from reelrank.operators.catalogue import Catalogue
from reelrank.operators.encoder import SequenceEncoder
from reelrank.operators.features import embed_users, encode_text_lists
from reelrank.operators.joins import join_by_id
from reelrank.operators.requests import (
    INLINE_FEATURE_ENDPOINTS,
    SEARCH_ENDPOINTS,
    calls_endpoint,
    get_explicit_exclusions,
    validate,
)
from reelrank.operators.search import Queries
from reelrank.operators.text_models import TextModel
from reelrank.settings import Settings
from reelrank.sources.scratch import stage

_STORED_USER_ENDPOINT = "recommend_with_user_id"
_USER_ID_ENDPOINTS = ("user_id", _STORED_USER_ENDPOINT)


@dataclass(frozen=True)
class _SharedSearches:
    """Searches deduplicated by stored user, so that repeated requests for a user with many ratings stay cheap.

    Each search over-fetches enough to fill ``top_k`` after a request's own exclusions are applied. The search depth
    is rounded up to a power of two, so each user needs only a few searches however much the requests vary.
    """

    requests: DataFrame
    searches: DataFrame

    @classmethod
    def of(cls, requests: DataFrame) -> _SharedSearches:
        excluded = coalesce("exclude_item_ids", array()).alias("excluded")
        min_depth = col("top_k").cast("bigint") + size(excluded)
        depth = F.pow(lit(2), length(F.bin(min_depth - 1))).cast("bigint")
        requests = requests.select(
            "request_id", "user_id", "top_k", excluded, depth.alias("depth")
        )
        return cls(
            requests,
            stage(
                requests.groupBy("user_id", "depth").agg(
                    F.min("request_id").alias("query_id")
                )
            ),
        )

    def handed_out(self, results: DataFrame) -> DataFrame:
        """Fan out shared search results to their requests, passing other results through unchanged."""
        shared = results.join(self.searches, "query_id").groupBy(*self.searches.columns)
        shared = shared.agg(collect_in_order("movie_id", "rank").alias("movie_ids"))
        top_k_ids = F.slice(array_except("movie_ids", "excluded"), 1, "top_k")
        candidates = self.requests.join(shared, ["user_id", "depth"])
        candidates = candidates.select(
            "request_id", "query_id", posexplode(top_k_ids).alias("place", "movie_id")
        )
        scored = candidates.join(results, ["query_id", "movie_id"])
        request_results = scored.select(
            "request_id", col("place") + 1, "movie_id", "score"
        )
        return results.join(self.searches, "query_id", "left_anti").union(
            request_results
        )


@dataclass(frozen=True)
class Recommender:
    """Serves recommendations from a model, a movie catalogue and an optional user store."""

    text_model: TextModel
    encoder: SequenceEncoder
    catalogue: Catalogue
    audience: Audience | None = None

    def recommend(self, requests: DataFrame, *endpoints: str) -> DataFrame:
        """Return ``request_id``, ``rank``, ``movie_id``, ``movie_text`` and ``score`` for validated search requests.

        A request for an unknown id returns no rows.
        """
        direct_endpoints = [
            endpoint for endpoint in endpoints if endpoint != _STORED_USER_ENDPOINT
        ]
        query_sets = (
            [self.queries(requests, *direct_endpoints)] if direct_endpoints else []
        )
        if _STORED_USER_ENDPOINT not in endpoints:
            return with_titles(
                self.catalogue.search(*query_sets), self.catalogue.titles
            )
        shared = _SharedSearches.of(
            requests.filter(calls_endpoint(_STORED_USER_ENDPOINT))
        )
        results = self.catalogue.search(
            reduce(
                Queries.union, query_sets, self._stored_user_queries(shared.searches)
            )
        )
        return with_titles(shared.handed_out(stage(results)), self.catalogue.titles)

    def queries(self, requests: DataFrame, *endpoints: str) -> Queries:
        """Build search queries from validated requests to endpoints that don't read the user store."""
        query_dfs = []
        embedding = self.encoder.embed("inputs_embeds")
        if "search_items" in endpoints:
            request_vector = col("embedding").cast("array<double>")
            query_dfs.append(
                requests.filter(calls_endpoint("search_items")).withColumn(
                    "vector", request_vector
                )
            )
        if "recommend_with_query" in endpoints:
            query_dfs.append(
                requests.filter(calls_endpoint("recommend_with_query")).withColumn(
                    "vector", embedding
                )
            )
        if "recommend_with_item_id" in endpoints:
            item_id_requests = requests.filter(calls_endpoint("recommend_with_item_id"))
            query_dfs.append(
                join_by_id(item_id_requests, self.catalogue.embedded, "movie_id")
            )
        if inline_endpoints := [
            endpoint for endpoint in endpoints if endpoint in INLINE_FEATURE_ENDPOINTS
        ]:
            inline_requests = requests.filter(calls_endpoint(*inline_endpoints))
            sequences = build_inline_features(
                inline_requests, self.text_model, self.encoder.shape.max_len
            )
            query_dfs.append(sequences.withColumn("vector", embedding))
        vectors = reduce(
            DataFrame.unionByName,
            (df.select("request_id", "vector", "top_k") for df in query_dfs),
        )
        exclusions = get_explicit_exclusions(
            requests.filter(calls_endpoint(*endpoints))
        ).drop("source")
        return Queries(
            *(
                df.withColumnRenamed("request_id", "query_id")
                for df in (vectors, exclusions)
            )
        )

    def respond(self, requests: DataFrame) -> DataFrame:
        """Return one response per distinct request, with a ``status`` of invalid, not_found or ok.

        An ok response populates one of ``stored_text``, ``embedding`` and ``candidates``.
        """
        validated = stage(
            validate(
                requests,
                Settings(encoder=self.encoder.shape, search=self.catalogue.settings),
            )
        )
        user_ids = (
            validated.filter(calls_endpoint(*_USER_ID_ENDPOINTS))
            .select("user_id")
            .dropna()
            .distinct()
        )
        return replace(self, audience=self.audience.only(user_ids))._responses(
            validated
        )

    def _responses(self, validated: DataFrame) -> DataFrame:
        valid_requests = validated.filter("is_valid")
        by_movie = calls_endpoint("item_id", "recommend_with_item_id")
        by_user = calls_endpoint(*_USER_ID_ENDPOINTS)

        def lookup_text(
            condition: Column, lookup_df: DataFrame, join_key: str, text_col: str
        ) -> DataFrame:
            matched = join_by_id(
                valid_requests.filter(condition).select("request_id", join_key),
                lookup_df,
                join_key,
            )
            return matched.select("request_id", col(text_col).alias("stored_text"))

        texts = lookup_text(
            by_movie, self.catalogue.titles, "movie_id", "movie_text"
        ).unionByName(
            lookup_text(by_user, self.audience.subset(), "user_id", "user_text")
        )
        embeddings = valid_requests.filter(calls_endpoint("embed_query")).select(
            "request_id", self.encoder.embed("inputs_embeds").alias("embedding")
        )
        # Partial aggregation wouldn't shrink the shuffle, and would separate duplicate texts, which compress well.
        candidates = (
            self.recommend(valid_requests, *SEARCH_ENDPOINTS)
            .repartition("request_id")
            .groupBy("request_id")
            .agg(
                collect_in_order(
                    struct("movie_id", "movie_text", "score"), "rank"
                ).alias("candidates")
            )
        )
        responses = validated.select("request_id", "endpoint", "is_valid")
        for payload_df in (texts, embeddings, candidates):
            responses = responses.join(payload_df, "request_id", "left")
        is_missing = (by_movie | by_user) & col("stored_text").isNull()
        status = (
            when(~col("is_valid"), "invalid")
            .when(is_missing, "not_found")
            .otherwise("ok")
        )
        is_successful_search = (status == "ok") & calls_endpoint(*SEARCH_ENDPOINTS)
        return responses.select(
            "request_id",
            status.alias("status"),
            when(calls_endpoint("item_id", "user_id"), col("stored_text")).alias(
                "stored_text"
            ),
            "embedding",
            when(is_successful_search, coalesce("candidates", array())).alias(
                "candidates"
            ),
        )

    def _stored_user_queries(self, searches: DataFrame) -> Queries:
        users = self.audience.subset().join(searches, "user_id", "left_semi")
        profiles = self.text_model.with_vector(
            users.select("user_id", "user_text", "recent_ids"), "user_text"
        )
        user_embeddings = embed_users(
            profiles, self.catalogue.text_vectors, self.encoder, self.text_model
        )
        vectors = user_embeddings.join(searches, "user_id")
        rated_movies = (
            self.audience.ratings_of(users).select("user_id", "movie_id").distinct()
        )
        return Queries(
            vectors.select("query_id", "embedding", "depth").toDF(
                "query_id", "vector", "top_k"
            ),
            rated_movies.join(searches, "user_id").select("query_id", "movie_id"),
        )


def build_inline_features(
    requests: DataFrame, text_model: TextModel, max_len: int
) -> DataFrame:
    """Build ``inputs_embeds`` from the movie or user text supplied inline in each request, keeping its ``top_k``.

    A user's sequence is their text followed by their history in reverse array order, regardless of timestamps.
    """
    reversed_history = reverse(coalesce("history.movie_text", array()))
    user_sequence = F.slice(concat(array("user_text"), reversed_history), 1, max_len)
    texts = when(calls_endpoint("recommend_with_user"), user_sequence).otherwise(
        array("movie_text")
    )
    return encode_text_lists(
        requests.select("request_id", "top_k", texts.alias("texts")),
        "texts",
        text_model,
    )


def with_titles(results: DataFrame, titles: DataFrame) -> DataFrame:
    """Join ``movie_text`` onto search results and rename ``query_id`` to ``request_id``."""
    joined = join_by_id(results, titles, "movie_id", "left")
    return joined.select(
        col("query_id").alias("request_id"), "rank", "movie_id", "movie_text", "score"
    )
