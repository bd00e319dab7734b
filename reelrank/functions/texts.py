"""Column expressions that build and tokenize movie and user text for the text model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    split,
    struct,
    to_json,
)

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _to_compact_json(*fields: Column | str) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def split_genres(genres: Column | str) -> Column:
    """Split a ``|``-delimited genre string, preserving order, duplicates and empty strings."""
    return split(genres, r"\|")


def movie_text() -> Column:
    """Serialize ``title`` and the ``genres`` array as JSON."""
    return _to_compact_json("title", "genres").alias("movie_text")


def user_text() -> Column:
    """Serialize the four user profile columns as JSON."""
    return _to_compact_json("gender", "age", "occupation", "zipcode").alias("user_text")


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens. Null text yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_TOKEN_PATTERN), 0)
