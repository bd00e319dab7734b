"""Helpers for reading corpus tables, building document keys and filtering documents by key."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from reelrank.operators.joins import broadcast_if_small
from reelrank.session import estimate_input_bytes, tune
from reelrank.settings import require
from reelrank.sources.scratch import stage

DOC_KEY_SCHEMA = "doc struct<doc_id: bigint, digest: bigint>"
DOC_KEY_BYTES = 64

_MIN_SPLIT_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table and configure the session for the corpus operators.

    Text batches are copied several times in transfer to Python, so the Arrow batch size is lowered unless already set.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return tune(spark).read.parquet(path)


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table at ``<directory>/<name>.parquet``."""
    return read_corpus(spark, f"{directory}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    require(bool(directory), f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the ``text`` column as raw bytes, which may not be valid UTF-8."""
    return text_or_empty().cast("binary").alias("text")


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def doc_key() -> Column:
    """Return a composite key of id and text hash, which tolerates null or reused ids. Duplicate rows share a key."""
    return struct(doc_id(), xxhash64(text_or_empty()).alias("digest")).alias("doc")


def repartition_if_small(df: DataFrame, sort_cols: Sequence[str] = ()) -> DataFrame:
    """Repartition a table that is too small to give every core a file split. Larger tables are returned unchanged.

    Row order after a shuffle is nondeterministic. Pass ``sort_cols`` to keep it stable across task retries.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < estimate_input_bytes(df) < parallelism * _MIN_SPLIT_BYTES:
        return df
    repartitioned = df.repartition(parallelism)
    return (
        repartitioned.sortWithinPartitions(*sort_cols) if sort_cols else repartitioned
    )


def _join_on_doc_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    staged_keys = broadcast_if_small(stage(doc_keys.select("doc")), DOC_KEY_BYTES)
    return docs.join(staged_keys, doc_key() == staged_keys["doc"], how)


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Drop documents whose key is in ``doc_keys.doc``. No text is shuffled if the keys can be broadcast."""
    return _join_on_doc_key(docs, doc_keys, "left_anti")


def select_distinct_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row per key in ``doc_keys.doc``, breaking ties deterministically by a hash of the full row."""
    matched_rows = _join_on_doc_key(docs, doc_keys, "left_semi").select(
        doc_key(), struct("*").alias("row")
    )
    return (
        matched_rows.groupBy("doc")
        .agg(min_by("row", md5(to_json("row"))).alias("row"))
        .select("row.*")
    )
