"""Queries that run each corpus operator with production settings, given a Spark session and a table directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, xxhash64

from reelrank.llm.corpus import read_corpus_table, resolve_tokenizer_path, text_or_empty
from reelrank.llm.decontamination import find_contamination
from reelrank.llm.embedding_dedup import find_near_duplicate_vectors
from reelrank.llm.language import LanguageModel
from reelrank.llm.lattice import PieceModel
from reelrank.llm.licenses import detect_licenses
from reelrank.llm.likelihood import score_likelihood
from reelrank.llm.mixing import mix_sources
from reelrank.llm.quality import score_quality
from reelrank.llm.simhash import find_near_duplicate_texts
from reelrank.llm.substring_dedup import remove_repeated_passages
from reelrank.llm.token_shards import TokenShards
from reelrank.sources.scratch import create_scratch_dir

PIECE_VOCABULARY = "piece_bpe_32k.model"
TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def write_and_summarise_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to new shards in row order, then read them back and return each document's offset and checksum.

    Without ``output_dir``, the shards persist until the application ends. A directory with existing shards is rejected.
    """
    output_dir = output_dir or create_scratch_dir(
        docs.sparkSession, "tokens", lasting=True
    )
    stored_docs = TokenShards.write(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER), EOS_TOKEN_ID
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's neighbour count (cosine >= 0.9), its component, and whether it is the representative."""
    return find_near_duplicate_vectors(read_corpus_table(spark, sf_dir, "embeddings"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of good quality, co-training on labelled and unlabelled documents."""
    return score_quality(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability over all segmentations, holding out 20% of documents from training."""
    is_holdout = _in_fold(1, 5)
    scored = score_likelihood(
        _read_documents(spark, sf_dir),
        PieceModel.read(resolve_tokenizer_path(PIECE_VOCABULARY)),
        ~is_holdout,
    )
    return scored.select("doc_id", is_holdout.alias("held_out"), *scored.columns[1:])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents from training.

    ``lang_pred`` is the top prediction and ``score`` its margin. ``lang_accepted`` is ``und`` if the margin is too low.
    """
    docs = _read_documents(spark, sf_dir)
    is_holdout = _in_fold(2, 4)
    predictions = LanguageModel.fit(docs.filter(~is_holdout)).identify(docs)
    renamed = predictions.withColumnsRenamed(
        {"best_lang": "lang_pred", "margin": "score", "lang": "lang_accepted"}
    )
    return renamed.select("doc_id", is_holdout.alias("held_out"), *renamed.columns[1:])


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word 13-gram overlap with the benchmark and a hash of the matched item ids."""
    return find_contamination(
        _read_documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, with each source's share proportional to the square root of its size."""
    mixed = mix_sources(
        _read_documents(spark, sf_dir).select(
            "doc_id", "text", "lang", "source", "n_chars"
        )
    )
    return mixed.select("document.*", *mixed.columns[1:])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents, returning word counts and a hash of each remaining text."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, sf_dir), single_spaces=True
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def token_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to compressed token shards in id order, then read them back and return a summary."""
    docs = _read_documents(spark, sf_dir).select("doc_id", text_or_empty())
    return write_and_summarise_tokens(docs.orderBy("doc_id", xxhash64("text")))


def text_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicate_texts(_read_documents(spark, sf_dir))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return detect_licenses(_read_documents(spark, sf_dir))
