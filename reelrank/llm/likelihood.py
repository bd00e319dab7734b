"""Document likelihood under a subword unigram model, marginalised over all segmentations.

Pieces never cross a word boundary, so a document's lattice is the concatenation of its word lattices and the
forward algorithm runs once per distinct word. Scores for the most frequent words are broadcast and summed map-side.
Only rare words go through a join, which avoids shuffle skew from hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    rint,
    sequence,
    size,
    substring,
    zeroifnull,
)

from reelrank.kernels import arrays
from reelrank.llm.corpus import (
    DOC_KEY_SCHEMA,
    doc_key,
    repartition_if_small,
    text_bytes,
)
from reelrank.llm.lattice import MAX_VECTORIZED_BYTES, PieceModel
from reelrank.llm.words import Words, iter_text_chunks
from reelrank.session import BROADCAST_BYTES, get_size_limit
from reelrank.settings import require
from reelrank.sources.scratch import stage

_CHUNK_BYTES = 8 << 20
_LATTICE_CHUNK_BYTES = 1 << 19
_COMMON_WORD_BYTES = 16 << 20
_BYTES_PER_WORD = 24
_SMOOTHING = 0.5
_WORD_SCORE_COLUMNS = ("n_known", "base_score", "score")


def _count_words(docs: DataFrame, trains: Column) -> DataFrame:
    """Count each distinct ``word`` across all documents (``n_all``) and training documents (``n_train``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words = Words.of(chunk["text"], lower=True)
            encoded = words.strings().dictionary_encode()
            codes, train_mask = arrays.to_numpy(encoded.indices), np.repeat(
                arrays.to_numpy(chunk["trains"]), words.counts
            )
            n_all, n_train = (
                np.bincount(ids, minlength=len(encoded.dictionary))
                for ids in (codes, codes[train_mask])
            )
            yield pa.record_batch(
                {"word": encoded.dictionary, "n_all": n_all, "n_train": n_train}
            )

    texts = repartition_if_small(docs.select(text_bytes(), trains.alias("trains")))
    partial_counts = texts.mapInArrow(
        count_partition, "word binary, n_all bigint, n_train bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
    )


def _space_prefixed_word() -> Column:
    return concat(lit(b" "), "word")


def _expected_counts(vocabulary: DataFrame, model: PieceModel) -> np.ndarray:
    """Compute expected piece counts over the training words (E-step). Very long words are split into segments."""
    broadcast_model = vocabulary.sparkSession.sparkContext.broadcast(model)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_model.value.log_weights))
        for chunk in iter_text_chunks(batches, _LATTICE_CHUNK_BYTES):
            counts += broadcast_model.value.expected_counts(
                chunk["text"], arrays.to_numpy(chunk["n_train"])
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    segment_starts = explode(
        sequence(lit(1), length("word") + 1, lit(MAX_VECTORIZED_BYTES))
    )
    segments = vocabulary.filter(col("n_train") > 0).withColumn("first", segment_starts)
    segments = segments.select(
        substring(_space_prefixed_word(), "first", MAX_VECTORIZED_BYTES).alias("text"),
        "n_train",
    )
    totals = (
        segments.mapInArrow(count_partition, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(*map(arrays.to_numpy, totals.columns), len(model.log_weights))


def _lattice_score(vocabulary: DataFrame, model: PieceModel) -> Column:
    broadcast_model = vocabulary.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def log10_probability(words: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(
            [pa.record_batch({"text": words})], _LATTICE_CHUNK_BYTES
        )
        log_probs = np.concatenate(
            [broadcast_model.value.log_probabilities(chunk["text"]) for chunk in chunks]
        )
        return pa.array(log_probs / math.log(10))

    return log10_probability(_space_prefixed_word())


def _is_common(word_scores: DataFrame) -> Column:
    """Build a predicate for the most frequent words that fit the broadcast limit, using a frequency histogram."""
    max_bytes = min(
        _COMMON_WORD_BYTES, get_size_limit(word_scores.sparkSession, BROADCAST_BYTES)
    )
    freq_bin = floor(8 * log2("n_all"))
    sizes = sorted(
        word_scores.groupBy(freq_bin)
        .agg(F.sum(length("word") + _BYTES_PER_WORD))
        .collect(),
        reverse=True,
    )
    broadcast_bins = [
        row[0]
        for row, total in zip(sizes, accumulate(row[1] for row in sizes))
        if total <= max_bytes
    ]
    return freq_bin >= broadcast_bins[-1] if broadcast_bins else lit(False)


def _sum_word_scores(docs: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the summed word scores for each row."""
    is_common = _is_common(word_scores)
    common_scores = (
        word_scores.filter(is_common)
        .select("word", *_WORD_SCORE_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(common_scores)

    def sum_common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words = Words.of(chunk["text"], lower=True)
            strings, doc_idx = words.strings(), arrays.parent_indices(words.counts)
            word_idx = pc.index_in(strings, value_set=broadcast_scores.value["word"])
            is_rare, word_idx = arrays.to_numpy(word_idx.is_null()), arrays.to_numpy(
                word_idx.drop_null()
            )
            rare_words = arrays.to_lists(
                strings.filter(is_rare),
                np.bincount(doc_idx[is_rare], minlength=len(chunk)),
            )
            doc_idx = doc_idx[~is_rare]
            sums = {
                name: np.bincount(
                    doc_idx,
                    arrays.to_numpy(broadcast_scores.value[name])[word_idx],
                    len(chunk),
                ).astype(np.float64)
                for name in _WORD_SCORE_COLUMNS
            }
            yield pa.record_batch(
                {
                    "doc": chunk["doc"],
                    "n_words": words.counts,
                    "rare_words": rare_words,
                    **sums,
                }
            )

    schema = f"{DOC_KEY_SCHEMA}, n_words bigint, rare_words array<binary>, n_known double, base_score double, score double"
    partial_sums = repartition_if_small(
        docs.select(doc_key(), text_bytes())
    ).mapInArrow(sum_common_words, schema)
    partial_sums = stage(partial_sums.withColumn("n_rare", size("rare_words")))
    rare_scores = partial_sums.select("doc", explode("rare_words").alias("word")).join(
        word_scores.filter(~is_common), "word"
    )
    # Duplicate rows contribute their rare words multiple times, which does not affect the means.
    means = rare_scores.groupBy("doc").agg(
        *(avg(name).alias(f"mean_{name}") for name in _WORD_SCORE_COLUMNS)
    )
    totals = [
        (col(name) + zeroifnull(f"mean_{name}") * col("n_rare")).alias(name)
        for name in _WORD_SCORE_COLUMNS
    ]
    return partial_sums.join(means, "doc", "left").select(
        "doc.doc_id", "n_words", *totals
    )


def score_likelihood(
    docs: DataFrame,
    model: PieceModel,
    trains: Column | bool = True,
    rounds: int = 1,
    prior_share: float = 0.1,
) -> DataFrame:
    """Score the full text of every document, training only on rows where ``trains`` is true.

    Text is split on whitespace, ASCII-lowercased and terminated with one end-of-sequence (EOS) token. Each word's
    segmentations are weighted by the vocabulary's scores. ``rounds`` of expectation-maximisation over all training
    words adapt these to the corpus, with ``prior_share`` of the probability mass reserved for the original scores.
    The set of pieces is fixed.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability from whole-word counts with add-0.5 smoothing) and ``score`` (log10 probability under the lattice).
    Null or blank text has only the EOS token. Duplicate rows each count in training and get identical scores. A null
    ``trains`` is treated as false. With no training rows, the vocabulary's scores are unchanged.
    """
    require(
        rounds >= 0 and 0 < prior_share <= 1,
        "rounds must not be negative, and prior_share lie in (0, 1]",
    )
    trains = coalesce(lit(trains), lit(False))
    vocabulary = stage(_count_words(docs, trains))
    n_eos = docs.filter(trains).count()
    n_words, n_distinct = vocabulary.agg(
        zeroifnull(F.sum("n_train")), count_if(col("n_train") > 0)
    ).first()
    n_tokens, n_distinct = n_words + n_eos, n_distinct + bool(n_eos)

    adapted_model = model
    for _ in range(rounds if n_eos else 0):
        adapted_model = model.blended(
            np.append(_expected_counts(vocabulary, adapted_model)[:-1], n_eos),
            prior_share,
        )

    def base_score(count: Column) -> Column:
        return log10((count + _SMOOTHING) / (n_tokens + _SMOOTHING * (n_distinct + 1)))

    word_scores = vocabulary.select(
        "word",
        "n_all",
        (col("n_train") > 0).cast("int").alias("n_known"),
        base_score(col("n_train")).alias("base_score"),
        _lattice_score(vocabulary, adapted_model).alias("score"),
    )
    return _sum_word_scores(docs, stage(word_scores)).select(
        "doc_id",
        (col("n_words") + 1).alias("n_tokens"),
        (rint("n_known").cast("bigint") + int(n_eos > 0)).alias("n_known"),
        lit(n_tokens).cast("bigint").alias("train_tokens"),
        (col("base_score") + base_score(lit(n_eos))).alias("base_score"),
        (col("score") + float(adapted_model.log_weights[-1]) / math.log(10)).alias(
            "score"
        ),
    )
