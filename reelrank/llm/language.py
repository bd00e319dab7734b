"""Compression-based language identification: a text compresses best with a dictionary of its own language.

Each language has a raw-content Zstandard dictionary. Texts are compressed in blocks because a long text compressed
whole would mostly back-reference itself and barely discriminate between the dictionaries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from reelrank.kernels import arrays
from reelrank.llm.corpus import (
    doc_id,
    repartition_if_small,
    text_bytes,
    valid_utf8_text,
)
from reelrank.llm.words import iter_text_chunks
from reelrank.session import BROADCAST_BYTES, fits_broadcast
from reelrank.settings import require
from reelrank.sources.scratch import scratch_step, stage

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_EXCERPT_BYTES = 256
_BLOCK_BYTES = 2048
# Faster levels and shorter matches emit spurious back-references that cost more than the literals they replace.
_LEVEL, _SHORTEST_MATCH = 6, 6


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and collapse each run of ASCII digits, punctuation and whitespace to one space."""
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" ".join([b"", *text.translate(_LETTER_TRANSLATION_TABLE).split(), b""])
        for text in lowered
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(dictionary),
        min_match=_SHORTEST_MATCH,
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)


def _blocks(text: bytes, n_bytes: int) -> list[bytes]:
    return [text[start : start + n_bytes] for start in range(0, len(text), n_bytes)]


def _compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    blocks = _blocks(text, _BLOCK_BYTES)
    return [
        sum(map(len, map(compressor.compress, blocks))) for compressor in compressors
    ]


def _sample_excerpts(labelled: DataFrame, n_excerpts: int) -> DataFrame:
    """Return the ``n_excerpts`` distinct excerpts with the smallest hashes per ``lang`` (bottom-k sampling)."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = defaultdict(set)
        for chunk in iter_text_chunks(batches):
            langs, texts = chunk.to_pydict().values()
            for lang, text in zip(langs, texts):
                samples[lang].update(_blocks(text, _EXCERPT_BYTES))
            for lang in set(langs):
                samples[lang] = set(
                    nsmallest(n_excerpts, samples[lang], key=xxhash.xxh64_digest)
                )
        for lang, excerpts in samples.items():
            columns = [
                [lang] * len(excerpts),
                list(excerpts),
                list(map(xxhash.xxh64_digest, excerpts)),
            ]
            yield pa.record_batch(columns, ["lang", "excerpt", "draw"])

    texts = labelled.select(col("lang").cast("string").alias("lang"), valid_utf8_text())
    texts = texts.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    ).select("lang", text_bytes())
    candidates = texts.mapInArrow(
        sample_partition, "lang string, excerpt binary, draw binary"
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("place", rank).filter(col("place") <= n_excerpts)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one raw-text compression dictionary per language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls, labelled: DataFrame, dictionary_bytes: int = 128 << 10
    ) -> LanguageModel:
        """Fit on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

        Each dictionary is a uniform sample of at most ``dictionary_bytes`` from all texts in its language. Duplicates
        count once, and the sample depends only on the texts.
        """
        with scratch_step():
            excerpts = stage(
                _sample_excerpts(labelled, math.ceil(dictionary_bytes / _EXCERPT_BYTES))
            )
            can_broadcast = fits_broadcast(
                labelled.sparkSession, excerpts.count() * _EXCERPT_BYTES
            )
            require(
                can_broadcast,
                f"the dictionaries exceed {BROADCAST_BYTES}; raise it or lower dictionary_bytes",
            )
            by_language = (
                excerpts.toArrow()
                .to_pandas()
                .sort_values("place")
                .groupby("lang")["excerpt"]
            )
        samples = {
            lang: b" ".join(sample).decode(errors="ignore")
            for lang, sample in by_language
        }
        return cls(
            dict(
                zip(samples, _normalize_texts(pa.array(samples.values(), pa.string())))
            )
        )

    def identify(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Predict each document's language using only its full text.

        Returns ``doc_id``, ``best_lang`` (the language with the smallest compressed size, ties broken by name),
        ``margin`` (the fraction of bytes saved over the runner-up, or 1 if there is none) and ``lang`` (``best_lang``,
        or ``und`` if the margin is below ``min_margin``). Both language columns are ``und`` and the margin is 0 if
        the text is null or has no letters, or if the model has no languages.
        """
        labels = pa.array([*sorted(self.dictionaries), UNDETERMINED])
        dicts_bc = docs.sparkSession.sparkContext.broadcast(
            [text for _, text in sorted(self.dictionaries.items())]
        )

        def classify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            compressors = list(map(_build_compressor, dicts_bc.value))
            undetermined = len(labels) - 1
            for chunk in iter_text_chunks(batches):
                best = np.full(len(chunk), undetermined)
                margin = np.zeros(len(chunk))
                has_letters = arrays.to_numpy(
                    pc.match_substring_regex(chunk["text"], _LETTER_PATTERN)
                )
                if compressors and has_letters.any():
                    texts = _normalize_texts(chunk["text"].filter(has_letters))
                    sizes = np.array(
                        [
                            [*_compressed_sizes(text, compressors), math.inf]
                            for text in texts
                        ]
                    )
                    smallest, runner_up = np.sort(sizes)[:, :2].T
                    best[has_letters], margin[has_letters] = (
                        sizes.argmin(axis=1),
                        1 - smallest / runner_up,
                    )
                predicted = np.where(margin >= min_margin, best, undetermined)
                columns = [
                    chunk["doc_id"],
                    labels.take(best),
                    margin,
                    labels.take(predicted),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "best_lang", "margin", "lang"]
                )

        schema = "doc_id bigint, best_lang string, margin double, lang string"
        return repartition_if_small(
            docs.select(doc_id(), valid_utf8_text())
        ).mapInArrow(classify_batches, schema)
