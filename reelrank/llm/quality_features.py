"""Content and page feature views for the quality classifiers. Each feature is quantized to one byte (0 to 255)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from reelrank.kernels import arrays
from reelrank.llm.words import Words, byte_class

FULL_SCALE = 255

_TRIGRAM_BINS = 256
_TAG_BINS = 64
_CHARACTER_CLASSES = tuple(
    map(
        byte_class,
        (
            rb"\n",
            rb"[A-Z]",
            rb"[0-9]",
            rb"[.,;:?]",
            rb"[!#-&*+/<=>@\[-`{-~]",
            rb"[\x80-\xFF]",
        ),
    )
)
_CLASS_OF_BYTE = bytes(
    sum(class_id * mask[byte] for class_id, mask in enumerate(_CHARACTER_CLASSES, 1))
    for byte in range(256)
)

# The last feature in each view is a constant, whose weight is the classifier's bias term.
VIEW_WIDTHS = {
    "content": _TRIGRAM_BINS + 3 + 1,
    "page": _TAG_BINS + len(_CHARACTER_CLASSES) + 6 + 1,
}


def metadata_tags(columns: Sequence[str]) -> Column:
    """Hash each metadata column's value to a feature bin. Null is treated as a separate category."""
    bins = (
        pmod(xxhash64(lit(name), col(name).cast("string")), lit(_TAG_BINS))
        for name in columns
    )
    return array(*bins).cast("array<int>").alias("tags")


def _histograms(words: Words, bins: np.ndarray, n_bins: int) -> np.ndarray:
    """Count the bytes in each bin for each text."""
    sizes = np.diff(words.bounds)
    flat_idx = np.repeat(np.arange(len(sizes)) * n_bins, sizes)
    flat_idx += bins[words.bounds[0] : words.bounds[-1]]
    return np.bincount(flat_idx, minlength=len(sizes) * n_bins).reshape(-1, n_bins)


def _quantize_features(*features: np.ndarray) -> np.ndarray:
    values = np.column_stack([*features, np.ones(len(features[0]))])
    return np.rint(np.clip(values, 0, 1) * FULL_SCALE).astype(np.uint8)


def _content_view(words: Words) -> np.ndarray:
    """Extract content features: hashed character trigrams and word repetition ratios."""
    data = np.frombuffer(words.data, np.uint8)
    n_texts = len(words.counts)
    trigrams = np.ndarray(len(data) - 3, "<u4", words.data, strides=(1,)) & 0xFFFFFF
    bins = np.append(np.uint32(0), trigrams * np.uint32(0x9E3779B1) >> 24)
    # Exclude the trigram centred on the separator between two texts, since it belongs to neither.
    bins[words.bounds - 1] = _TRIGRAM_BINS
    trigram_freqs = (
        _histograms(words, bins, _TRIGRAM_BINS + 1)[:, :-1]
        / np.diff(words.bounds)[:, None]
    )

    doc_idx = arrays.parent_indices(words.counts)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    keys = doc_idx.astype(np.uint64) << 40 | hashes >> 24
    adjacent_repeats = np.bincount(
        doc_idx[1:][keys[1:] == keys[:-1]], minlength=n_texts
    )
    keys, counts = np.unique(keys, return_counts=True)
    doc_idx = (keys >> 40).astype(np.intp)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, doc_idx, counts - 1)
    repeats = np.bincount(doc_idx, counts - 1, n_texts)
    return _quantize_features(
        np.sqrt(trigram_freqs),
        adjacent_repeats / n_words,
        repeats / n_words,
        max_repeats / n_words,
    )


def _page_view(words: Words, texts: pa.Array, tags: pa.Array) -> np.ndarray:
    """Extract structural page features: metadata, size, compression ratio, layout and character classes."""
    sizes = np.diff(words.bounds)
    compressor = zstandard.ZstdCompressor(level=1)
    tag_features = np.zeros((len(sizes), _TAG_BINS))
    tag_features[
        arrays.parent_indices(arrays.list_lengths(tags)), arrays.flat(tags)
    ] = 0.25
    classes = np.frombuffer(words.data.translate(_CLASS_OF_BYTE), np.uint8)
    class_counts = _histograms(words, classes, len(_CHARACTER_CLASSES) + 1)[:, 1:]
    n_lines = class_counts[:, 0] + 1
    compressed_sizes = np.array(
        [len(compressor.compress(text)) for text in texts.to_pylist()]
    )
    return _quantize_features(
        tag_features,
        np.sqrt(class_counts / sizes[:, None]),
        np.log2(sizes) / 24,
        np.log2(n_lines) / 16,
        np.log2(sizes / n_lines) / 16,
        np.log2(sizes / np.maximum(words.counts, 1)) / 8,
        1 / np.sqrt(words.counts + 1),
        compressed_sizes / (sizes + 16),
    )


def extract_views(texts: pa.Array, tags: pa.Array) -> dict[str, np.ndarray]:
    """Return a feature matrix per view, with one row per document. Each row depends only on its own document."""
    words = Words.of(texts)
    return {"content": _content_view(words), "page": _page_view(words, texts, tags)}
