"""Substring deduplication: remove passages that appear in an earlier document, using fixed-size blocks as anchors.

Following Bentley and McIlroy (1999), each document is split into non-overlapping blocks of half a window. Any
duplicate passage at least one window long then contains a full block of the document it first appears in.

1. Blocks are indexed by hash, and every block-length n-gram probes the index. A block and the probes that match
   it are hits.
2. Each hit is extended left and right to every window that contains it. Windows are grouped by hash instead of
   compared pairwise, so a passage that appears in a million documents generates no document pairs.
3. Windows that also appear in an earlier document are merged into maximal repeats and removed.

Equal hashes are combined map-side before the shuffle, so frequent passages do not cause bucket skew. The combiner's
output depends on which texts are adjacent, so a retried task must receive its texts in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from reelrank.kernels import arrays
from reelrank.llm.corpus import doc_id, repartition_if_small, text_bytes
from reelrank.llm.packets import PACKET_SCHEMA, BucketPartitioner
from reelrank.llm.words import (
    ROLLING_BASES,
    Words,
    mix64,
    rolling_hash,
    iter_text_chunks,
)
from reelrank.operators.joins import broadcast_if_small
from reelrank.session import task_count
from reelrank.settings import require
from reelrank.sources.scratch import stage

_CHUNK_BYTES = 3 << 20
_BUCKET_BYTES = 8 << 20

# Record roles: not yet matched, indexed block, or known duplicate.
_OPEN, _BLOCK, _HIT = range(3)
_PROBE_DTYPE = np.dtype(
    [
        ("bucket", "<u4"),
        ("key", "<u4"),
        ("doc_id", "<i8"),
        ("place", "<u4"),
        ("role", "u1"),
    ]
)
# A window is identified by its bucket plus 96 hash bits. The digest distinguishes texts that share an id.
_WINDOW_DTYPE = np.dtype([*_PROBE_DTYPE.descr, ("check", "<u8"), ("digest", "<i4")])
_MARK_DTYPE = np.dtype(
    [("bucket", "<u4"), ("doc_id", "<i8"), ("digest", "<i4"), ("place", "<u4")]
)
_RANGE_SCHEMA = "doc_id bigint, digest int, firsts array<int>, lasts array<int>"
_TEXT_KEY = ["doc_id", "digest"]


def _factorize_records(
    records: np.ndarray, *fields: str
) -> tuple[np.ndarray, np.ndarray]:
    """Group records by ``fields`` and return each record's group id and the index of each group's first record."""
    values = np.column_stack([records[name].astype(np.int64) for name in fields])
    packed_keys = pa.Array.from_buffers(
        pa.binary(8 * len(fields)), len(values), [None, pa.py_buffer(values)]
    )
    group_ids = arrays.to_numpy(packed_keys.dictionary_encode().indices).astype(
        np.int64
    )
    return group_ids, np.flatnonzero(
        np.diff(np.maximum.accumulate(group_ids), prepend=-1)
    )


def _find_duplicate_key_indices(records: np.ndarray) -> np.ndarray:
    """Return the indices of records that share a key with another record and are not yet hits."""
    indexed_keys = np.sort(
        records["key"].astype(np.uint64) << 32
        | np.arange(len(records), dtype=np.uint64)
    )
    same_key = np.pad((indexed_keys[1:] ^ indexed_keys[:-1]) >> 32 == 0, 1)
    indices = (
        indexed_keys[(same_key[1:] | same_key[:-1])[: len(indexed_keys)]] & 0xFFFFFFFF
    ).astype(np.intp)
    return indices[records["role"][indices] != _HIT]


def _coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any ``[start, end)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


@dataclass(frozen=True)
class _DuplicateWindowSearch:
    """Executor-side steps of the duplicate window search."""

    window: int
    buckets: BucketPartitioner

    @property
    def block(self) -> int:
        """The largest block size, in words, for which every window contains an aligned block."""
        return (self.window + 1) // 2

    def _records(
        self,
        dtype: np.dtype,
        chunk: pa.RecordBatch,
        words: Words,
        starts: np.ndarray,
        hashes: np.ndarray,
    ) -> np.ndarray:
        """Build one record per n-gram from its starting word index and its hash."""
        records = np.zeros(len(starts), dtype)
        doc_idx = arrays.parent_indices(words.counts)[starts]
        records["bucket"], records["key"] = (
            hashes >> 32
        ) * self.buckets.count >> 32, hashes
        records["place"] = starts - arrays.starts(words.counts)[doc_idx]
        for name in {"doc_id", "digest"}.intersection(dtype.names):
            records[name] = arrays.to_numpy(chunk[name])[doc_idx]
        return records

    def _settle(self, records: np.ndarray, hit_idx: np.ndarray) -> None:
        """Mark records as hits in place and re-bucket them by document id, since they need no further matching."""
        records["role"][hit_idx] = _HIT
        records["bucket"][hit_idx] = (
            mix64(records["doc_id"][hit_idx].view(np.uint64)) % self.buckets.count
        )

    def _marks(self, records: np.ndarray) -> pa.RecordBatch:
        hits = records[records["role"] == _HIT]
        marks = np.zeros(len(hits), _MARK_DTYPE)
        for name in set(_MARK_DTYPE.names).intersection(records.dtype.names):
            marks[name] = hits[name]
        return self.buckets.pack(marks)

    def _windows_in_ranges(self, chunk: pa.RecordBatch, words: Words) -> np.ndarray:
        """Return the word indices at which a window starts within each row's ``firsts`` to ``lasts`` ranges."""
        doc_idx = arrays.parent_indices(arrays.list_lengths(chunk["firsts"]))
        ends = np.minimum(
            arrays.flat(chunk["lasts"]) + 1,
            np.maximum(words.counts[doc_idx] - self.window + 1, 0),
        )
        starts = np.clip(arrays.flat(chunk["firsts"]), 0, ends)
        doc_offsets = arrays.starts(words.counts)[doc_idx]
        return np.flatnonzero(
            _coverage_mask(len(words.starts), doc_offsets + starts, doc_offsets + ends)
        )

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a probe for every block-length n-gram. The block-aligned probes form the index."""
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words = Words.of(chunk["text"])
            starts = np.flatnonzero(
                (words.room() >= self.block)
                & np.repeat(words.counts >= self.window, words.counts)
            )
            probes = self._records(
                _PROBE_DTYPE,
                chunk,
                words,
                starts,
                rolling_hash(words.hashes(), self.block)[starts],
            )
            probes["role"] = np.where(probes["place"] % self.block, _OPEN, _BLOCK)
            yield self.buckets.pack(self.combine_probes(probes))

    def combine_probes(self, probes: np.ndarray) -> np.ndarray:
        """Treat all probes that share a hash as hits, and append one representative per group for further matching."""
        duplicate_idx = _find_duplicate_key_indices(probes)
        group_ids, first_idx = _factorize_records(
            probes[duplicate_idx], "bucket", "key"
        )
        representatives = probes[duplicate_idx[first_idx]]
        has_duplicates = np.bincount(group_ids) > 1
        representatives["role"][
            group_ids[probes["role"][duplicate_idx] == _BLOCK]
        ] = _BLOCK
        self._settle(probes, duplicate_idx[has_duplicates[group_ids]])
        return np.concatenate(
            [probes.view(np.uint8), representatives[has_duplicates].view(np.uint8)]
        ).view(_PROBE_DTYPE)

    def match_probes(self, probes: np.ndarray) -> pa.RecordBatch:
        """Mark each matched index block and the probes that match it."""
        duplicate_idx = _find_duplicate_key_indices(probes)
        group_ids, _ = _factorize_records(probes[duplicate_idx], "key")
        has_block = np.bincount(group_ids, probes["role"][duplicate_idx] == _BLOCK) > 0
        self._settle(probes, duplicate_idx[has_block[group_ids]])
        return self._marks(probes)

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit the candidate windows around each document's hits."""
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            words = Words.of(chunk["text"])
            starts, hashes = self._windows_in_ranges(chunk, words), words.hashes()
            keys, checksums = (
                rolling_hash(hashes, self.window, base)[starts]
                for base in ROLLING_BASES
            )
            windows = self._records(_WINDOW_DTYPE, chunk, words, starts, keys)
            windows["check"] = checksums
            yield self.buckets.pack(self.combine_windows(windows))

    def combine_windows(self, windows: np.ndarray) -> np.ndarray:
        """Among identical windows, mark those in later documents as hits and deduplicate those in the earliest."""
        duplicate_idx = _find_duplicate_key_indices(windows)
        duplicate_idx = duplicate_idx[
            np.argsort(windows["doc_id"][duplicate_idx], kind="stable")
        ]
        candidates = windows[duplicate_idx]
        group_ids, first_idx = _factorize_records(candidates, "bucket", "key", "check")
        earliest = first_idx[group_ids]
        is_later = candidates["doc_id"] > candidates["doc_id"][earliest]
        self._settle(windows, duplicate_idx[is_later])
        is_redundant = (
            ~is_later
            & (candidates["digest"] == candidates["digest"][earliest])
            & (earliest != np.arange(len(candidates)))
        )
        return np.delete(windows, duplicate_idx[is_redundant])

    def match_windows(self, windows: np.ndarray) -> pa.RecordBatch:
        """Mark each window that also appears in an earlier document."""
        return self._marks(self.combine_windows(windows))

    def _removed_words(self, chunk: pa.RecordBatch, words: Words) -> np.ndarray:
        """Return a mask of the words in marked windows, including other copies of those windows in the same text."""
        marked_starts = self._windows_in_ranges(chunk, words)
        doc_idx = arrays.parent_indices(words.counts)
        in_marked_doc = np.repeat(
            arrays.list_lengths(chunk["firsts"]) > 0, words.counts
        )
        hashes = np.zeros(len(doc_idx), np.uint64)
        hashes[in_marked_doc] = rolling_hash(
            words.hashes(in_marked_doc), self.window
        ) + doc_idx[in_marked_doc].view(np.uint64)
        window_starts = np.flatnonzero(in_marked_doc & (words.room() >= self.window))
        window_starts = window_starts[
            arrays.to_numpy(
                pc.is_in(hashes[window_starts], pa.array(hashes[marked_starts]))
            )
        ]
        return _coverage_mask(len(doc_idx), window_starts, window_starts + self.window)

    def cut(self, chunk: pa.RecordBatch, single_spaces: bool) -> pa.RecordBatch:
        """Merge duplicate windows into maximal repeats and remove each one along with its trailing whitespace."""
        words = Words.of(chunk["text"])
        is_removed = self._removed_words(chunk, words)
        doc_idx = arrays.parent_indices(words.counts)
        same_run = np.pad(
            is_removed[1:] & is_removed[:-1] & (doc_idx[1:] == doc_idx[:-1]), 1
        )[: len(doc_idx) + 1]
        first_idx = np.flatnonzero(is_removed & ~same_run[:-1])
        last_idx = np.flatnonzero(is_removed & ~same_run[1:])
        repeat_doc_idx = doc_idx[first_idx]
        repeat_lengths = last_idx + 1 - first_idx
        n_repeats = np.bincount(repeat_doc_idx, minlength=len(chunk))
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[last_idx + 1],
            words.bounds[repeat_doc_idx + 1] - 1,
        )
        cuts_by_doc = np.split(
            np.column_stack([words.starts[first_idx], byte_ends]).ravel(),
            2 * np.cumsum(n_repeats),
        )
        texts = []
        for (doc_start, doc_end), cut_offsets in zip(
            pairwise(words.bounds), cuts_by_doc
        ):
            bounds = [doc_start, *cut_offsets, doc_end - 1]
            remaining_text = b"".join(
                words.data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            )
            texts.append(
                b" ".join(remaining_text.split()) if single_spaces else remaining_text
            )

        repeat_starts = first_idx - arrays.starts(words.counts)[repeat_doc_idx]
        repeats = pa.StructArray.from_arrays(
            [repeat_starts, repeat_lengths], ["start", "length"]
        )
        n_removed = np.bincount(repeat_doc_idx, repeat_lengths, len(chunk)).astype(
            np.int64
        )
        columns = [
            chunk["doc_id"],
            words.counts,
            n_removed,
            arrays.to_lists(repeats, n_repeats),
            texts,
        ]
        return pa.record_batch(
            columns, ["doc_id", "n_words", "n_removed", "repeats", "text"]
        )


def _marks_to_ranges(
    marks: DataFrame, buckets: BucketPartitioner, lookback: int
) -> DataFrame:
    """Return each document's ranges of word positions that are marked or at most ``lookback`` words before a mark."""

    def merge_ranges(records: np.ndarray) -> pa.RecordBatch:
        group_ids, first_idx = _factorize_records(records, "doc_id", "digest")
        packed_positions = np.sort(group_ids << 32 | records["place"])
        is_range_start = np.diff(packed_positions, prepend=-2 - lookback) > lookback + 1
        starts = packed_positions[is_range_start]
        ends = packed_positions[np.roll(is_range_start, -1)]
        n_ranges = np.bincount(starts >> 32)
        key_columns = [records[name][first_idx] for name in ("doc_id", "digest")]
        bounds = [
            arrays.to_lists(positions.astype(np.int32), n_ranges)
            for positions in (starts - lookback, ends)
        ]
        return pa.record_batch(
            [*key_columns, *bounds], ["doc_id", "digest", "firsts", "lasts"]
        )

    return stage(buckets.deliver(marks, _MARK_DTYPE, merge_ranges, _RANGE_SCHEMA))


def _broadcast_ranges_if_small(ranges: DataFrame) -> DataFrame:
    return broadcast_if_small(ranges, 64 + 8 * size("firsts"))


def _join_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Inner-join texts to ranges on ``doc_id``. A broadcast join preserves row order; otherwise rows are sorted."""
    hinted_ranges = _broadcast_ranges_if_small(ranges)
    joined = texts.join(hinted_ranges.drop("digest"), "doc_id")
    return (
        joined.sortWithinPartitions(*_TEXT_KEY) if hinted_ranges is ranges else joined
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    single_spaces: bool = False,
    buckets: BucketPartitioner | None = None,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also appears in a document with a smaller id.

    Words are split on whitespace without normalization, and windows are matched against the original input. Returns
    one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats`` (``start`` and
    ``length`` in words) and the remaining ``text``. Whitespace is preserved unless ``single_spaces`` is set.

    Null texts are treated as empty, and texts shorter than a window lose no words. A text is not deduplicated against
    itself or other rows with the same id. Rows with a null id cannot be ordered, so they are excluded from matching.
    By default ``buckets`` is sized from the corpus; it never affects the result.

    ``docs`` is scanned several times and must have a deterministic row order. Materialize it first if it is shuffled.
    """
    require(window_words > 0, "window_words must be positive")
    texts = repartition_if_small(
        docs.select(doc_id(), text_bytes()).withColumn("digest", F.hash("text")),
        _TEXT_KEY,
    )
    if buckets is None:
        spark = docs.sparkSession
        n_bytes = docs.agg(F.sum(F.length(text_bytes()))).first()[0] or 0
        n_buckets = max(
            math.ceil(n_bytes / _BUCKET_BYTES), spark.sparkContext.defaultParallelism
        )
        buckets = BucketPartitioner(n_buckets, task_count(spark, n_bytes))
    search = _DuplicateWindowSearch(window_words, buckets)

    probes = (
        texts.dropna(subset="doc_id")
        .drop("digest")
        .mapInArrow(search.probe, PACKET_SCHEMA)
    )
    hits = buckets.deliver(
        probes, _PROBE_DTYPE, search.match_probes, PACKET_SCHEMA, search.combine_probes
    )
    candidate_ranges = _marks_to_ranges(hits, buckets, window_words - search.block)

    windows = _join_ranges(texts, candidate_ranges).mapInArrow(
        search.extend, PACKET_SCHEMA
    )
    window_hits = buckets.deliver(
        windows,
        _WINDOW_DTYPE,
        search.match_windows,
        PACKET_SCHEMA,
        search.combine_windows,
    )
    duplicate_ranges = _broadcast_ranges_if_small(
        _marks_to_ranges(window_hits, buckets, 0)
    )

    deduplicated = texts.join(duplicate_ranges, _TEXT_KEY, "left").mapInArrow(
        lambda batches: (
            search.cut(chunk, single_spaces) for chunk in iter_text_chunks(batches)
        ),
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "repeats array<struct<start: bigint, length: bigint>>, text binary",
    )
    return deduplicated.withColumn("text", col("text").cast("string"))
