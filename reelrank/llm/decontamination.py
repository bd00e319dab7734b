"""Benchmark decontamination using a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of shingles, sorted by ascending corpus frequency. A document span missing at
most k of them must contain one of the k + 1 rarest, so these form the prefix; an exact match needs only the rarest.
Document shingles are joined to the prefix tokens, candidates are pruned by length and position filters, and
containment is verified against the actual words.

Both sides of the join can be large. Only bounded-size Bloom filters are broadcast, to drop shingles before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    contains,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from reelrank.kernels import arrays
from reelrank.llm.corpus import (
    DOC_KEY_SCHEMA,
    doc_key,
    repartition_if_small,
    text_bytes,
    exclude_documents,
)
from reelrank.llm.words import LOWER_ALPHANUMERIC, Words, rolling_hash, iter_text_chunks
from reelrank.operators.joins import join_by_id
from reelrank.settings import require
from reelrank.sources.scratch import stage

_SHINGLE_WORDS = 3
_BITS_PER_TOKEN = 128
_MAX_SLOT_BITS = 28


@dataclass(frozen=True)
class ContaminationRule:
    """Matching criteria. A window is ``window_words`` consecutive words of an item, or the whole item if shorter.

    By default, a window must match exactly. Set ``containment`` to also detect edited copies: a window then matches
    any span of equal length that contains at least that fraction of its three-word shingles.
    A document is contaminated if matches cover at least ``1 / one_in`` of its words.
    """

    window_words: int = 13
    one_in: int = 20
    containment: float | None = None

    def __post_init__(self) -> None:
        require(
            min(self.window_words, self.one_in) > 0,
            "window_words and one_in must be positive",
        )
        require(
            self.containment is None or 0 < self.containment <= 1,
            "containment must lie in (0, 1]",
        )

    def required(self, n_shingles: Column) -> Column:
        """Return the minimum number of a window's shingles that a match must contain."""
        return ceil(F.round(n_shingles * (self.containment or 1.0), 9)).cast("int")


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter over tokens (hashed shingles) of the given ``sizes``, with a low false positive rate.

    Each token sets two bits, one derived from each 32-bit half.
    """

    bitmap: np.ndarray
    slot_bits: int
    sizes: Sequence[int]

    @classmethod
    def broadcast(cls, tokens: DataFrame) -> Broadcast[_BloomFilter]:
        shingle_size = least(F.size("words"), lit(_SHINGLE_WORDS))
        n_tokens, sizes = tokens.agg(count("*"), collect_set(shingle_size)).first()
        slot_bits = min(((n_tokens + 1) * _BITS_PER_TOKEN).bit_length(), _MAX_SLOT_BITS)
        slot_exprs = (
            shiftrightunsigned(shiftleft("token", shift), 64 - slot_bits)
            for shift in (0, 32)
        )
        slots = tokens.select(explode(array(*slot_exprs)).alias("slot"))
        bitmasks = (
            slots.groupBy(shiftright("slot", 6))
            .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))"))
            .toArrow()
        )
        bitmap = np.zeros(1 << slot_bits - 6, "<i8")
        np.put(bitmap, *map(arrays.to_numpy, bitmasks.columns))
        return tokens.sparkSession.sparkContext.broadcast(
            cls(bitmap.view(np.uint8), slot_bits, sizes)
        )

    def _passing(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> 64 - self.slot_bits).view(np.int64)
        return np.flatnonzero(
            self.bitmap[slots >> 3] >> (slots.astype(np.uint8) & 7) & 1
        )

    def sift(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (size, start word indices, tokens) for the shingles that pass the filter, skipping sizes with none."""
        hashes = words.hashes()
        text_ends = np.cumsum(words.counts)
        for size in self.sizes:
            tokens = rolling_hash(hashes, size)
            starts = self._passing(tokens)
            starts = starts[self._passing(tokens[starts] << 32)]
            starts = starts[
                starts + size
                <= text_ends[np.searchsorted(text_ends, starts, side="right")]
            ]
            if len(starts):
                yield size, starts, tokens[starts].view(np.int64)


def _words(chunk: pa.RecordBatch) -> Words:
    return Words.of(chunk["text"], LOWER_ALPHANUMERIC, lower=True)


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts, lengths) + arrays.positions_in_list(lengths)


def _build_benchmark_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per shingle of each distinct window: ``item_id``, window ``words``, ``offset`` and ``token``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _words(chunk)
            item_idx = arrays.parent_indices(words.counts)
            strings = words.strings()
            hashes = words.hashes()
            lengths = np.minimum(words.counts, window_words)[item_idx]
            for size in range(1, _SHINGLE_WORDS + 1):
                starts = np.flatnonzero(
                    (words.room() >= lengths)
                    & (np.minimum(lengths, _SHINGLE_WORDS) == size)
                )
                n_words = lengths[starts]
                n_shingles = lengths[starts] - size + 1
                windows = arrays.to_lists(
                    strings.take(_expand_ranges(starts, n_words)), n_words
                )
                tokens = arrays.to_lists(
                    rolling_hash(hashes, size)[_expand_ranges(starts, n_shingles)].view(
                        np.int64
                    ),
                    n_shingles,
                )
                item_ids = chunk["item_id"].take(item_idx[starts])
                yield pa.record_batch(
                    {"item_id": item_ids, "words": windows, "tokens": tokens}
                )

    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_bytes()
    )
    windows = stage(
        items.mapInArrow(
            extract_windows, "item_id string, words array<binary>, tokens array<bigint>"
        ).distinct()
    )
    return windows.select(
        "item_id", "words", posexplode("tokens").alias("offset", "token")
    )


def _n_shingles() -> Column:
    """Return the number of shingles in a window's ``words``. A window shorter than a full shingle has one."""
    return greatest(F.size("words") - _SHINGLE_WORDS + 1, lit(1))


def _select_prefix_tokens(
    docs: DataFrame, shingles: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select each window's k + 1 rarest shingles by corpus frequency, where k is the number a match may omit."""
    bloom_filter = _BloomFilter.broadcast(shingles)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for _, _, tokens in bloom_filter.value.sift(_words(chunk)):
                yield pa.record_batch(
                    list(np.unique(tokens, return_counts=True)), ["token", "uses"]
                )

    partial_counts = repartition_if_small(docs.select(text_bytes())).mapInArrow(
        count_tokens, "token bigint, uses bigint"
    )
    shingle_counts = join_by_id(
        shingles,
        partial_counts.groupBy("token").agg(F.sum("uses").alias("uses")),
        "token",
        "left",
    )
    sorted_shingles = sort_array(
        collect_list(struct(zeroifnull("uses").alias("uses"), "token", "offset"))
    )
    windows = shingle_counts.groupBy("item_id", "words").agg(
        sorted_shingles.alias("shingles")
    )
    prefix = F.slice("shingles", 1, _n_shingles() - rule.required(_n_shingles()) + 1)
    return (
        windows.select("item_id", "words", inline(prefix))
        .filter(col("uses") > 0)
        .drop("uses")
    )


def _build_probes(docs: DataFrame, prefixes: DataFrame, window_words: int) -> DataFrame:
    """Return candidate prefix shingles with their word offsets in the document (``place``) and ``context`` (``lead``).

    Each input row also produces one row with only ``doc`` and ``n_words`` populated.
    """
    bloom_filter = _BloomFilter.broadcast(prefixes)
    column_names = ["doc", "n_words", "token", "place", "lead", "context"]

    def extract_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _words(chunk)
            null_columns = [
                pa.nulls(len(chunk), dtype)
                for dtype in (*[pa.int64()] * 3, pa.list_(pa.binary()))
            ]
            yield pa.record_batch(
                [chunk["doc"], words.counts, *null_columns], column_names
            )
            for size, starts, tokens in bloom_filter.value.sift(words):
                doc_idx = np.searchsorted(np.cumsum(words.counts), starts, side="right")
                doc_offset = starts - arrays.starts(words.counts)[doc_idx]
                n_words = words.counts[doc_idx]
                max_window_words = window_words if size == _SHINGLE_WORDS else size
                context_offset = np.minimum(doc_offset, max_window_words - size)
                lengths = context_offset + np.minimum(
                    n_words - doc_offset, max_window_words
                )
                context = arrays.to_lists(
                    words.strings().take(
                        _expand_ranges(starts - context_offset, lengths)
                    ),
                    lengths,
                )
                yield pa.record_batch(
                    [
                        chunk["doc"].take(doc_idx),
                        n_words,
                        tokens,
                        doc_offset,
                        context_offset,
                        context,
                    ],
                    column_names,
                )

    schema = f"{DOC_KEY_SCHEMA}, n_words bigint, token bigint, place bigint, lead bigint, context array<binary>"
    return repartition_if_small(docs.select(doc_key(), text_bytes())).mapInArrow(
        extract_probes, schema
    )


def _count_matching_shingles(span: Column) -> Column:
    """Count the shingles of a window's ``words`` that appear anywhere in ``span``."""

    def join_and_pad(words: Column) -> Column:
        return concat_ws(" ", lit(""), words.cast("array<string>"), lit(""))

    def contains_shingle(start: Column) -> Column:
        return contains(
            join_and_pad(span), join_and_pad(F.slice("words", start, _SHINGLE_WORDS))
        )

    return F.size(F.filter(sequence(lit(1), _n_shingles()), contains_shingle))


def _find_occurrences(
    probes: DataFrame, prefixes: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return every window match as ``doc``, ``item_id`` and the word range [``start``, ``end``).

    In an exact match, a token keeps its offset in the window. Fuzzy matching has to try every offset.
    """
    start = col("place") - col("offset")
    length = F.size("words")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    span = F.slice("context", (col("lead") - col("offset") + 1).cast("int"), length)
    candidates = probes.join(prefixes, "token")
    is_match = span == col("words")
    if rule.containment:
        candidates = candidates.withColumn(
            "offset", explode(sequence(lit(0), _n_shingles() - 1))
        )
        is_match = _count_matching_shingles(span) >= rule.required(_n_shingles())
    matches = candidates.filter(
        when(in_bounds & (col("offset") <= col("lead")), is_match)
    )
    return matches.select(
        "doc", "item_id", start.alias("start"), (start + length).alias("end")
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals, given independently sorted arrays of starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (get(ends, i - 1) < start)
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < get(starts, i + 1))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )


def _score_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    prefixes = stage(
        _select_prefix_tokens(
            docs, _build_benchmark_shingles(benchmark, rule.window_words), rule
        )
    )
    probes = stage(_build_probes(docs, prefixes, rule.window_words))
    ranges = collect_set(struct("start", "end"))
    matches_by_doc = (
        _find_occurrences(probes, prefixes, rule)
        .groupBy("doc")
        .agg(
            sort_array(ranges["start"]).alias("starts"),
            sort_array(ranges["end"]).alias("ends"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    spans = coalesce(_merge_spans(col("starts"), col("ends")), array())
    n_hit = aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span["length"]
    )
    doc_lengths = probes.filter(col("token").isNull()).select("doc", "n_words")
    return doc_lengths.join(matches_by_doc, "doc", "left").select(
        "doc",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (rule.one_in * n_hit >= col("n_words"))).alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Find all matches between the documents and windows of the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. For each input row, returns
    ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a match), the merged match ``spans``
    (``start`` and ``length`` in words), ``item_ids`` (sorted as strings) and ``contaminated``. Null text has no words,
    and text without words has no windows. Duplicate items count once and duplicate documents get identical results.
    Items with a null id count toward ``n_hit`` but are omitted from ``item_ids``.
    """
    scored = _score_contamination(docs, benchmark, rule)
    return scored.select("doc.doc_id", *scored.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all input columns."""
    return exclude_documents(
        docs, _score_contamination(docs, benchmark, rule).filter("contaminated")
    )
