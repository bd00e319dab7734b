"""Near-duplicate text detection with SimHash (Charikar, 2002) and pivot distance tables (Micó et al., 1994).

The pivot table holds the Hamming distances from each fingerprint to a set of reference fingerprints (pivots). By the
triangle inequality, the largest difference between two fingerprints' pivot distances is a lower bound on their own
distance. This bound prunes pairs, and the remaining candidates are verified exactly.

The same table is used for blocking, so most pairs are never compared. Pivots are grouped into families whose members
differ only within one band of bits. If two fingerprints match on that band, their distances increase and decrease in
the same pattern across the family. Near duplicates match on all but a few bands, so they share at least one cell: a
bucket of fingerprints with the same patterns for some combination of families.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode_outer,
    isnull,
    lower,
    lpad,
    size,
    struct,
)

from reelrank.kernels import arrays
from reelrank.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge,
    build_star_edges,
)
from reelrank.llm.corpus import (
    DOC_KEY_SCHEMA,
    doc_key,
    select_distinct_documents,
    repartition_if_small,
    text_bytes,
    exclude_documents,
)
from reelrank.llm.tiles import SLICE_ROWS, group_into_tiles
from reelrank.llm.words import mix64, iter_text_chunks
from reelrank.operators.joins import join_by_id
from reelrank.settings import require
from reelrank.sources.scratch import stage

_BITS = 64
_HASH_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
# Above this many unrelated fingerprints per cell, it is cheaper to assign each fingerprint to more, smaller cells.
_TARGET_CELL_SIZE = 128
_MEMBERS_PER_CHUNK = 1 << 14


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash. A bit is set if it is set in more than half of the text's shingle hashes."""
    shingle_counts = []

    def iter_shingles(text: bytes) -> Iterator[bytes]:
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingle_counts.append(len(words) - shingle_size + bool(words))
        return map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )

    shingles = chain.from_iterable(map(iter_shingles, texts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bin_offsets = arrays.parent_indices(shingle_counts) * 256
    n_bins = len(texts) * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=n_bins)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(
            2 * votes > np.array(shingle_counts)[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the document key ``doc`` and the 64-bit SimHash ``fingerprint`` for each row.

    Texts are lowercased (ASCII only) and split on whitespace, and their shingles are hashed with XXH64. A text
    shorter than ``shingle_words`` forms a single shingle, and a text with no words gets fingerprint 0.
    """
    require(shingle_words > 0, "shingle_words must be positive")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            fingerprints = _compute_fingerprints(
                chunk["text"].to_pylist(), shingle_words
            )
            yield pa.record_batch({"doc": chunk["doc"], "fingerprint": fingerprints})

    return repartition_if_small(docs.select(doc_key(), text_bytes())).mapInArrow(
        fingerprint_batches, f"{DOC_KEY_SCHEMA}, fingerprint bigint"
    )


@dataclass(frozen=True)
class PivotTable:
    """Pivot families, one per band. Fingerprints within ``max_distance`` bits differ in at most that many bands."""

    families: tuple[np.ndarray, ...]
    max_distance: int

    @classmethod
    def sized(cls, n_fingerprints: int, max_distance: int) -> PivotTable:
        """Build a table with enough families to keep cells small. The family count does not affect the matches."""
        n_bands = max_distance + 1
        while n_fingerprints > _TARGET_CELL_SIZE * 2 ** (
            _BITS * (1 - max_distance / n_bands)
        ):
            n_bands += 1
        bands = np.array_split(
            np.uint64(1) << np.arange(_BITS, dtype=np.uint64), n_bands
        )
        base_pivots = mix64(np.arange(n_bands, dtype=np.uint64) + 1)
        families = (
            np.bitwise_xor.accumulate(np.append(pivot, band))
            for pivot, band in zip(base_pivots, bands)
        )
        return cls(tuple(families), max_distance)

    def distances(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        """Return one Hamming distance matrix of shape (n_pivots, n_fingerprints) per family."""
        return [
            np.bitwise_count(pivots[:, None] ^ fingerprints.view(np.uint64))
            for pivots in self.families
        ]

    def cells(self, fingerprint: Column) -> Column:
        """Return a fingerprint's cell ids: for each combination of families, a hash of where its distances increase."""

        @arrow_udf("array<bigint>")
        def compute_cell_ids(fingerprints: pa.Array) -> pa.Array:
            increase_masks = [
                matrix[1:] > matrix[:-1]
                for matrix in self.distances(arrays.to_numpy(fingerprints))
            ]
            patterns = [
                (np.uint64(1) << np.arange(len(mask), dtype=np.uint64)) @ mask
                for mask in increase_masks
            ]
            band_hashes = [
                mix64(mix64(pattern) + band_idx)
                for band_idx, pattern in enumerate(patterns)
            ]
            band_combinations = combinations(
                band_hashes, len(band_hashes) - self.max_distance
            )
            return arrays.to_vectors(
                np.column_stack([sum(hashes) for hashes in band_combinations]).view(
                    np.int64
                )
            )

        return compute_cell_ids(fingerprint)

    def link(self, cells: pa.Array) -> pa.RecordBatch:
        """Compare all pairs in each cell and return star edges connecting fingerprints within ``max_distance``."""
        members = arrays.flat(cells)
        cell_sizes = arrays.list_lengths(cells)
        pivot_distances = np.vstack(self.distances(members)).view(np.int8)
        n_remaining = (
            np.repeat(cell_sizes, cell_sizes) - arrays.positions_in_list(cell_sizes) - 1
        )
        nodes, node_idx = np.unique(members, return_inverse=True)
        labels = np.arange(len(nodes))
        for offset in range(1, cell_sizes.max()):
            lower_bounds = np.abs(
                pivot_distances[:, offset:] - pivot_distances[:, :-offset]
            ).max(axis=0)
            candidates = np.flatnonzero(
                (lower_bounds <= self.max_distance) & (n_remaining[:-offset] >= offset)
            )
            differing_bits = (members[candidates] ^ members[candidates + offset]).view(
                np.uint64
            )
            matches = candidates[np.bitwise_count(differing_bits) <= self.max_distance]
            labels = merge(labels, node_idx[matches], node_idx[matches + offset])
        return build_star_edges(nodes, labels)


def link_fingerprints(
    fingerprints: DataFrame, pivot_table: PivotTable, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return edges that form the same connected components as the full set of near-duplicate pairs.

    The input must be materialized and unique on ``fingerprint``. The output is materialized too: a retried task may
    emit different but equivalent edges, and mixing partial output from two attempts could split a component.
    """

    def link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.configure_allocator()
        for batch in batches:
            size_classes = np.frexp(arrays.list_lengths(batch["members"]))[1]
            for exponent in np.unique(size_classes):
                cell_group = batch["members"].filter(size_classes == exponent)
                yield from map(
                    pivot_table.link,
                    arrays.chunks(
                        cell_group, max(1, _MEMBERS_PER_CHUNK >> int(exponent))
                    ),
                )

    postings = fingerprints.select(
        "fingerprint",
        explode_outer(pivot_table.cells(col("fingerprint"))).alias("list_id"),
    )
    cells = group_into_tiles(postings, col("fingerprint"), slice_rows).agg(
        collect_list("fingerprint").alias("members")
    )
    return stage(
        cells.filter(size("members") > 1)
        .select("members")
        .mapInArrow(link_cells, EDGE_SCHEMA)
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, slice_rows: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and ``first``, the key with the smallest id in its cluster."""
    require(0 <= max_distance <= 16, "max_distance must lie between 0 and 16")
    fingerprints = stage(fingerprint_documents(docs, shingle_words))
    sort_key = struct(isnull("doc.doc_id").alias("unnumbered"), "doc")
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    edges = link_fingerprints(
        distinct, PivotTable.sized(distinct.count(), max_distance), slice_rows
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    clustered = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    canonical_docs = clustered.groupBy("root").agg(F.min("rank")["doc"].alias("first"))
    members = join_by_id(fingerprints, roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return join_by_id(members, canonical_docs, "root").drop("root")


def find_near_duplicate_texts(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Cluster documents transitively by fingerprints that differ in at most ``max_distance`` bits. No pair is missed.

    Returns one row per input row with ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the smallest
    id in the cluster) and ``kept`` (whether the row is that document). Null and blank texts get fingerprint 0,
    which is matched like any other. Null ids sort last, and duplicate rows get identical results.
    """
    return _cluster_documents(docs, shingle_words, max_distance, slice_rows).select(
        "doc.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        (col("doc") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicate_texts`` cluster, even if that row has exact duplicates."""
    flagged = stage(
        _cluster_documents(docs, shingle_words, max_distance, SLICE_ROWS).selectExpr(
            "doc", "doc = first AS kept"
        )
    )
    duplicate_keys = stage(
        flagged.filter("kept")
        .groupBy("doc")
        .count()
        .filter(col("count") > 1)
        .select("doc")
    )
    unique_docs = exclude_documents(
        docs, flagged.filter(~col("kept")).select("doc").union(duplicate_keys)
    )
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(select_distinct_documents(docs, duplicate_keys))
    )
