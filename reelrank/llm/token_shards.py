"""Store a corpus as a single stream of token ids in grammar-compressed shards that support random access.

The output directory contains two Parquet tables. ``shards`` has one row per shard: the ``part`` that wrote it, its
token ``offset`` within that part, its document ids and lengths, and its serialized ``Grammar`` arrays. ``parts``
holds each part's start position in the stream. It is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_block_start,
    input_file_name,
    length,
    lit,
)

from reelrank.kernels import arrays
from reelrank.llm.corpus import doc_id, valid_utf8_text
from reelrank.llm.grammar import Grammar
from reelrank.llm.tokenizing import TextEncoder
from reelrank.llm.words import iter_text_chunks
from reelrank.operators.joins import broadcast_if_small
from reelrank.settings import require
from reelrank.sources.storage import read_committed_table

_GRAMMAR_FIELDS = [field.name for field in fields(Grammar)]
_INDEX_SCHEMA = "part string, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>"
_SHARD_SCHEMA = ", ".join(
    [_INDEX_SCHEMA, *(f"{name} binary" for name in _GRAMMAR_FIELDS)]
)
# Each row is a whole shard, so check the size after every row. Otherwise a row group would hold 100 shards.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def _with_input_split(docs: DataFrame) -> DataFrame:
    """Select each row's id and text with an ``origin`` column that identifies its input file split.

    Spark orders input files by size, so file names are needed to restore the write order. Rows that were shuffled
    or derive from several tables have no single input file and are ordered by partition only.
    """
    input_split = format_string("%s %020d", input_file_name(), input_file_block_start())
    try:
        return docs.select(input_split.alias("origin"), doc_id(), valid_utf8_text())
    except AnalysisException:
        return docs.select(lit("").alias("origin"), doc_id(), valid_utf8_text())


@dataclass(frozen=True)
class TokenShards:
    """A fully written directory of token shards."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        eos_id: int,
        shard_bytes: int = 4 << 20,
        rounds: int = 4,
    ) -> TokenShards:
        """Tokenize each full text, append ``eos_id``, and write the token ids in row order to a new directory.

        Each shard holds whole documents totaling about ``shard_bytes`` of text, compressed with ``rounds`` rounds of
        Re-Pair. Documents are not shuffled. A null or empty text produces only ``eos_id``, invalid UTF-8 becomes the
        replacement character, and duplicate rows are preserved.
        """
        require(
            eos_id >= 0 and shard_bytes > 0,
            "end_id must not be negative, and shard_bytes must be positive",
        )
        spark = docs.sparkSession
        encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = Counter()
            for chunk in iter_text_chunks(batches, shard_bytes):
                for start, end in pairwise(
                    [0, *pc.run_end_encode(chunk["origin"]).run_ends.to_pylist()]
                ):
                    rows = chunk.slice(start, end - start)
                    part = f"{rows['origin'][0].as_py()} {TaskContext.get().partitionId():010}"
                    ids, lengths = encoder.value.encode(rows["text"])
                    ids = np.insert(ids, np.cumsum(lengths), eos_id)
                    doc_metadata = {
                        "doc_ids": rows["doc_id"],
                        "doc_lengths": lengths.astype(np.int64) + 1,
                    }
                    yield pa.record_batch(
                        {
                            "part": [part],
                            "offset": [tokens_written[part]],
                            "n_tokens": [len(ids)],
                        }
                        | {
                            name: arrays.to_lists(values, [len(rows)])
                            for name, values in doc_metadata.items()
                        }
                        | {
                            name: [content]
                            for name, content in Grammar.of(ids, rounds)
                            .to_bytes()
                            .items()
                        }
                    )
                    tokens_written[part] += len(ids)

        _with_input_split(docs).mapInArrow(encode, _SHARD_SCHEMA).write.options(
            **_FILE_OPTIONS
        ).parquet(f"{folder}/shards")
        part_sizes = (
            read_committed_table(spark, f"{folder}/shards", _SHARD_SCHEMA)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("size"))
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_sizes.withColumn("part_start", part_start).write.parquet(f"{folder}/parts")
        return cls(spark, folder)

    def _shards(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Return the shards that overlap ``[start, stop)``, with each shard's stream offset in a ``start`` column."""
        shards = read_committed_table(
            self.spark, f"{self.folder}/shards", _SHARD_SCHEMA
        )
        parts = read_committed_table(
            self.spark,
            f"{self.folder}/parts",
            "part string, size bigint, part_start bigint",
        )
        if stop is not None:
            parts = parts.filter(
                (col("part_start") < stop) & (col("part_start") + col("size") > start)
            )
            shards = shards.filter(
                col("part").between(*parts.agg(F.min("part"), F.max("part")).first())
            )
        with_offsets = shards.join(broadcast_if_small(parts, length("part")), "part")
        with_offsets = with_offsets.withColumn(
            "start", col("part_start") + col("offset")
        )
        with_offsets = with_offsets.filter(col("start") + col("n_tokens") > start)
        return (
            with_offsets if stop is None else with_offsets.filter(col("start") < stop)
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                lengths = np.array(shard["doc_lengths"], np.int64)
                ids = Grammar.from_bytes(shard).expand(0, lengths.sum())
                offsets = np.append(0, np.cumsum(lengths))
                buffers = [
                    None,
                    *map(
                        pa.py_buffer, ((offsets * ids.itemsize).astype(np.int32), ids)
                    ),
                ]
                columns = [
                    pa.array(shard["doc_ids"], pa.int64()),
                    shard["start"] + offsets[:-1],
                    lengths,
                ]
                packed_ids = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
                yield pa.record_batch(
                    [*columns, packed_ids], ["doc_id", "start", "n_tokens", "ids"]
                )

        shards = self._shards().select(
            "start", "doc_ids", "doc_lengths", *_GRAMMAR_FIELDS
        )
        return shards.mapInArrow(
            decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the token ``ids`` in ``[start, stop)`` as one row per shard, each with its ``start`` position."""
        require(0 <= start <= stop, "start must lie between 0 and stop")

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                slice_start = max(start, shard["start"])
                ids = Grammar.from_bytes(shard).expand(
                    slice_start - shard["start"], stop - shard["start"]
                )
                yield pa.record_batch(
                    {
                        "start": [slice_start],
                        "ids": arrays.to_lists(ids.astype(np.int64), [len(ids)]),
                    }
                )

        shards = self._shards(start, stop).select("start", *_GRAMMAR_FIELDS)
        return shards.mapInArrow(decode, "start bigint, ids array<bigint>")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.to_pylist()[0] for batch in batches for row in arrays.chunks(batch, 1))
