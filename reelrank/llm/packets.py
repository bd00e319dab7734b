"""Shuffle billions of small records in packets, because per-row overhead would be several times the record size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from reelrank.llm.words import iter_text_chunks

PACKET_SCHEMA = "address int, packet binary"

_RELAY_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class BucketPartitioner:
    """Partitions the records of a NumPy structured array by their ``bucket`` field.

    Each map task writes to at most ``fan_out`` destinations to avoid small packets. With more buckets than that,
    records are shuffled twice: first by bucket range, then by bucket.
    """

    count: int
    n_tasks: int
    fan_out: int = 1 << 14

    @property
    def _range_size(self) -> int:
        return math.ceil(self.count / self.fan_out)

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Serialise records into packets for the first shuffle."""
        return _pack(records, records["bucket"] // self._range_size)

    def deliver(
        self,
        packets: DataFrame,
        record_dtype: np.dtype,
        reduce_fn: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
        combine: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Apply ``reduce_fn`` to each bucket's records. ``combine`` may pre-aggregate any subset between shuffles.

        After an executor loss, some reducers have read a task's first attempt while others read its retry.
        Both attempts must produce identical packets, so each stage sorts its input.
        """

        def repack_by_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches, _RELAY_CHUNK_BYTES, "packet"):
                records = combine(_unpack(chunk["packet"], record_dtype))
                yield _pack(records, records["bucket"])

        def reduce_bucket(bucket: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [reduce_fn(_unpack(bucket["packet"].sort(), record_dtype))]
            )

        if self._range_size > 1:
            n_salts = math.ceil(self.n_tasks / self.fan_out)
            partition_id = col("address") * n_salts + pmod(
                F.hash("packet"), lit(n_salts)
            )
            by_range = packets.repartitionById(
                self.n_tasks, partition_id
            ).sortWithinPartitions("address", "packet")
            packets = by_range.mapInArrow(repack_by_bucket, PACKET_SCHEMA)
        by_bucket = packets.repartitionById(min(self.n_tasks, self.count), "address")
        return by_bucket.groupBy("address").applyInArrow(reduce_bucket, schema)


def _pack(records: np.ndarray, addresses: np.ndarray) -> pa.RecordBatch:
    """Compress records into one packet per address, transposing their bytes first for better compression."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    addresses = addresses[order]
    rows = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    starts = np.flatnonzero(np.diff(addresses, prepend=-1))
    compressor = zstandard.ZstdCompressor(level=1)
    packets = [
        compressor.compress(rows[start:end].T.copy())
        for start, end in pairwise([*starts, len(rows)])
    ]
    return pa.record_batch(
        {
            "address": addresses[starts].astype(np.int32),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _unpack(packets: pa.Array, record_dtype: np.dtype) -> np.ndarray:
    payloads = packets.to_pylist()
    counts = [
        zstandard.frame_content_size(packet) // record_dtype.itemsize
        for packet in payloads
    ]
    rows = np.empty((sum(counts), record_dtype.itemsize), np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    for packet, packet_rows in zip(payloads, np.split(rows, np.cumsum(counts))):
        packet_rows.T[:] = np.frombuffer(
            decompressor.decompress(packet), np.uint8
        ).reshape(record_dtype.itemsize, -1)
    return rows.reshape(-1).view(record_dtype)
