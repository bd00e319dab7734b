"""Vector lookup by id, for tasks that need many vectors per row.

A sequence of vectors is fifty times the size of its ids, so rows store only ids. A table within the broadcast limit
is looked up inside the task. A larger table uses its compact encoding, if it has one. If that still exceeds the
limit, each partition receives one copy of every entry it references. Task code is the same in all cases.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property, partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from reelrank.kernels import arrays
from reelrank.operators.joins import with_join_hint, join_by_id
from reelrank.session import fits_broadcast, task_count
from reelrank.sources.scratch import stage

# Maps a column of id lists to a matrix with one vector per id, in flattened order.
VectorReader = Callable[[pa.Array], np.ndarray]
# Decodes a column of entries to one vector each. Nulls decode to the zero vector.
VectorDecoder = Callable[[pa.Array], np.ndarray]

# Approximate maximum size of one partition's entries, assuming no duplicate ids.
_BLOCK_BYTES = 32 << 20
# Bytes per entry for its id and column offset.
_ENTRY_OVERHEAD = 12


class CompactEncoding(NamedTuple):
    """A binary or string ``entry``, much smaller than its vector, that tasks decode losslessly with ``expand``."""

    entry: Column
    expand: VectorDecoder


def _sorted_vectors(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ids in ascending order and their vectors, with a zero vector appended."""
    table = table.sort_by("id")
    return arrays.to_numpy(table["id"]), np.vstack(
        [arrays.to_matrix(table["vector"], width), np.zeros(width)]
    )


def _sorted_entries(table: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Return ids in ascending order and their entries, with a null entry appended."""
    ids, entries = table.sort_by("id").columns
    return arrays.to_numpy(ids), pa.concat_arrays(
        [*entries.chunks, pa.nulls(1, entries.type)]
    )


def _decode_raw_vectors(width: int, vectors: pa.Array) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[arrays.to_numpy(vectors.is_valid())] = arrays.to_matrix(vectors, width)
    return matrix


def _make_reader(ids: np.ndarray, vectors: np.ndarray) -> VectorReader:
    return lambda id_lists: vectors[arrays.lookup_indices(ids, arrays.flat(id_lists))]


def _make_decoding_reader(
    ids: np.ndarray, entries: pa.Array, decode: VectorDecoder
) -> VectorReader:
    def read(id_lists: pa.Array) -> np.ndarray:
        unique_ids, inverse = np.unique(arrays.flat(id_lists), return_inverse=True)
        return decode(entries.take(arrays.lookup_indices(ids, unique_ids)))[inverse]

    return read


class VectorTable:
    """A lookup table with one vector per id. Missing ids map to the zero vector.

    An id's *entry* is the compact encoding of its vector, or the raw vector if there is no encoding.
    """

    def __init__(
        self,
        df: DataFrame,
        id_column: str,
        vector_column: str,
        width: int,
        encoding: CompactEncoding | None = None,
    ):
        self.width = width
        self.rows = df.select(
            col(id_column).alias("id"), col(vector_column).alias("vector")
        )
        entry, self.expand = encoding or (
            col(vector_column),
            partial(_decode_raw_vectors, width),
        )
        self._entries = df.select(col(id_column).alias("id"), entry.alias("entry"))
        self._entry_length = octet_length("entry") if encoding else lit(8 * width)

    @cached_property
    def count(self) -> int:
        """The number of vectors."""
        return self.rows.count()

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast limit."""
        return fits_broadcast(self.rows.sparkSession, self.count * (self.width + 1) * 8)

    @cached_property
    def broadcast(self) -> Broadcast:
        """A broadcast of a small table's sorted ids and their vectors, with a zero vector appended."""
        if not self.is_small:
            raise ValueError(f"{self.count} vectors are too many to broadcast")
        return self.rows.sparkSession.sparkContext.broadcast(
            _sorted_vectors(self.rows.toArrow(), self.width)
        )

    @cached_property
    def _staged(self) -> DataFrame:
        return stage(self._entries.dropna(subset="id"), lasting=True)

    @cached_property
    def entry_bytes(self) -> int:
        """The mean size of an entry in bytes, including its id."""
        return _ENTRY_OVERHEAD + math.ceil(
            self._staged.agg(avg(self._entry_length)).first()[0] or 0
        )

    @cached_property
    def _shared_entries(self) -> Broadcast:
        return self.rows.sparkSession.sparkContext.broadcast(
            _sorted_entries(self._staged.toArrow())
        )

    def shared_reader(self) -> Callable[[], VectorReader] | None:
        """Return a reader factory for tasks, or None if both the vectors and the entries exceed the broadcast limit."""
        if self.is_small:
            vectors = self.broadcast
            return lambda: _make_reader(*vectors.value)
        if not fits_broadcast(self.rows.sparkSession, self.count * self.entry_bytes):
            return None
        entries = self._shared_entries
        decode = self.expand
        return lambda: _make_decoding_reader(*entries.value, decode)

    def ready(self) -> VectorTable:
        """Broadcast or stage the table eagerly, so that this can overlap with other work."""
        self.shared_reader()
        return self

    def close(self) -> None:
        """Destroy the broadcasts, whose files otherwise remain until the session ends. No plan may still use them."""
        for name in ("broadcast", "_shared_entries"):
            if name in vars(self):
                vars(self).pop(name).destroy()

    def with_entries(
        self, df: DataFrame, join_key: str, output_column: str
    ) -> DataFrame:
        """Left join the entries on ``join_key`` as ``output_column``, which is null for unknown ids."""
        entries = with_join_hint(
            self._staged.toDF(join_key, output_column), self.count, self.entry_bytes
        )
        return join_by_id(df, entries, join_key, "left")

    def named_by(self, df: DataFrame, ids_column: str) -> DataFrame:
        """Return the ``id`` and ``entry`` of every distinct id that each ``block`` references in ``ids_column``."""
        n_tasks = task_count(df.sparkSession, self.count * self.entry_bytes)
        referenced_ids = (
            df.select("block", explode(ids_column).alias("id"))
            .distinct()
            .repartition(n_tasks, "id")
        )
        return referenced_ids.join(
            self._staged.repartition(n_tasks, "id").hint("shuffle_hash"), "id"
        )


class RowsWithVectors(NamedTuple):
    """Rows together with the data their tasks need for vector lookups.

    In a task, ``run(func, batches)`` takes one partition of ``rows`` and calls ``func(data_batches, *readers)``.
    """

    rows: DataFrame
    run: Callable[[Callable[..., Iterator], Iterable[pa.RecordBatch]], Iterator]


def attach_vectors(
    df: DataFrame,
    tables: Mapping[str, VectorTable],
    key: str,
    n_partitions: int | None = None,
) -> RowsWithVectors:
    """Co-locate rows with the vectors they reference. ``tables`` maps each id list column to its lookup table.

    With ``n_partitions``, ``block`` is each row's partition id, and partitions are sorted by the non-null ``key``.
    Otherwise rows are hash partitioned on the key, which only needs to distribute them evenly.
    """
    factories = {name: table.shared_reader() for name, table in tables.items()}
    decoders = {
        name: table.expand for name, table in tables.items() if not factories[name]
    }
    if not decoders:
        df = (
            df.repartitionById(n_partitions, "block").sortWithinPartitions(key)
            if n_partitions
            else df
        )
        return RowsWithVectors(
            df,
            lambda func, batches: func(
                batches, *(factory() for factory in factories.values())
            ),
        )

    sort_key = col(key) if n_partitions else lit(0)
    if not n_partitions:
        df = stage(df)
        n_bytes = (
            df.agg(
                F.sum(sum(size(name) * tables[name].entry_bytes for name in decoders))
            ).first()[0]
            or 0
        )
        n_partitions = max(
            task_count(df.sparkSession), math.ceil(n_bytes / _BLOCK_BYTES)
        )
        df = df.withColumn("block", pmod(xxhash64(key), lit(n_partitions)).cast("int"))
    partitioned = df.repartitionById(n_partitions, "block")
    lookups = (
        tables[name]
        .named_by(partitioned, name)
        .withColumnRenamed("entry", f"of_{name}")
        for name in decoders
    )
    data_rows = df.select(
        "block", sort_key.alias("place"), struct(*df.columns).alias("row")
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        lookups,
        data_rows,
    )

    def run(
        func: Callable[..., Iterator], batches: Iterable[pa.RecordBatch]
    ) -> Iterator:
        """Buffer the partition's lookup entries, which sort first, then stream its data rows and the results."""
        batches, entry_batches = iter(batches), []
        for batch in batches:
            n_entries = batch["row"].null_count
            entry_batches.append(
                batch.select(["id", *(f"of_{name}" for name in decoders)]).slice(
                    0, n_entries
                )
            )
            if n_entries < len(batch):
                break
        else:
            return iter(())
        entry_table = pa.Table.from_batches(entry_batches)

        def make_local_reader(name: str) -> VectorReader:
            entries = entry_table.select(["id", f"of_{name}"]).filter(
                pc.is_valid(entry_table[f"of_{name}"])
            )
            return _make_decoding_reader(*_sorted_entries(entries), decoders[name])

        readers = [
            factory() if factory else make_local_reader(name)
            for name, factory in factories.items()
        ]
        data_batches = chain([batch.slice(n_entries)], batches)
        return func(
            (
                pa.RecordBatch.from_struct_array(data_batch["row"])
                for data_batch in data_batches
            ),
            *readers,
        )

    return RowsWithVectors(
        combined.repartitionById(n_partitions, "block")
        .sortWithinPartitions("place")
        .drop("block", "place"),
        run,
    )


def map_with_vectors(
    df: DataFrame,
    tables: Mapping[str, VectorTable],
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    key: str,
) -> DataFrame:
    """Apply ``func(batches, *readers)`` to each partition, with one reader per table. See ``attach_vectors``."""
    with_vectors, run = attach_vectors(df, tables, key)
    return with_vectors.mapInArrow(lambda batches: run(func, batches), schema)
