"""Columnar shuffle for rows of ids, which use far more disk space when shuffled row by row.

A packed row holds one array per integer bit field. High-order bits rarely vary, so they compress well in the shuffle.
Unpacking uses column expressions because Spark would lose partitioning information after a Python function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    get,
    inline,
    shiftleft,
    transform,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    IntegerType,
    IntegralType,
    ShortType,
    StructField,
    StructType,
)

from reelrank.kernels import arrays

# Approximate maximum number of bytes a task buffers before packing.
_BUFFER_BYTES = 16 << 20
_MAX_PACKED_ROWS = 8192
# Bit fields that an integer is split into, as (bit offset, width, data type).
_BIT_FIELDS = (
    (0, 16, ShortType()),
    (16, 8, ByteType()),
    (24, 8, ByteType()),
    (32, 32, IntegerType()),
)


class _ColumnCodec(NamedTuple):
    """Shuffle codec for one column. ``split`` encodes it as arrays with the element types in ``kinds``.

    To decode, ``align`` converts those to arrays with one element per row, and ``join`` combines a row's elements
    into the original value.
    """

    kinds: list[DataType]
    split: Callable[[pa.Array], list[pa.Array]]
    align: Callable[[list[Column]], list[Column]] = list
    join: Callable[[list[Column]], Column] = lambda parts: parts[0]


def _split_integers(values: pa.Array) -> list[pa.Array]:
    """Split integers into bit fields, storing the null mask in the lowest field."""
    integers = arrays.to_numpy(values.fill_null(0)).astype(np.int64, copy=False)
    low_field, *high_fields = (
        (integers >> shift).astype(f"int{width}") for shift, width, _ in _BIT_FIELDS
    )
    return [
        pa.array(low_field, mask=arrays.to_numpy(values.is_null())),
        *map(pa.array, high_fields),
    ]


def _reassemble_integer(parts: list[Column], dtype: DataType) -> Column:
    shifted = (
        shiftleft(part.cast("bigint").bitwiseAND((1 << width) - 1), shift)
        for part, (shift, width, _) in zip(parts, _BIT_FIELDS)
    )
    return reduce(lambda low, high: low.bitwiseOR(high), shifted).cast(dtype)


def _split_lists(lists: pa.Array) -> list[pa.Array]:
    starts = pa.array(arrays.starts(arrays.list_lengths(lists)) + 1, pa.int32())
    return [starts, lists.value_lengths(), *_split_integers(lists.flatten())]


def _reassemble_lists(parts: list[Column], dtype: DataType) -> Column:
    starts, lengths, low_field, *high_fields = parts

    def decode_integer(low_bits: Column, index: Column) -> Column:
        return _reassemble_integer(
            [low_bits, *(get(field, index) for field in high_fields)], dtype
        )

    def slice_lists(integers: Column) -> Column:
        return zip_with(
            starts, lengths, lambda start, length: F.slice(integers, start, length)
        )

    # Bind the decoded integers to a lambda argument so they are evaluated once rather than once per list.
    return transform(array(transform(low_field, decode_integer)), slice_lists)[0]


def _layout(dtype: DataType) -> _ColumnCodec:
    bit_field_types = [field_type for _, _, field_type in _BIT_FIELDS]
    if isinstance(dtype, IntegralType):
        return _ColumnCodec(
            bit_field_types,
            _split_integers,
            join=lambda parts: _reassemble_integer(parts, dtype),
        )
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, IntegralType):
        part_types = [IntegerType(), IntegerType(), *bit_field_types]
        return _ColumnCodec(
            part_types,
            _split_lists,
            align=lambda parts: [_reassemble_lists(parts, dtype.elementType)],
        )
    return _ColumnCodec([dtype], lambda values: [values])


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], held_bytes: int
) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= held_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _chunk_by_key(
    batches: Iterable[pa.RecordBatch], key: str, held_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in chunks of bounded size, each with a single key value."""
    for table in _buffer_batches(batches, held_bytes):
        for batch in table.sort_by(key).to_batches():
            _, starts, sizes = np.unique(
                arrays.to_numpy(batch[key]), return_index=True, return_counts=True
            )
            for start, size in zip(starts, sizes):
                yield from arrays.chunks(batch.slice(start, size), _MAX_PACKED_ROWS)


def repartition_packed(
    df: DataFrame, n_tasks: int, key: str, held_bytes: int = _BUFFER_BYTES
) -> DataFrame:
    """Repartition like ``repartitionById`` on a non-null key, packing each task's rows by key before the shuffle."""
    codecs = {field.name: _layout(field.dataType) for field in df.drop(key).schema}
    fields = [StructField(key, IntegerType())]
    aligned = []
    values = {key: col(key)}
    for col_idx, (name, codec) in enumerate(codecs.items()):
        part_fields = [
            StructField(f"part_{col_idx}_{i}", ArrayType(dtype))
            for i, dtype in enumerate(codec.kinds)
        ]
        parts = [col(field.name) for field in part_fields]
        lists = codec.align(parts)
        fields += part_fields
        aligned += [
            column.alias(field.name) for column, field in zip(lists, part_fields)
        ]
        values[name] = codec.join(parts[: len(lists)]).alias(name)
    schema = StructType(fields)
    splitters = {name: codec.split for name, codec in codecs.items()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.configure_allocator()
        for chunk in _chunk_by_key(batches, key, held_bytes):
            lists = [
                arrays.to_lists(part, [len(part)])
                for name in splitters
                for part in splitters[name](chunk[name])
            ]
            yield pa.record_batch([chunk[key][:1], *lists], schema.names)

    packed_df = df.mapInArrow(pack, schema).repartitionById(n_tasks, key)
    return packed_df.select(key, inline(arrays_zip(*aligned))).select(
        *map(values.get, df.columns)
    )
