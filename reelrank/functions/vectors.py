"""Vectors (``array<number>``) and vector sequences (``array<array<number>>``) as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    forall,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from reelrank.settings import require_choice

PAD_SIDES = ("end", "start")


def zeros(width: int, dtype: str = "double") -> Column:
    """The zero vector, which stands for padding and for anything unknown."""
    return array_repeat(lit(0).cast(dtype), width)


def dot(left: Column | str, right: Column | str) -> Column:
    """Dot product of two vectors. Spelled out term by term, it would be a method too long for the JVM to compile."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y),
        lit(0.0),
        lambda total, term: total + term,
    )


def l2_normalize(vector: Column | str) -> Column:
    """A vector of doubles scaled to length 1; a zero vector stays zero."""
    return aggregate(
        vector,
        lit(0.0),
        lambda squares, x: squares + x * x,
        lambda squares: transform(
            vector, lambda x: when(squares > 0, x / sqrt(squares)).otherwise(0.0)
        ),
    )


def is_valid_vector(vector: Column | str, width: int) -> Column:
    """Whether a vector has exactly ``width`` finite numbers. Never null."""
    finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce((size(vector) == width) & finite, lit(False))


def attention_mask(sequence: Column | str) -> Column:
    """1 for each vector that has a non-zero number, 0 for padding."""
    return transform(
        sequence, lambda vector: exists(vector, lambda x: x != 0).cast("int")
    )


def pad(
    values: Column | str, length: Column, filler: Column, side: str = "end"
) -> Column:
    """An array lengthened to ``length`` with ``filler`` at its end or start."""
    require_choice("side", side, PAD_SIDES)
    padding = array_repeat(filler, length - size(values))
    return concat(values, padding) if side == "end" else concat(padding, values)


def collect_in_order(
    value: Column | str, *order: Column | str, descending: bool = False
) -> Column:
    """Aggregate a group's values, nulls included, into an array sorted by other columns."""
    value = col(value) if isinstance(value, str) else value
    return sort_array(
        collect_list(struct(*order, value.alias("value"))), asc=not descending
    )["value"]
