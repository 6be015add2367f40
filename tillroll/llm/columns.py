"""Array column expressions that run in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it inside every lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array with an associative `combine`, zero-padding on the left.

    Appending to an array copies it, so this uses a logarithmic number of passes that each double the stride.
    """

    def scan_step(totals: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - stride), lit(0))),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)


def split_before(items: Column, is_start: Callable[[Column], Column]) -> Column:
    """Split an array into non-empty slices, starting a new one at each index >= 1 where `is_start` is true."""
    count = size(items)
    bounds = F.filter(
        sequence(lit(0), count),
        lambda i: when((i > 0) & (i < count), is_start(i)).otherwise(True),
    )

    def slice_at(offsets: Column) -> Column:
        starts = F.slice(offsets, 1, size(offsets) - 1)
        return transform(
            starts, lambda start, i: F.slice(items, start + 1, offsets[i + 1] - start)
        )

    return let(bounds, slice_at)


def sort_by(items: Column, key: Callable[[Column], list[Column]]) -> Column:
    """Stable-sort an array by the columns that `key` returns for each item."""
    keyed = transform(
        items, lambda item, i: struct(*key(item), i.alias("index"), item.alias("item"))
    )
    return sort_array(keyed)["item"]
