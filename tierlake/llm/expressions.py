"""Array column expressions that run in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. A direct reference in a lambda is re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative ints. Each pass doubles the lookback distance."""

    def scan_step(acc: Column, step: Column) -> Column:
        shifted = F.concat(F.array_repeat(F.lit(0), F.pow(2, step).cast("int")), acc)
        return F.zip_with(acc, F.slice(shifted, 1, F.size(acc)), combine)

    def scan(values: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
        )
        return F.aggregate(steps, values.cast("array<int>"), scan_step)

    return let(numbers, scan)


def interleave_text(segments: Column, insertions: Column) -> Column:
    """Concatenate text segments, following each one except the last with its insertion."""
    return F.array_join(
        F.zip_with(
            segments, insertions, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )


def insertion_offsets(segments: Column, insertions: Column) -> Column:
    """Return the zero-based character offset of each insertion in the interleaved text."""

    def offset_delta(_: Column, index: Column) -> Column:
        return F.length(segments[index]) + F.coalesce(
            F.length(F.get(insertions, index - 1)), F.lit(0)
        )

    return prefix_scan(
        F.transform(insertions, offset_delta),
        lambda current, previous: current + previous,
    )
