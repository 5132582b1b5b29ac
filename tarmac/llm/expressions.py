"""Column expressions shared by the text operators."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

_CUMSUM_CHUNK_SIZE = 256


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or null if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1))


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an array copies it, so long arrays are summed in chunks, each starting from the
    total of the preceding chunks.
    """

    def split_into_chunks(values: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_CUMSUM_CHUNK_SIZE)
        )
        return transform(
            starts, lambda start: F.slice(values, start, _CUMSUM_CHUNK_SIZE)
        )

    def accumulate_chunks(chunks: Column) -> Column:
        zero = lit(0).cast("long")
        totals = transform(
            chunks, lambda chunk: aggregate(chunk, zero, lambda acc, x: acc + x)
        )
        offsets = F.slice(_cumulative_sum_from(zero, totals), 1, size(chunks))
        return flatten(
            zip_with(
                chunks,
                offsets,
                lambda chunk, offset: F.slice(
                    _cumulative_sum_from(offset, chunk), 2, _CUMSUM_CHUNK_SIZE
                ),
            )
        )

    return let(let(numbers, split_into_chunks), accumulate_chunks)


def _cumulative_sum_from(initial: Column, numbers: Column) -> Column:
    return aggregate(
        numbers,
        array(initial),
        lambda acc, x: array_append(acc, element_at(acc, -1) + x),
    )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a ratio of small integers, so 4/5 meets 0.8 without rounding error."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)
