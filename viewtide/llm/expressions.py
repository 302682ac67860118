"""Array column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    substring,
    transform,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            sums, lambda total, i: total + zeroifnull(get(sums, i - stride))
        )

    def scan(values: Column) -> Column:
        last_step = floor(log2(greatest(size(values), lit(1))))
        return aggregate(sequence(lit(0), last_step), values, add_shifted)

    return let(numbers.cast("array<long>"), scan)


def gaps(spans: Column, length: Column) -> Column:
    """Return the ``(start, end)`` gaps before, between and after ``spans``, from 0 to ``length``.

    Span starts and ends must both be non-decreasing. Adjacent spans produce an empty gap.
    """

    def build_gap(index: Column) -> Column:
        start = zeroifnull(get(spans, index - 1)["end"])
        end = greatest(start, coalesce(get(spans, index)["start"], length))
        return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    return transform(sequence(lit(0), size(spans)), build_gap)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring of ``text`` from code point ``start`` to ``end`` for each span.

    Slices the fixed-width UTF-32 encoding, so seeking to an offset does not require scanning the
    preceding text.
    """
    bom = lit("\ufeff".encode("utf-32-be"))

    def extract_span(utf32: Column, span: Column) -> Column:
        start = 4 * span["start"] + 1
        length = 4 * (span["end"] - span["start"])
        return decode(concat(bom, substring(utf32, start, length)), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32: transform(spans, lambda s: extract_span(utf32, s)),
    )
