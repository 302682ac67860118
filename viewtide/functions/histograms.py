"""Bucket bounds and quantile estimation for cumulative histograms."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    least,
    lit,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from viewtide.functions.numbers import is_at_least

# Finite upper bucket bounds in seconds, for HTTP requests and for runs of the daily job.
REQUEST_DURATION_BUCKETS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0)
RUN_DURATION_BUCKETS = (1.0, 5.0, 10.0, 30.0, 60.0, 120.0, 300.0)
INFINITY = float("inf")


def format_le_label(bound: float) -> str:
    """Format a bucket bound as an ``le`` label value."""
    return "+Inf" if bound == INFINITY else str(float(bound))


def bucket(bound: Column, count: Column) -> Column:
    """Build a bucket struct, where ``count`` is the number of observations <= ``bound``."""
    return struct(bound.alias("bound"), count.cast("double").alias("count"))


def bucket_quantile(buckets: Column, q: float) -> Column:
    """Estimate quantile ``q`` from an array of buckets sorted by ascending bound.

    Interpolates linearly within the first bucket that reaches the rank. The lowest bucket
    starts at 0, and a rank in the +Inf bucket yields the highest finite bound. Returns null
    if there is no +Inf bucket or there are no observations.
    """
    last_bucket = try_element_at(buckets, lit(-1))
    rank = when(
        (last_bucket["bound"] == INFINITY) & (last_bucket["count"] > 0),
        last_bucket["count"] * q,
    )
    reaches_rank = transform(buckets, lambda entry: is_at_least(entry["count"], rank))
    index = (array_position(reaches_rank, True) - 1).cast("int")
    upper = get(buckets, index)
    lower = get(buckets, index - 1)
    lower_bound, lower_count = (
        coalesce(lower[field], lit(0.0)) for field in ("bound", "count")
    )
    fraction = try_divide(rank - lower_count, upper["count"] - lower_count)
    return when(upper["bound"] == INFINITY, lower["bound"]).otherwise(
        lower_bound + (upper["bound"] - lower_bound) * least(fraction, lit(1.0))
    )
