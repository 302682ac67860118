"""Skew-resistant joins, window operations and quantiles that stay parallel on hot keys.

A window partitioned by key processes each key in a single task. The ordered operators here
split each key's rows into order-preserving chunks, process the chunks in parallel, and pass
only a summary of each chunk through a window over the whole key.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    log2,
    struct,
    when,
    zeroifnull,
)

# Each quantile bin has a relative width of about 0.07%.
BINS_PER_DOUBLING = 1024
PARTITION_COUNT_UPPER_BOUND = 2**24


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, with an aggregate over the same keys.

    Adaptive query execution broadcasts the lookup if it is small at runtime. Otherwise it splits
    skewed partitions, but only if no aggregate before or after the join shares its partitioning.
    The two ``coalesce`` calls merge no partitions; they only stop Spark from reusing the partitioning.
    """
    joined = rows.join(lookup.coalesce(PARTITION_COUNT_UPPER_BOUND), on, how)
    return joined.coalesce(PARTITION_COUNT_UPPER_BOUND)


def with_chunked_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunks: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``chunks`` and then ``order_by``.

    Each expression in ``chunks`` subdivides the previous one.
    """
    chunk_cols = {f"chunk_{depth}": chunk for depth, chunk in enumerate(chunks)}
    chunked = rows.withColumns(chunk_cols).withColumn("size", lit(1))
    with_offsets = _with_cumulative_offset(chunked, keys, list(chunk_cols), order_by)
    return with_offsets.withColumn(output_col, col("before") + 1).drop(
        *chunk_cols, "size", "before"
    )


def pair_consecutive_values(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk: Column
) -> DataFrame:
    """Pair each distinct ``order_by`` value with the previous one for the same key.

    Returns the keys and two structs, ``earlier`` and ``later``. ``chunk`` must be derived from
    the ``order_by`` columns and be non-decreasing in their sort order.
    """
    distinct_values = rows.select(*keys, *order_by).distinct()
    distinct_values = distinct_values.select(
        *keys, chunk.alias("chunk"), struct(*order_by).alias("later")
    )
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy("later")
    chunk_pairs = distinct_values.withColumns(
        {
            "earlier": lag("later").over(chunk_window),
            "is_first": lag("chunk").over(chunk_window).isNull(),
            "is_last": lead("chunk").over(chunk_window).isNull(),
        }
    )
    boundary_rows = chunk_pairs.filter(col("is_first") | col("is_last"))
    key_window = Window.partitionBy(*keys).orderBy("later")
    cross_chunk_pairs = boundary_rows.withColumn(
        "earlier", lag("later").over(key_window)
    ).filter("is_first")
    pairs = chunk_pairs.union(cross_chunk_pairs).filter(col("earlier").isNotNull())
    return pairs.select(*keys, "earlier", "later")


def compute_exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of each key's finite, non-null values, one column per quantile.

    Quantile q is at position q * (n - 1) of the sorted values, with linear interpolation. Spark's
    ``percentile`` would hold all of a key's distinct values in one task's memory. Instead, a
    histogram locates the narrow bins containing the target positions, and only those are sorted.
    """
    values = rows.select(*keys, value.cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    counts = values.groupBy(*keys, "value").agg(count("*").alias("size"))
    return compute_quantiles_from_counts(counts, keys, quantiles)


def compute_quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Like ``compute_exact_quantiles``, but takes one row per key and ``value``, with its count in ``size``."""
    counts = counts.select(
        *keys, "value", "size", logarithmic_bin(col("value")).alias("bin")
    )
    positions = {name: (col("total") - 1) * q for name, q in quantiles.items()}

    def contains_position(position: Column) -> Column:
        return (position >= col("before")) & (position < col("before") + col("size"))

    def interpolate(position: Column) -> Column:
        low, high = (
            F.max(when(contains_position(round_fn(position)), col("value")))
            for round_fn in (floor, ceil)
        )
        return low + (high - low) * F.max(position - floor(position))

    bins = counts.groupBy(*keys, "bin").agg(F.sum("size").alias("size"))
    bins = _with_cumulative_offset(bins, keys, [], ["bin"])
    bins = bins.withColumn("total", F.sum("size").over(Window.partitionBy(*keys)))
    is_target_bin = reduce(
        or_,
        (
            contains_position(floor(pos)) | contains_position(ceil(pos))
            for pos in positions.values()
        ),
    )
    running_count = F.sum("size").over(
        Window.partitionBy(*keys, "bin").orderBy("value")
    )
    candidates = counts.join(bins.filter(is_target_bin).drop("size"), [*keys, "bin"])
    candidates = candidates.withColumn(
        "before", col("before") + running_count - col("size")
    )
    return candidates.groupBy(*keys).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def logarithmic_bin(value: Column) -> Column:
    """Return a logarithmic bin index that is non-decreasing in ``value``."""
    min_exponent = -1075
    magnitude = floor((log2(F.abs(value)) - min_exponent) * BINS_PER_DOUBLING)
    return coalesce(when(value < 0, -magnitude).otherwise(magnitude), lit(0))


def _with_cumulative_offset(
    rows: DataFrame,
    keys: Sequence[str],
    chunk_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``before``, the sum of ``size`` over all preceding rows with the same key."""
    partition_cols = [*keys, *chunk_cols]
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_in_chunk = zeroifnull(F.sum("size").over(preceding_window))
    if not chunk_cols:
        return rows.withColumn("before", offset_in_chunk)
    chunk_sizes = rows.groupBy(*partition_cols).agg(F.sum("size").alias("size"))
    chunk_offsets = _with_cumulative_offset(
        chunk_sizes, keys, chunk_cols[:-1], chunk_cols[-1:]
    ).drop("size")
    return rows.join(chunk_offsets, partition_cols).withColumn(
        "before", col("before") + offset_in_chunk
    )
