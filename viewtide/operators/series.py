"""Time series operators for scraped samples: selection, tick alignment, counter rates and legend stats.

A series is a ``(metric, labels)`` pair, and ticks are multiples of a step since the epoch.
Window functions are partitioned by series and time block, so a long or dense series is spread over
many tasks; only samples within one range of a block's end are replicated to the next block. These
operators eagerly count their input and scale the number of partitions with that count.

Label parsing costs more than all the arithmetic here. Aliased label expressions can therefore
be passed as ``tags``: they become output columns, but are evaluated only once per block.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from viewtide.functions.labels import label
from viewtide.functions.numbers import (
    is_at_least,
    is_below,
    ceil_to_multiple,
    floor_to_multiple,
    is_finite,
    inclusive_range,
)
from viewtide.functions.times import MICROS_PER_SECOND
from viewtide.session import estimate_num_tasks

SERIES_KEY = ["metric", "labels"]

# In seconds: the evaluation step, the lookback before a sample goes stale, and the two rate ranges.
STEP_S = 15
LOOKBACK_S = 300
SHORT_RANGE_S = 60
LONG_RANGE_S = 300

TICKS_PER_BLOCK = 240
# Identifies one block of one series. Rows are partitioned by ``shard``, a hash of the other columns:
# Spark drops constant columns from a grouping and would shuffle again if one were a partition key.
SERIES_BLOCK_KEY = ["shard", *SERIES_KEY, "block"]


class Period(NamedTuple):
    """An inclusive time range from ``start`` to ``end``. None leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def extended_back(self, seconds: int) -> "Period":
        """Return a copy of the period that starts ``seconds`` earlier."""
        return Period(self.start and self.start - timedelta(seconds=seconds), self.end)

    def within(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``ts`` is in the period, using predicates that can be pushed down."""
        df = df if self.start is None else df.filter(col("ts") >= self.start)
        return df if self.end is None else df.filter(col("ts") <= self.end)

    def evaluate(
        self, indicator: Callable[[DataFrame], DataFrame], samples: DataFrame
    ) -> DataFrame:
        """Evaluate ``indicator`` at the period's ticks, reading only samples that can affect them."""
        relevant_samples = self.extended_back(max(LONG_RANGE_S, LOOKBACK_S)).within(
            samples
        )
        return self.within(indicator(relevant_samples))


ALL_TIME = Period()


def series_selector(*metrics: str, **labels: str) -> Column:
    """Return a predicate matching samples of any of ``metrics`` with all the given label values."""
    predicate = col("metric").isin(*metrics)
    for name, value in labels.items():
        predicate &= label(name) == value
    return predicate


def clean_samples(samples: DataFrame) -> DataFrame:
    """Drop non-finite samples and deduplicate by series and timestamp, keeping the maximum value."""
    finite_samples = samples.filter(is_finite(col("value")))
    return finite_samples.groupBy(*SERIES_KEY, "ts").agg(F.max("value").alias("value"))


def ticks(
    samples: DataFrame, period: Period = ALL_TIME, step_s: int = STEP_S
) -> DataFrame:
    """Generate every tick ``ts`` in a period. Missing bounds default to the first and last sample."""
    step = step_s * MICROS_PER_SECOND
    block_length = step * TICKS_PER_BLOCK
    start = col("start")
    end = col("end")
    bounds = period.within(samples).agg(
        ceil_to_multiple(
            unix_micros(coalesce(lit(period.start), F.min("ts"))), step
        ).alias("start"),
        unix_micros(coalesce(lit(period.end), F.max("ts"))).alias("end"),
    )
    blocks = bounds.select(
        explode(inclusive_range(start, end, block_length)).alias("start"), end
    )
    ticks_df = blocks.select(
        explode(
            inclusive_range(start, least(end, start + block_length - 1), step)
        ).alias("at")
    )
    return ticks_df.select(timestamp_micros("at").alias("ts"))


def instant_values(
    samples: DataFrame,
    *tags: Column,
    step_s: int = STEP_S,
    lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Return each series' latest finite sample at each tick ``ts``, if at most ``lookback_s`` old.

    Equivalent to an as-of join, but avoids the join by exploding each sample into the ticks
    between its timestamp and the next sample's.
    """
    step = step_s * MICROS_PER_SECOND
    lookback = lookback_s * MICROS_PER_SECOND
    sample_time = col("at")
    blocks = _TickBlocks(step, lookback)
    latest_per_step = (
        blocks.spread(samples)
        .groupBy(*SERIES_BLOCK_KEY, ceil_to_multiple(sample_time, step))
        .agg(
            F.max(sample_time).alias("at"), max_by("value", sample_time).alias("value")
        )
    )
    ordered_points = blocks.ordered(latest_per_step, tags)
    covered_ticks = blocks.ticks(
        sample_time, least(sample_time + lookback, col("next_at") - 1)
    )
    return ordered_points.withColumn("tick", explode(covered_ticks)).select(
        *SERIES_KEY,
        timestamp_micros("tick").alias("ts"),
        timestamp_micros(sample_time).alias("sample_ts"),
        "value",
        "tags.*",
    )


def compute_counter_rates(
    samples: DataFrame, range_s: int, *tags: Column, step_s: int = STEP_S
) -> DataFrame:
    """Compute each counter's per-second rate over ``[ts - range_s, ts]``, given two or more samples.

    A decrease beyond floating-point tolerance is a counter reset, and the new value counts as the
    increase. With running totals, each range needs only its first and last sample, so a sample is
    exploded to about two ticks regardless of the range length.
    """
    deltas = _compute_range_deltas(
        samples,
        _TickBlocks(step_s * MICROS_PER_SECOND, range_s * MICROS_PER_SECOND),
        tags,
    )
    return deltas.filter(col("gaps") > 0).select(
        *SERIES_KEY,
        timestamp_micros("tick").alias("ts"),
        (_extrapolated_increase() / range_s).alias("value"),
        "tags.*",
    )


def sum_by(df: DataFrame, *columns: str) -> DataFrame:
    """Sum ``value`` and compute ``series_count``, grouped by tick and ``columns``."""
    return df.groupBy("ts", *columns).agg(
        F.sum("value").alias("value"), count("*").alias("series_count")
    )


def metric_value(metric: str) -> Column:
    """Return ``value`` for rows of ``metric`` and null otherwise."""
    return when(col("metric") == metric, col("value"))


def compute_series_ratio(df: DataFrame, numerator: str, denominator: str) -> DataFrame:
    """Divide one metric by another where both have a value for the same labels and tick."""
    pairs = df.groupBy("labels", "ts").agg(
        F.max(metric_value(numerator)).alias("top"),
        F.max(metric_value(denominator)).alias("bottom"),
    )
    matched = pairs.filter(col("top").isNotNull() & col("bottom").isNotNull())
    return matched.select("labels", "ts", try_divide("top", "bottom").alias("value"))


def compute_legend_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the number of non-null ``points`` and the mean, maximum, sum and last value per key."""
    return (
        df.filter(col("value").isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("points"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("sum_value"),
            F.max("ts").alias("last_ts"),
            max_by("value", "ts").alias("last_value"),
        )
    )


class _TickBlocks:
    """Partitions ticks into time blocks. A point at time ``at`` affects ticks up to ``at + reach``."""

    def __init__(self, step: int, reach: int):
        self.step, self.reach = step, reach
        self.length = step * max(TICKS_PER_BLOCK, 8 * reach // step)

    def spread(self, samples: DataFrame) -> DataFrame:
        """Replicate each finite sample to every ``block`` it affects and repartition by shard.

        Later operations per series and block reuse this partitioning, so task sizes stay bounded.
        """
        sample_time = col("at")
        finite_samples = samples.filter(is_finite(col("value"))).withColumn(
            "at", unix_micros("ts")
        )
        block_starts = inclusive_range(
            floor_to_multiple(sample_time, self.length),
            sample_time + self.reach,
            self.length,
        )
        points = finite_samples.select(
            *SERIES_KEY, sample_time, "value", explode(block_starts).alias("block")
        )
        num_partitions = estimate_num_tasks(samples.sparkSession, samples.count())
        return points.withColumn("shard", xxhash64(*SERIES_KEY, "block")).repartition(
            num_partitions, "shard"
        )

    def ordered(
        self, points: DataFrame, tags: Sequence[Column], **running_aggs: Column
    ) -> DataFrame:
        """Add row numbers, lag/lead columns and ``running_aggs`` to each block's distinct ``points``."""
        sample_time = col("at")
        block_window = Window.partitionBy(*SERIES_BLOCK_KEY).orderBy(sample_time)
        with_neighbours = points.withColumns(
            {
                "number": row_number().over(block_window),
                "previous": lag("value").over(block_window),
                "previous_at": lag(sample_time).over(block_window),
                "next_at": lead(sample_time).over(block_window),
            }
        )
        running_aggs["tags"] = first(when(col("number") == 1, struct(*tags)))
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return with_neighbours.withColumns(
            {name: agg.over(running_window) for name, agg in running_aggs.items()}
        )

    def ticks(self, start: Column, end: Column) -> Column:
        """Return an array of the ticks from ``start`` to ``end``, clipped to the row's block."""
        block_start = col("block")
        start = greatest(ceil_to_multiple(start, self.step), block_start)
        end = least(end, block_start + self.length - 1)
        return coalesce(inclusive_range(start, end, self.step), array())


def _compute_range_deltas(
    samples: DataFrame, blocks: _TickBlocks, tags: Sequence[Column]
) -> DataFrame:
    """Compute each counter's increase over the range ending at each ``tick``.

    ``delta`` is the increase from the range's first sample to its last, ``span`` the time between
    them and ``gaps`` the number of sample intervals. ``head`` and ``tail`` are their distances to
    the range boundaries.
    """
    range_length = blocks.reach
    sample_time = col("at")
    value = col("value")
    is_reset = is_below(value, col("previous"))
    increase = when(is_reset, value).otherwise(value - coalesce("previous", value))
    points = (
        blocks.spread(samples)
        .groupBy(*SERIES_BLOCK_KEY, sample_time)
        .agg(F.max(value).alias("value"))
    )
    points = blocks.ordered(
        points, tags, gained=F.sum(increase), restarts=count_if(is_reset)
    )
    first_sample_ticks = blocks.ticks(
        greatest(sample_time, col("previous_at") + range_length + 1),
        sample_time + range_length,
    )
    last_sample_ticks = blocks.ticks(
        sample_time, least(sample_time + range_length, col("next_at") - 1)
    )
    boundary_points = points.withColumn(
        "tick", explode(concat(first_sample_ticks, last_sample_ticks))
    )

    def range_diff(name: str) -> Column:
        return max_by(name, sample_time) - min_by(name, sample_time)

    # Without a reset, use the raw difference: it stays exact however large the running total is.
    delta = when(range_diff("restarts") == 0, range_diff("value")).otherwise(
        range_diff("gained")
    )
    return boundary_points.groupBy(*SERIES_BLOCK_KEY, "tick", "tags").agg(
        delta.alias("delta"),
        range_diff("number").alias("gaps"),
        min_by(value, sample_time).alias("first_value"),
        (F.min(sample_time) - col("tick") + range_length).cast("double").alias("head"),
        (F.max(sample_time) - F.min(sample_time)).cast("double").alias("span"),
        (col("tick") - F.max(sample_time)).cast("double").alias("tail"),
    )


def _extrapolated_increase() -> Column:
    """Extrapolate the observed ``delta`` from the sampled span towards the range boundaries.

    A counter is never extrapolated backwards below zero. If the samples stop well short of a
    boundary, the series is assumed to start or end half an average sample interval beyond them.
    """
    delta, span, head = col("delta"), col("span"), col("head")
    avg_interval = try_divide(span, col("gaps"))
    duration_to_zero = when(delta > 0, try_divide(span * col("first_value"), delta))
    head, tail = (
        when(is_at_least(distance, 1.1 * avg_interval), avg_interval / 2).otherwise(
            distance
        )
        for distance in (least(head, duration_to_zero), col("tail"))
    )
    return delta * try_divide(span + head + tail, span)
