"""Convert logs into the cumulative counters and histograms that a metrics scraper would record.

Observations are pre-aggregated per tick, so every later step, including the running totals,
scales with the number of series and ticks rather than with the size of the log.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    inline,
    lead,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from viewtide import metric_names as names
from viewtide.functions.histograms import (
    INFINITY,
    REQUEST_DURATION_BUCKETS,
    RUN_DURATION_BUCKETS,
    format_le_label,
)
from viewtide.functions.labels import label_set
from viewtide.functions.numbers import (
    ceil_to_multiple,
    floor_div,
    floor_to_multiple,
    inclusive_range,
)
from viewtide.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND
from viewtide.operators.requests import classify
from viewtide.operators.series import SERIES_KEY, STEP_S, TICKS_PER_BLOCK
from viewtide.session import SizeStats, row_text_bytes

REQUEST_LABELS = ("job", "instance", "method", "endpoint")
# Labels that distinguish the series of one metric on one target. A series has at most one.
DETAIL_LABELS = ("status", "error_type", "event_type", "le")


class AccumulationStats(NamedTuple):
    """The estimated ``size``, ``last_tick`` and hourly sample counts of a set of running totals."""

    size: SizeStats
    last_tick: int | None
    samples_by_hour: dict[int, int]


def build_request_samples(requests: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """Build request counters, error counters and duration histograms per target and endpoint."""
    return compute_running_totals(compute_request_increments(requests, step_s), step_s)


def compute_request_increments(requests: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """Compute the ``amount`` added to each request, error and duration series per ``tick``."""
    classified = classify(requests).withColumn(
        "tick", ceil_to_multiple(unix_micros("ts"), step_s * MICROS_PER_SECOND)
    )
    increments = [
        _increment_struct(names.REQUESTS, count("*"), status=col("status")),
        _increment_struct(
            names.ERRORS,
            when(col("error_type").isNotNull(), count("*")),
            error_type=col("error_type"),
        ),
        *_histogram_increments(names.REQUEST_DURATION, REQUEST_DURATION_BUCKETS),
    ]
    return _aggregate_by_tick(
        classified, REQUEST_LABELS, ["status", "error_type"], increments
    )


def build_run_samples(runs: DataFrame, step_s: int = 3600) -> DataFrame:
    """Build the daily job's run counters by status and its duration histogram.

    A run is counted at its end time.
    """
    end_micros = unix_micros("started_at") + F.round(
        col("duration_s") * MICROS_PER_SECOND
    ).cast("long")
    increments = [
        _increment_struct(names.RUNS, count("*"), status=col("status")),
        *_histogram_increments(names.RUN_DURATION, RUN_DURATION_BUCKETS),
    ]
    observations = runs.withColumn(
        "tick", ceil_to_multiple(end_micros, step_s * MICROS_PER_SECOND)
    )
    return compute_running_totals(
        _aggregate_by_tick(observations, [], ["status"], increments), step_s
    )


def build_published_event_samples(
    accepted_payloads: DataFrame, step_s: int = STEP_S
) -> DataFrame:
    """Build the producer's counter of published events by type from the accepted payloads."""
    observations = accepted_payloads.withColumns(
        {
            "job": lit(names.PRODUCER_JOB),
            "tick": ceil_to_multiple(
                unix_micros("received_at"), step_s * MICROS_PER_SECOND
            ),
        }
    )
    increments = [
        _increment_struct(names.PUBLISHED, count("*"), event_type=col("event_type"))
    ]
    return compute_running_totals(
        _aggregate_by_tick(observations, ["job"], ["event_type"], increments), step_s
    )


def compute_accumulation_stats(
    increments: DataFrame, step_s: int = STEP_S
) -> AccumulationStats:
    """Collect the statistics needed to plan running totals, in one pass over ``increments``.

    The size is that of the input increments or the output samples, whichever is greater.
    """
    series_ranges = increments.groupBy(*SERIES_KEY).agg(
        count("*").alias("size"),
        F.min("tick").alias("first"),
        F.max("tick").alias("last"),
    )
    step_micros = step_s * MICROS_PER_SECOND
    first_tick = col("first")
    key_bytes = row_text_bytes(*SERIES_KEY)
    hourly_stats = series_ranges.groupBy(
        floor_div(first_tick, MICROS_PER_HOUR).alias("hour")
    ).agg(
        count("*").alias("series"),
        F.sum("size").alias("rows"),
        avg(first_tick).alias("mean_first"),
        F.sum(key_bytes).alias("width"),
        F.sum(key_bytes * col("size")).alias("text"),
        F.sum(key_bytes * first_tick.cast("double")).alias("weighted_first"),
        F.max("last").alias("last"),
    )
    stats_by_start_hour = {
        row.hour: row for row in hourly_stats.collect() if row.hour is not None
    }
    if not stats_by_start_hour:
        return AccumulationStats(SizeStats(0, 0), None, {})
    last_tick = max(row.last for row in stats_by_start_hour.values())

    samples_by_hour, active_series = {}, 0
    for hour in range(min(stats_by_start_hour), last_tick // MICROS_PER_HOUR + 1):
        hour_end = min((hour + 1) * MICROS_PER_HOUR, last_tick + step_micros)
        covered_micros = active_series * (hour_end - hour * MICROS_PER_HOUR)
        if hour_stats := stats_by_start_hour.get(hour):
            covered_micros += hour_stats.series * (hour_end - hour_stats.mean_first)
            active_series += hour_stats.series
        samples_by_hour[hour] = round(covered_micros / step_micros)

    time_weighted_bytes = sum(
        row.width * (last_tick + step_micros) - row.weighted_first
        for row in stats_by_start_hour.values()
    )
    row_count = max(
        sum(row.rows for row in stats_by_start_hour.values()),
        sum(samples_by_hour.values()),
    )
    text_bytes = max(
        sum(row.text for row in stats_by_start_hour.values()),
        round(time_weighted_bytes / step_micros),
    )
    return AccumulationStats(
        SizeStats(row_count, text_bytes), last_tick, samples_by_hour
    )


def compute_running_totals(
    increments: DataFrame, step_s: int = STEP_S, extent: AccumulationStats | None = None
) -> DataFrame:
    """Compute running totals at every tick from each series' first tick to the global last tick.

    Totals are computed within time blocks, each offset by the sum of the preceding blocks, so a
    long series is spread over many tasks. The partition count is derived from ``extent``, which
    is computed with ``compute_accumulation_stats`` if not provided.
    """
    extent = extent or compute_accumulation_stats(increments, step_s)
    num_partitions = extent.size.tasks(increments.sparkSession)
    step_micros = step_s * MICROS_PER_SECOND
    tick = col("tick")
    block = col("block")
    block_micros = step_micros * TICKS_PER_BLOCK
    last_tick = lit(extent.last_tick).cast("long")
    block_window = Window.partitionBy(*SERIES_KEY, block).orderBy(tick)
    running_sum = F.sum("amount").over(block_window)
    partitioned = increments.select(
        *SERIES_KEY,
        floor_to_multiple(tick, block_micros).alias("block"),
        tick,
        "amount",
    )
    partitioned = partitioned.repartition(num_partitions, *SERIES_KEY, block)
    running_sums = partitioned.withColumn("gain", running_sum)

    series_window = Window.partitionBy(*SERIES_KEY).orderBy(block)
    block_totals = (
        running_sums.groupBy(*SERIES_KEY, block)
        .agg(F.max("gain").alias("gain"))
        .withColumns(
            {
                "carried": F.sum("gain").over(series_window),
                "until": coalesce(lead(block).over(series_window), last_tick),
            }
        )
    )
    following_blocks = explode(
        inclusive_range(block + block_micros, col("until"), block_micros)
    )
    block_offsets = block_totals.select(
        *SERIES_KEY, "carried", following_blocks.alias("block")
    ).withColumn("tick", block)

    # Both sides are co-partitioned, so the union avoids a second shuffle of the increments.
    combined = partitioned.unionByName(
        block_offsets.repartition(num_partitions, *SERIES_KEY, block),
        allowMissingColumns=True,
    )
    totals = combined.withColumn("gain", running_sum).withColumns(
        {
            "value": sum(
                zeroifnull(F.max(column).over(block_window))
                for column in ("carried", "gain")
            ),
            "until": least(
                lead(tick).over(block_window) - 1, block + block_micros - 1, last_tick
            ),
        }
    )
    forward_filled = totals.withColumn(
        "at", explode(inclusive_range(tick, col("until"), step_micros))
    )
    return forward_filled.select(
        *SERIES_KEY, timestamp_micros("at").alias("ts"), "value"
    )


def flatten_labels(samples: DataFrame, *target_labels: str) -> DataFrame:
    """Extract ``target_labels`` into columns and the detail label's value into ``detail``."""
    label_schema = ", ".join(
        f"`{name}` string" for name in (*target_labels, *DETAIL_LABELS)
    )
    parsed = samples.withColumn("labels", from_json("labels", label_schema))
    detail = coalesce(*(f"labels.{name}" for name in DETAIL_LABELS), lit(""))
    return parsed.select(
        *(f"labels.{name}" for name in target_labels),
        "metric",
        detail.alias("detail"),
        "ts",
        "value",
    )


def _increment_struct(metric: str, amount: Column, **detail_label: Column) -> Column:
    [(name, value)] = detail_label.items() or [(None, lit(None))]
    return struct(
        lit(metric).alias("metric"),
        lit(name).alias("detail_name"),
        value.cast("string").alias("detail"),
        amount.cast("double").alias("amount"),
    )


def _histogram_increments(
    histogram: names.Histogram, bounds: Sequence[float]
) -> list[Column]:
    duration = col("duration_s")
    return [
        _increment_struct(histogram.count, count("*")),
        _increment_struct(histogram.sum, F.sum(duration)),
        *(
            _increment_struct(
                histogram.bucket,
                count_if(duration <= bound),
                le=lit(format_le_label(bound)),
            )
            for bound in (*bounds, INFINITY)
        ),
    ]


def _aggregate_by_tick(
    observations: DataFrame,
    target_labels: Sequence[str],
    extra_group_keys: Sequence[str],
    increments: Sequence[Column],
) -> DataFrame:
    aggregated = observations.groupBy(*target_labels, *extra_group_keys, "tick").agg(
        array(*increments).alias("added")
    )
    detail_name = col("detail_name")
    detail = col("detail")
    detail_labels = {name: when(detail_name == name, detail) for name in DETAIL_LABELS}
    exploded = aggregated.select(*target_labels, "tick", inline("added")).filter(
        col("amount").isNotNull()
    )
    return exploded.select(
        "metric",
        label_set(*target_labels, **detail_labels).alias("labels"),
        "tick",
        "amount",
    )
