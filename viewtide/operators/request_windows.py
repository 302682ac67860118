"""Sliding-window request metrics, computed from pre-aggregated time slots of one step each.

Each request is counted once, in its slot. Only the slots (one per job and step) are exploded into
the windows that contain them, and slot totals are additive across batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from viewtide.functions.histograms import (
    INFINITY,
    REQUEST_DURATION_BUCKETS,
    bucket,
    bucket_quantile,
)
from viewtide.functions.numbers import floor_to_multiple, inclusive_range
from viewtide.functions.times import MICROS_PER_SECOND
from viewtide.operators.requests import classify
from viewtide.operators.series import LONG_RANGE_S, SHORT_RANGE_S, STEP_S

RANGES_S = (SHORT_RANGE_S, LONG_RANGE_S)
STEP = STEP_S * MICROS_PER_SECOND

# Maps each bucket's upper bound to the column counting requests with at most that duration.
BUCKET_COLUMNS = {
    bound: f"within_{bound * 1000:.0f}ms" for bound in REQUEST_DURATION_BUCKETS
}
TOTAL_COLUMNS = ("requests", "errors", "duration_total", *BUCKET_COLUMNS.values())


def request_aggregates() -> list[Column]:
    """Return the additive aggregates for classified requests, aliased to ``TOTAL_COLUMNS``."""
    duration = col("duration_s")
    bucket_counts = (count_if(duration <= bound) for bound in BUCKET_COLUMNS)
    totals = (count("*"), count("error_type"), F.sum(duration), *bucket_counts)
    return [
        total.alias(name) for name, total in zip(TOTAL_COLUMNS, totals, strict=True)
    ]


def aggregate_request_slots(requests: DataFrame) -> DataFrame:
    """Aggregate requests per job into one-step slots ending at ``slot_end`` (exclusive)."""
    slot_end = timestamp_micros(floor_to_multiple(unix_micros("ts"), STEP) + STEP)
    return (
        classify(requests)
        .groupBy("job", slot_end.alias("slot_end"))
        .agg(*request_aggregates())
    )


def aggregate_sliding_windows(
    slots: DataFrame, ranges_s: Sequence[int] = RANGES_S
) -> DataFrame:
    """Compute totals and metrics per non-empty window ``[window_end - range_s, window_end)``."""
    slot_end = unix_micros("slot_end")
    window_ends = inclusive_range(
        slot_end, slot_end + col("range_s").cast("long") * MICROS_PER_SECOND - 1, STEP
    )
    slots_by_range = slots.withColumn("range_s", explode(lit(list(ranges_s))))
    windows = slots_by_range.withColumn("end", explode(window_ends)).groupBy(
        "job", "range_s", timestamp_micros("end").alias("window_end")
    )
    return with_window_metrics(
        windows.agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
    )


def with_window_metrics(window_totals: DataFrame) -> DataFrame:
    """Add throughput, error rate, and mean and p95 latency to the window totals."""
    request_count = col("requests")
    buckets = [bucket(lit(bound), col(name)) for bound, name in BUCKET_COLUMNS.items()]
    histograms = window_totals.withColumn(
        "buckets", array(*buckets, bucket(lit(INFINITY), request_count))
    )
    return histograms.withColumns(
        {
            "per_second": request_count / col("range_s"),
            "error_rate": col("errors") / request_count,
            "mean_s": col("duration_total") / request_count,
            "p95_s": bucket_quantile(col("buckets"), 0.95),
        }
    ).drop("buckets")
