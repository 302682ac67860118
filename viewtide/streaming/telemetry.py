"""Counters, windows and alerts from request and sample streams, allowing arbitrarily late rows.

Batches are partitioned by hour, and only hours with affected evaluation times are recomputed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from viewtide import metric_names as names
from viewtide.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_hour
from viewtide.operators import alerts
from viewtide.operators.request_windows import (
    TOTAL_COLUMNS,
    aggregate_request_slots,
    aggregate_sliding_windows,
)
from viewtide.operators.series import LONG_RANGE_S, LOOKBACK_S, series_selector
from viewtide.plans.monitoring import instrument_requests
from viewtide.schemas import (
    DOUBLE,
    INT,
    LONG,
    METRIC_SAMPLES_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from viewtide.sources.tables import DerivedTable, AppendOnlyTable
from viewtide.sources.warehouse import Warehouse
from viewtide.streaming.alert_tracker import AlertTracker
from viewtide.streaming.runner import start, get_stream_checkpoint_dir

REQUEST_METRICS = "request_metrics"
REQUEST_ALERTS = "request_alerts"
GAUGE_ALERTS = "gauge_alerts"

TOTALS_SCHEMA = build_schema(
    **{name: DOUBLE if name == "duration_total" else LONG for name in TOTAL_COLUMNS}
)
SLOTS_SCHEMA = build_schema(
    TOTALS_SCHEMA, job=STRING, slot_end=TIMESTAMP, hour=LONG, batch_id=LONG
)
WINDOWS_SCHEMA = build_schema(
    build_schema(job=STRING, range_s=INT, window_end=TIMESTAMP),
    TOTALS_SCHEMA,
    per_second=DOUBLE,
    error_rate=DOUBLE,
    mean_s=DOUBLE,
    p95_s=DOUBLE,
    hour=LONG,
)


class RequestWindowAggregator:
    """Incrementally maintains the sliding ``windows`` table from each batch's slot totals.

    Requests have no ID, so replayed rows cannot be deduplicated. Instead, each batch writes its
    own partitions of ``slots``, and a replay overwrites them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.slots = DerivedTable(
            spark, f"{folder}/slots", SLOTS_SCHEMA, ("hour", "batch_id")
        )
        self.windows = DerivedTable(
            spark, f"{folder}/windows", WINDOWS_SCHEMA, ("hour",)
        )

    def update(self, batch_df: DataFrame, batch_id: int, hours: list[int]) -> None:
        self.slots.replace(
            aggregate_request_slots(batch_df).withColumns(
                {"hour": epoch_hour("slot_end"), "batch_id": lit(batch_id)}
            )
        )
        windows = aggregate_sliding_windows(
            self.slots.read(_with_preceding_hours(hours))
        )
        windows_with_hour = windows.withColumn("hour", epoch_hour("window_end"))
        self.windows.replace(windows_with_hour.filter(col("hour").isin(*hours)))


def stream_request_metrics(
    warehouse: Warehouse, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain one- and five-minute sliding windows. Read them with ``read_request_windows``."""
    aggregator = RequestWindowAggregator(
        warehouse.spark, get_stream_checkpoint_dir(warehouse, REQUEST_METRICS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hours, _ = _get_affected_hours_and_max_ts(batch_df, LONG_RANGE_S)
        if hours:
            aggregator.update(batch_df, batch_id, hours)

    return start(warehouse, REQUEST_METRICS, requests, process_batch, interval)


def stream_request_alerts(
    warehouse: Warehouse, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Fire and resolve the four error and latency alerts; see ``read_alert_changes``."""
    checkpoint_dir = get_stream_checkpoint_dir(warehouse, REQUEST_ALERTS)
    aggregator = RequestWindowAggregator(warehouse.spark, checkpoint_dir)
    tracker = AlertTracker(warehouse.spark, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hours, latest_micros = _get_affected_hours_and_max_ts(batch_df, LONG_RANGE_S)
        if hours:
            aggregator.update(batch_df, batch_id, hours)
            breaches = alerts.find_window_breaches(aggregator.windows.read(hours))
            tracker.update(batch_id, latest_micros, hours, breaches)

    return start(warehouse, REQUEST_ALERTS, requests, process_batch, interval)


def stream_gauge_alerts(
    warehouse: Warehouse, samples: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Fire and resolve the target-down and consumer-lag alerts; see ``read_alert_changes``."""
    spark = warehouse.spark
    checkpoint_dir = get_stream_checkpoint_dir(warehouse, GAUGE_ALERTS)
    gauges = AppendOnlyTable(
        spark,
        f"{checkpoint_dir}/gauges",
        build_schema(METRIC_SAMPLES_SCHEMA, hour=LONG),
        ("hour",),
    )
    tracker = AlertTracker(spark, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        gauge_filter = series_selector(names.UP, names.CONSUMER_LAG)
        hours, latest_micros = _get_affected_hours_and_max_ts(
            batch_df, LOOKBACK_S, gauge_filter
        )
        if latest_micros is not None:
            gauges.append(
                batch_df.filter(gauge_filter).withColumn("hour", epoch_hour("ts"))
            )
            breaches = alerts.find_gauge_breaches(
                gauges.read(_with_preceding_hours(hours))
            )
            tracker.update(batch_id, latest_micros, hours, breaches)

    return start(warehouse, GAUGE_ALERTS, samples, process_batch, interval)


def stream_request_counters(
    warehouse: Warehouse, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the services' cumulative counters and histograms in ``warehouse.samples``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        instrument_requests(warehouse, batch_df, f"batch{batch_id}")

    return start(warehouse, "request_counters", requests, process_batch, interval)


def read_request_windows(warehouse: Warehouse) -> DataFrame:
    """Read the sliding windows written by ``stream_request_metrics``."""
    return RequestWindowAggregator(
        warehouse.spark, get_stream_checkpoint_dir(warehouse, REQUEST_METRICS)
    ).windows.read()


def read_alert_changes(warehouse: Warehouse, job: str) -> DataFrame:
    """Read the alert state changes written by ``job`` (``REQUEST_ALERTS`` or ``GAUGE_ALERTS``)."""
    return AlertTracker(
        warehouse.spark, get_stream_checkpoint_dir(warehouse, job)
    ).changes.read()


def _get_affected_hours_and_max_ts(
    batch_df: DataFrame, lookback_s: int, row_filter: Column | bool = True
) -> tuple[list[int], int | None]:
    """Return the affected hours and the whole batch's maximum event time in microseconds.

    A row matching ``row_filter`` affects the hours from its timestamp to ``lookback_s`` later.
    """
    ts_micros = unix_micros("ts")
    hourly_max_ts = (
        batch_df.groupBy(epoch_hour("ts").alias("hour"))
        .agg(
            F.max(ts_micros).alias("latest"),
            F.max(when(lit(row_filter), ts_micros)).alias("latest_relevant"),
        )
        .collect()
    )
    hours = {
        hour
        for row in hourly_max_ts
        if row.latest_relevant is not None
        for hour in (
            row.hour,
            (row.latest_relevant + lookback_s * MICROS_PER_SECOND) // MICROS_PER_HOUR,
        )
    }
    return sorted(hours), max((row.latest for row in hourly_max_ts), default=None)


def _with_preceding_hours(hours: list[int]) -> set[int]:
    return {*hours, *(hour - 1 for hour in hours)}
