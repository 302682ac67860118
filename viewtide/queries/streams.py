"""Queries that run each streaming job until it has processed all available input."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from viewtide.functions.labels import label_columns, format_series_name
from viewtide.operators.intake import sent_event_id
from viewtide.operators.versions import EVENT_CONTENT_COLUMNS
from viewtide.queries.facts import EVENT_COLUMNS
from viewtide.sources.inputs import stream_input
from viewtide.sources.warehouse import Warehouse
from viewtide.streaming import ingest, telemetry

STATE_CHANGE_COLUMNS = ("ts", "severity", "state", "active_since")


def stream_ingest_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the event topic into an empty fact table and return the deduplicated events."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "topic_records", ingest.stream_topic
    )
    return warehouse.unique_events(*EVENT_COLUMNS).select(*EVENT_COLUMNS)


def stream_intake_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream intake payloads into an empty fact table and return the deduplicated events."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "intake_payloads", ingest.stream_payloads
    )
    return warehouse.unique_events().select(
        col("source_offset").alias("payload_id"),
        *("event_date", "user_id", "event_id"),
        sent_event_id(),
        *EVENT_CONTENT_COLUMNS,
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream duplicate and updated events into the fact table and return one row per event."""
    warehouse = _ingest_event_stream(spark, data_dir)
    return warehouse.unique_events(*EVENT_COLUMNS).select(*EVENT_COLUMNS)


def stream_refresh_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily metrics from the event stream and return the joined daily totals."""
    warehouse = _ingest_event_stream(spark, data_dir, refresh=True)
    active_users, conversion, watch_time = (
        table.read().drop("computed_at")
        for table in (
            warehouse.active_users,
            warehouse.conversion,
            warehouse.watch_time,
        )
    )
    return (
        active_users.join(conversion, "metric_date")
        .join(watch_time, "metric_date")
        .select(
            "metric_date",
            "dau",
            "started",
            "finished",
            "conversion_rate",
            "total_views",
            "avg_seconds",
        )
    )


def stream_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each day's top ten movies from the event stream and return the table."""
    warehouse = _ingest_event_stream(spark, data_dir, refresh=True)
    return warehouse.top_movies.read().drop("computed_at")


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh cohort retention from the event stream and return the table."""
    warehouse = _ingest_event_stream(spark, data_dir, refresh=True)
    return warehouse.retention.read().drop("computed_at")


def stream_request_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request throughput, errors and latency over one- and five-minute sliding windows."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "request_log", telemetry.stream_request_metrics
    )
    return telemetry.read_request_windows(warehouse).select(
        *("job", "range_s", "window_end", "requests", "errors"),
        *("per_second", "error_rate", "mean_s", "p95_s"),
    )


def stream_request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state changes of the error and latency alerts evaluated on the request stream."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "request_log", telemetry.stream_request_alerts
    )
    state_changes = telemetry.read_alert_changes(warehouse, telemetry.REQUEST_ALERTS)
    return state_changes.select(
        "alertname", *label_columns("job"), *STATE_CHANGE_COLUMNS
    )


def stream_gauge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state changes of the target-down and consumer-lag alerts on the sample stream."""
    warehouse = _run_stream_to_completion(
        spark, data_dir, "metric_samples", telemetry.stream_gauge_alerts
    )
    state_changes = telemetry.read_alert_changes(warehouse, telemetry.GAUGE_ALERTS)
    return state_changes.select(
        "alertname", format_series_name(), *STATE_CHANGE_COLUMNS
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_query: Callable[..., StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    start_query(warehouse, stream_input(spark, data_dir, table_name)).awaitTermination()
    return warehouse


def _ingest_event_stream(
    spark: SparkSession, data_dir: str, refresh: bool = False
) -> Warehouse:
    start_query = partial(ingest.stream_events, refresh=refresh)
    return _run_stream_to_completion(spark, data_dir, "movie_events", start_query)
