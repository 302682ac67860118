"""Queries for the daily job and its outputs: aggregate tables, user registry, mart and archive."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_array_length, lit, try_parse_json, when

from viewtide.functions.json_values import json_number
from viewtide.functions.times import format_utc_timestamp
from viewtide.operators import audits, daily, mart, panels, registry
from viewtide.operators.summary import metrics_long
from viewtide.operators.versions import current_events
from viewtide.plans import aggregates, dashboards, publishing
from viewtide.plans.daily import (
    DayReport,
    backfill,
    catch_up,
    raise_on_failure,
    run_day,
)
from viewtide.queries import clock
from viewtide.schemas import STARTED
from viewtide.session import checkpoint_reliably, run_concurrently
from viewtide.sources.inputs import read_input
from viewtide.sources.literals import periods_of
from viewtide.sources.warehouse import Warehouse


def run_daily_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for yesterday and return the metrics it wrote to the archive."""
    warehouse, raw_events, today = _set_up_warehouse(spark, data_dir)
    return _read_archived_metrics(
        warehouse, [run_day(warehouse, today - timedelta(1), raw_events)]
    )


def backfill_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill today and the previous seven days, and return the metrics written to the mart."""
    warehouse, raw_events, today = _set_up_warehouse(spark, data_dir)
    reports = backfill(warehouse, last=today, stored=raw_events)
    raise_on_failure(reports)
    backfilled = warehouse.mart.read().filter(
        col("computed_at") == reports[0].started_at
    )
    return mart.explode_metric_items(backfilled, mart.parse_mart_value())


def catch_up_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun days that are missing or stale per the run log, and return their archived metrics."""
    warehouse, raw_events, _ = _set_up_warehouse(spark, data_dir)
    warehouse.runs.create(read_input(spark, data_dir, "aggregation_runs"))
    return _read_archived_metrics(warehouse, catch_up(warehouse, raw_events))


def refresh_product_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aggregate tables for every day with events, and compute all panels from them."""
    warehouse = Warehouse.scratch(spark)
    raw_events = _read_movie_events(spark, data_dir)
    days, now = run_concurrently(
        spark,
        lambda: periods_of(raw_events, "event_date"),
        lambda: clock.now(raw_events),
    )
    aggregates.refresh_aggregates(
        warehouse, aggregates.aggregate_from_events(raw_events, days), days, now
    )
    return dashboards.product_panels(warehouse)


def rewrite_aggregate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's top ten movies, then overwrite recently updated days with their top five.

    A day is recently updated if any of its events were inserted within the past week.
    """
    table = Warehouse.scratch(spark).top_movies
    raw_events = _read_movie_events(spark, data_dir)
    first_run_at = clock.now(raw_events)
    second_run_at = first_run_at + timedelta(hours=1)
    recent_events = raw_events.filter(
        col("inserted_at") > first_run_at - timedelta(weeks=1)
    )
    top_ten = checkpoint_reliably(
        daily.top_movies(current_events(raw_events, "movie_id", "event_type"))
    )
    top_five = top_ten.filter(col("rank") <= 5)
    aggregates.replace_days(
        table, top_ten, periods_of(raw_events, "event_date"), first_run_at
    )
    aggregates.replace_days(
        table, top_five, periods_of(recent_events, "event_date"), second_run_at
    )
    run_no = when(col("computed_at") == first_run_at, 1).otherwise(2)
    return table.read().withColumn("run_no", run_no).drop("computed_at")


def upsert_metric_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily user and conversion metrics into a copy of the mart.

    Return every mart row with its merge action: inserted, updated or kept.
    """
    raw_events = _read_movie_events(spark, data_dir)
    existing_mart = _read_metric_mart(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    now, _ = run_concurrently(
        spark,
        lambda: clock.now(raw_events),
        lambda: warehouse.mart.publish(existing_mart),
    )
    metrics = checkpoint_reliably(
        metrics_long(daily.reach(current_events(raw_events, "event_type")))
    )
    publishing.upsert_metrics(warehouse, metrics, now)
    merged = warehouse.mart.read()
    for flag_name, df in (("written", metrics), ("existed", existing_mart)):
        keys = df.select(*mart.MART_KEY, lit(True).alias(flag_name))
        merged = merged.join(keys, mart.MART_KEY, "left")
    action = (
        when(col("written").isNull(), "kept")
        .when(col("existed"), "updated")
        .otherwise("inserted")
        .alias("action")
    )
    numeric_value = json_number(mart.parse_mart_value()).alias("number")
    return merged.select(
        *mart.MART_KEY, "metric_value", numeric_value, "computed_at", action
    )


def export_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mart and return the archived rows with their numeric values and array lengths."""
    warehouse = Warehouse.scratch(spark)
    warehouse.mart.publish(_read_metric_mart(spark, data_dir))
    publishing.export_archive(warehouse)
    return (
        warehouse.archive.read()
        .drop("day")
        .withColumns(
            {
                "number": json_number(try_parse_json("value")),
                "entries": json_array_length("value"),
            }
        )
    )


def archive_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every day of the mart and build the monthly report using only the archive."""
    warehouse = Warehouse.scratch(spark)
    warehouse.mart.publish(_read_metric_mart(spark, data_dir))
    publishing.export_archive(warehouse)
    return publishing.monthly_report(warehouse.archive)


def read_mart_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the mart's JSON values, including arrays, into typed rows."""
    return mart.unwrap_values(_read_metric_mart(spark, data_dir))


def daily_metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mart's three headline metrics into one row per day, latest day first."""
    return mart.build_wide_view(_read_metric_mart(spark, data_dir))


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics for the latest seven days in the mart."""
    return panels.get_latest_days(
        daily_metrics_wide(spark, data_dir).drop("recency"), "metric_date", 7
    )


def mart_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mart's daily counts against counts recomputed from the events."""
    events = current_events(_read_movie_events(spark, data_dir), "event_type")
    return audits.audit_mart_drift(
        daily.reach(events), _read_metric_mart(spark, data_dir)
    )


def latest_registry_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registry row and the version count for each user."""
    return registry.deduplicate_registry(_read_user_registry(spark, data_dir))


def register_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unregistered viewers to a copy of the registry and return the inserted rows."""
    warehouse = Warehouse.scratch(spark)
    existing_registry = _read_user_registry(spark, data_dir)
    warehouse.registry.create(existing_registry)
    computed_at = datetime.now(UTC)
    publishing.register_viewers(
        warehouse, _read_view_starts(spark, data_dir), computed_at
    )
    return (
        warehouse.registry.read()
        .filter(col("computed_at") == computed_at)
        .drop("computed_at")
    )


def merge_user_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge first-view dates into the registry and return each user with their merge action."""
    warehouse = Warehouse.scratch(spark)
    existing_registry = _read_user_registry(spark, data_dir)
    publishing.merge_registry(
        warehouse,
        existing_registry,
        _read_view_starts(spark, data_dir),
        datetime.now(UTC),
    )
    previous_dates = registry.deduplicate_registry(existing_registry).select(
        "user_id", col("first_date").alias("before")
    )
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("first_date") < col("before"), "updated")
        .otherwise("kept")
    )
    merged = warehouse.registry.read().join(previous_dates, "user_id", "left")
    return merged.select("user_id", "first_date", action.alias("action"))


def _read_movie_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "movie_events")


def _read_metric_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "metric_mart")


def _read_user_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "user_registry")


def _read_view_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = current_events(_read_movie_events(spark, data_dir), "event_type")
    return events.filter(col("event_type") == STARTED)


def _read_archived_metrics(warehouse: Warehouse, reports: list[DayReport]) -> DataFrame:
    """Read the archived metrics written by a single run of the daily job."""
    raise_on_failure(reports)
    archived = warehouse.archive.read([report.target_date for report in reports])
    run_timestamps = [
        format_utc_timestamp(lit(report.started_at)) for report in reports[:1]
    ]
    return mart.explode_archived_items(
        archived.filter(col("computed_at").isin(run_timestamps))
    )


def _set_up_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame, date]:
    """Seed a scratch warehouse with the registry and mart from earlier runs.

    Return the warehouse, the raw events and today's date.
    """
    warehouse = Warehouse.scratch(spark)
    raw_events = _read_movie_events(spark, data_dir)
    now, *_ = run_concurrently(
        spark,
        lambda: clock.now(raw_events),
        lambda: warehouse.registry.create(_read_user_registry(spark, data_dir)),
        lambda: warehouse.mart.publish(_read_metric_mart(spark, data_dir)),
    )
    return warehouse, raw_events, now.date()
