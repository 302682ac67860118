"""Queries that load, read, audit, compact and purge the fact table."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from viewtide.operators import audits, lookups
from viewtide.operators.versions import (
    EVENT_CONTENT_COLUMNS,
    current_events,
    scan_events,
)
from viewtide.plans import loading, maintenance
from viewtide.plans.daily import date_range
from viewtide.queries import clock
from viewtide.schemas import FINISHED, STARTED
from viewtide.session import run_concurrently
from viewtide.sources.inputs import read_input
from viewtide.sources.warehouse import Warehouse

EVENT_COLUMNS = (
    "event_date",
    "user_id",
    "event_id",
    *EVENT_CONTENT_COLUMNS,
    "inserted_at",
)


def bulk_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical events into a copy of the fact table and return the new daily volumes."""
    warehouse, now = _create_warehouse_with_events(spark, data_dir)
    history = read_input(spark, data_dir, "history_events")
    loading.load_history(warehouse, history, now + timedelta(seconds=1))
    stored_events = warehouse.events.read()
    loaded_counts = stored_events.groupBy("event_date").agg(
        count_if(col("source") == loading.HISTORY).alias("loaded_rows")
    )
    daily_volume = (
        current_events(stored_events, "progress_seconds")
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            coalesce(F.sum("progress_seconds"), lit(0)).alias("progress_total"),
        )
    )
    return loaded_counts.join(daily_volume, "event_date")


def synthetic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append 120,000 synthetic events to a copy of the fact table and read them back."""
    warehouse, now = _create_warehouse_with_events(spark, data_dir)
    loading.load_synthetic_events(warehouse, now)
    synthetic_events = warehouse.events.read().filter(
        col("source") == loading.SYNTHETIC
    )
    return synthetic_events.select(*EVENT_COLUMNS)


def compact_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table with only the latest version of each event and read it back."""
    warehouse = Warehouse.scratch(spark)
    maintenance.write_compacted(warehouse, _read_stored_events(spark, data_dir))
    return warehouse.compacted_events.read().select(*EVENT_COLUMNS)


def scan_filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan a date-partitioned table for start and finish events with non-null progress.

    The scan covers the seven days before today.
    """
    warehouse, now = _create_warehouse_with_events(spark, data_dir)
    dates = date_range(now.date() - timedelta(7), now.date() - timedelta(1))
    return scan_events(
        warehouse.events.read(dates),
        dates,
        columns=[
            "event_date",
            "user_id",
            "event_id",
            "movie_id",
            "event_type",
            "progress_seconds",
        ],
        event_types=[STARTED, FINISHED],
        required=["progress_seconds"],
    )


def lookup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored row and the number of matching rows for each requested event ID."""
    requests = read_input(spark, data_dir, "purge_requests")
    return lookups.lookup_events(_read_stored_events(spark, data_dir), requests)


def purge_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the requested keys from three tables and count rows per date before and after."""
    date_column_by_table = {
        "movie_events": "event_date",
        "user_registry": "first_date",
        "metric_mart": "metric_date",
    }
    before_dfs = [
        read_input(spark, data_dir, table_name) for table_name in date_column_by_table
    ]
    warehouse = Warehouse.scratch(spark)
    maintenance.purge(
        warehouse, read_input(spark, data_dir, "purge_requests"), *before_dfs
    )
    after_dfs = [
        warehouse.events.read(),
        warehouse.registry.read(),
        warehouse.mart.read(),
    ]
    tagged_dfs = [
        df.select(
            lit(table_name).alias("table_name"),
            col(date_column).alias("row_date"),
            lit(is_after_purge).alias("kept"),
        )
        for is_after_purge, dfs in ((False, before_dfs), (True, after_dfs))
        for df, (table_name, date_column) in zip(dfs, date_column_by_table.items())
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("table_name", "row_date")
        .agg(
            count_if(~col("kept")).alias("rows_before"),
            count_if("kept").alias("rows_after"),
        )
    )


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, late arrivals and data quality violations for each day's stored rows."""
    return audits.audit_event_quality(_read_stored_events(spark, data_dir))


def stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates that the daily job never built, or last built before more events arrived."""
    runs = read_input(spark, data_dir, "aggregation_runs")
    return audits.audit_stale_days(_read_stored_events(spark, data_dir), runs)


def _read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "movie_events")


def _create_warehouse_with_events(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, datetime]:
    warehouse = Warehouse.scratch(spark)
    stored_events = _read_stored_events(spark, data_dir)
    now, _ = run_concurrently(
        spark,
        lambda: clock.now(stored_events),
        lambda: warehouse.events.create(stored_events),
    )
    return warehouse, now
