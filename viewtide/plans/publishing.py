"""Publish to the stores that downstream systems read: the mart, its archive and the user registry."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from viewtide.functions.times import date_partition_filter
from viewtide.operators import mart, registry
from viewtide.sources.tables import DerivedTable
from viewtide.sources.warehouse import Warehouse


def upsert_metrics(
    warehouse: Warehouse, metrics: DataFrame, computed_at: datetime
) -> None:
    """Atomically upsert ``metrics`` into the mart, keyed by date and metric name."""
    timestamped_df = metrics.withColumn("computed_at", lit(computed_at))
    warehouse.mart.publish(mart.upsert_mart_rows(warehouse.mart.read(), timestamped_df))


def export_archive(warehouse: Warehouse, days: Collection[date] | None = None) -> None:
    """Overwrite the archive partition for each of ``days`` (by default all) that has metrics."""
    mart_df = warehouse.mart.read()
    if days is not None:
        mart_df = mart_df.filter(date_partition_filter("metric_date", days))
    warehouse.archive.replace(mart.to_archive_rows(mart_df))


def monthly_report(
    archive: DerivedTable, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Compute monthly metrics, reading only the archive partitions from ``first`` to ``last``."""
    days = [day for day in archive.partitions() if first <= day <= last]
    return mart.monthly_report(archive.read(days))


def register_viewers(
    warehouse: Warehouse, starts: DataFrame, computed_at: datetime
) -> None:
    """Append the users in ``starts`` who are not yet in the registry. Reruns are idempotent."""
    new_users = registry.find_unregistered_users(starts, warehouse.registry.read())
    warehouse.registry.append(new_users.withColumn("computed_at", lit(computed_at)))


def merge_registry(
    target: Warehouse, old_registry: DataFrame, starts: DataFrame, computed_at: datetime
) -> None:
    """Create a registry in ``target`` with one row per user and their earliest first-seen date."""
    merged_df = registry.merge_first_seen_dates(starts, old_registry)
    target.registry.create(merged_df.withColumn("computed_at", lit(computed_at)))
