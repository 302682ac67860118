"""Compaction and purge jobs. They never overwrite their input, so an interruption loses no data."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from viewtide.functions.times import date_partition_filter
from viewtide.operators.lookups import get_requested_keys, exclude_requested_keys
from viewtide.operators.versions import current_events
from viewtide.session import run_concurrently
from viewtide.sources.literals import periods_of
from viewtide.sources.warehouse import Warehouse


def compact_events(warehouse: Warehouse, days: Collection[date] | None = None) -> None:
    """Write the latest version of each event on ``days`` (by default all) to the compacted table.

    Already compacted days are skipped. Readers switch over only after the write completes.
    """
    position = warehouse.events.position()
    compacted_days = warehouse.compacted_days()
    if (
        pending_days := set(warehouse.events.partitions() if days is None else days)
        - compacted_days
    ):
        write_compacted(warehouse, warehouse.events.read(pending_days))
    warehouse.compacted.save(position, compacted_days | pending_days)


def write_compacted(warehouse: Warehouse, events: DataFrame) -> None:
    """Deduplicate ``events`` and overwrite their date partitions in the compacted table."""
    warehouse.compacted_events.replace(current_events(events))


def purge(
    target: Warehouse,
    deletion_requests: DataFrame,
    events: DataFrame,
    registry: DataFrame,
    mart: DataFrame,
) -> None:
    """Copy the three tables to a new warehouse, excluding the requested events, users and days.

    Partitions for purged days are neither read nor created. Switch readers over to ``target`` once
    this returns, then retire the old tables.
    """
    purged_days = periods_of(
        get_requested_keys(deletion_requests, "event_date"), "event_date"
    )
    retained_events = events.filter(~date_partition_filter("event_date", purged_days))
    # Write events first because this call fails if the target is already in use.
    target.events.create(
        exclude_requested_keys(
            retained_events, deletion_requests, "user_id", "event_id"
        )
    )
    run_concurrently(
        target.spark,
        lambda: target.registry.create(
            exclude_requested_keys(registry, deletion_requests, "user_id")
        ),
        lambda: target.mart.publish(
            mart.filter(~date_partition_filter("metric_date", purged_days))
        ),
    )
