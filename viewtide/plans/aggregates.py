"""Compute and write the six daily aggregate tables for selected days."""

from collections.abc import Collection
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, size

from viewtide.functions.times import date_partition_filter
from viewtide.operators import daily, retention
from viewtide.operators.skew import lookup_join
from viewtide.operators.summary import LIST_METRICS, build_daily_summary, with_retention
from viewtide.operators.versions import current_events
from viewtide.schemas import DATE, STARTED, build_schema
from viewtide.session import checkpoint_reliably, materialize, run_concurrently
from viewtide.sources.literals import create_literal_df
from viewtide.sources.tables import DerivedTable
from viewtide.sources.warehouse import Warehouse

CALENDAR_SCHEMA = build_schema(metric_date=DATE)


class DailyAggregates(NamedTuple):
    """Daily metric DataFrames, plus ``starts(user_id, event_date)`` for the user registry."""

    totals: DataFrame
    top_movies: DataFrame
    retention: DataFrame
    devices: DataFrame
    starts: DataFrame


def aggregate_from_summaries(
    warehouse: Warehouse, days: Collection[date], others_published: bool = False
) -> DailyAggregates:
    """Aggregate from the per-user summary tables, reading only ``days`` and the week after each.

    Publishing a day registers its viewers. If all other days are published (``others_published``),
    only members of these days' cohorts can be unregistered, so ``starts`` is limited to their
    first starts.
    """
    user_days = warehouse.viewer_days.read(days)
    members = _read_cohort_members(warehouse, days)
    first_starts = members.withColumnRenamed("cohort_date", "event_date")
    return DailyAggregates(
        daily.totals_from_user_days(user_days),
        daily.top_movies_from_user_titles(warehouse.viewer_titles.read(days)),
        _compute_stored_cohort_retention(warehouse, days, members),
        daily.devices_from_user_days(user_days),
        first_starts if others_published else user_days.filter(col("started") > 0),
    )


def aggregate_from_events(stored: DataFrame, days: Collection[date]) -> DailyAggregates:
    """Aggregate from any events table, without keeping state between runs.

    History from other days is deduplicated only for users who start a view on ``days``.
    """
    date_filter = date_partition_filter("event_date", days)
    events = current_events(stored.filter(date_filter), *daily.METRIC_INPUT_COLUMNS)
    start_events = events.filter(col("event_type") == STARTED)
    viewers = materialize(retention.get_first_views(start_events))
    history = stored.filter(
        ~date_filter & (col("event_date") < lit(max(days, default=None)))
    )
    viewer_history = current_events(
        lookup_join(history, viewers, "user_id", "left_semi"), "event_type"
    )
    first_views = viewers.union(retention.get_first_views(viewer_history)).groupBy(
        "user_id"
    )
    first_views = first_views.agg(F.min("cohort_date").alias("cohort_date"))
    members = first_views.filter(date_partition_filter("cohort_date", days))
    activity = stored.filter(
        date_partition_filter("event_date", retention.get_retention_dates(days))
    )
    retention_df = retention.compute_member_retention(
        members, activity.select("user_id", "event_date").distinct()
    )
    return DailyAggregates(
        daily.totals(events),
        daily.top_movies(events),
        retention_df,
        daily.devices(events),
        start_events,
    )


def refresh_aggregates(
    warehouse: Warehouse,
    figures: DailyAggregates,
    days: Collection[date],
    computed_at: datetime,
) -> DataFrame:
    """Overwrite ``days`` in the six aggregate tables and return their daily summary."""
    spark = warehouse.spark
    calendar = create_literal_df(spark, zip(days), CALENDAR_SCHEMA)
    summary = checkpoint_reliably(
        build_daily_summary(
            calendar,
            figures.totals,
            figures.top_movies,
            figures.retention,
            figures.devices,
        )
    )
    metric_date = col("metric_date")
    # Every day has totals, so only an empty list metric can produce an empty partition.
    list_sizes = summary.select(
        metric_date, *(size(name).alias(name) for name in LIST_METRICS)
    ).collect()

    def make_write_task(
        table: DerivedTable, rows: DataFrame, empty: Collection[date] = ()
    ) -> partial:
        return partial(replace_days, table, rows, days, computed_at, empty)

    def make_list_write_task(table: DerivedTable, metric_name: str) -> partial:
        rows = summary.select(
            metric_date.alias(table.partition_by[0]), inline(metric_name)
        )
        return make_write_task(
            table, rows, [row.metric_date for row in list_sizes if not row[metric_name]]
        )

    run_concurrently(
        spark,
        make_write_task(warehouse.active_users, summary),
        make_write_task(warehouse.conversion, summary),
        make_write_task(
            warehouse.watch_time,
            summary.selectExpr(
                "metric_date",
                "avg_watch_seconds AS avg_seconds",
                "total_finished_views AS total_views",
            ),
        ),
        make_list_write_task(warehouse.top_movies, "top_movies"),
        make_list_write_task(warehouse.devices, "device_distribution"),
        make_list_write_task(warehouse.retention, "retention"),
    )
    return summary


def refresh_cohorts(
    warehouse: Warehouse, cohorts: Collection[date], computed_at: datetime
) -> DataFrame:
    """Overwrite only the retention of ``cohorts`` and return that part of the daily summary."""
    retention_df = checkpoint_reliably(
        _compute_stored_cohort_retention(
            warehouse, cohorts, _read_cohort_members(warehouse, cohorts)
        )
    )
    replace_days(warehouse.retention, retention_df, cohorts, computed_at)
    return with_retention(
        create_literal_df(warehouse.spark, zip(cohorts), CALENDAR_SCHEMA), retention_df
    )


def replace_days(
    table: DerivedTable,
    rows: DataFrame,
    days: Collection[date],
    computed_at: datetime,
    empty: Collection[date] | None = None,
) -> None:
    """Overwrite the partitions for ``days`` with ``rows``, ignoring rows for other days.

    If the days without rows are known, pass them as ``empty`` so that only those partitions are
    checked before the write.
    """
    filtered_df = rows.filter(date_partition_filter(table.partition_by[0], days))
    timestamped_df = filtered_df.withColumn("computed_at", lit(computed_at))
    table.replace(timestamped_df, days if empty is None else empty)


def _read_cohort_members(warehouse: Warehouse, cohorts: Collection[date]) -> DataFrame:
    return retention.members(warehouse.memberships.read(cohorts))


def _compute_stored_cohort_retention(
    warehouse: Warehouse, cohorts: Collection[date], members: DataFrame
) -> DataFrame:
    return retention.compute_member_retention(
        members, warehouse.viewer_days.read(retention.get_retention_dates(cohorts))
    )
