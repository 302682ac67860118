"""Incrementally maintain per-user summaries from the fact table's append journal.

Events are deduplicated again only for the days and users in an append, unless it changes enough of
a day to warrant a full rebuild. Appends may come from streaming, bulk loads or both in turn. Every
step is idempotent and the journal position is committed last, so an interrupted run can safely be
retried.
"""

from collections.abc import Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    datediff,
    exists,
    explode,
    least,
    lit,
    struct,
    transform,
    when,
)

from viewtide.functions.times import date_partition_filter
from viewtide.operators import daily, retention
from viewtide.operators.skew import lookup_join
from viewtide.operators.versions import current_events
from viewtide.session import cached, materialize, run_concurrently
from viewtide.sources.literals import periods_of
from viewtide.sources.tables import IncrementalBatch, DerivedTable
from viewtide.sources.warehouse import Warehouse

USER_DAY_KEY = ["event_date", "user_id"]


class StalePartitions(NamedTuple):
    """The ``days`` with new rows, and the ``cohorts`` whose membership or retention changed."""

    days: set[date]
    cohorts: set[date]


class RefreshScope(NamedTuple):
    """The days to be fully ``rebuilt``, and those to be ``patched`` for specific ``users``."""

    rebuilt: set[date]
    patched: set[date]
    users: DataFrame


def refresh_summaries(warehouse: Warehouse) -> StalePartitions:
    """Process appends since the last call and return all partitions that still need publishing."""
    position, days, cohorts = warehouse.condensed.read()
    appended = warehouse.events.appended_since(position)
    if appended.days:
        patched_days, users = _lightly_touched(warehouse, appended, days)
        scope = RefreshScope(set(appended.days) - patched_days, patched_days, users)
        _update_summaries(warehouse, scope)
        membership_changes = _compute_membership_changes(warehouse, scope)
        affected_cohorts = _collect_affected_cohorts(membership_changes)
        days.update(appended.days)
        cohorts.update(row.cohort for row in affected_cohorts)
        # Save stale cohorts first: once removals are written, a retry would no longer detect them.
        warehouse.condensed.save(position, days, cohorts)
        _write_membership_changes(
            warehouse, membership_changes, affected_cohorts, appended.position
        )
        warehouse.condensed.save(appended.position, days, cohorts)
    return StalePartitions(days, cohorts)


def mark_published(
    warehouse: Warehouse, days: Collection[date], cohorts: Collection[date]
) -> None:
    """Remove ``days`` and ``cohorts`` from the saved stale partitions."""
    position, *stale = warehouse.condensed.read()
    remaining = [
        pending.difference(published)
        for pending, published in zip(stale, (days, cohorts))
    ]
    if remaining != stale:
        warehouse.condensed.save(position, *remaining)


def _update_summaries(warehouse: Warehouse, scope: RefreshScope) -> None:
    """Replace the summary rows for the days and users in ``scope``."""
    aggregators = {
        warehouse.viewer_days: daily.user_days,
        warehouse.viewer_titles: daily.user_titles,
    }
    rebuilt_days, patched_days, users = scope
    patched_events = lookup_join(
        warehouse.events.read(patched_days), users, USER_DAY_KEY, "left_semi"
    )
    raw_events = patched_events.unionByName(warehouse.events.read(rebuilt_days))

    def update_table(table: DerivedTable, events: DataFrame) -> None:
        unchanged_df = lookup_join(
            table.read(patched_days), users, USER_DAY_KEY, "left_anti"
        )
        table.replace(unchanged_df.unionByName(aggregators[table](events)))

    deduplicated_df = current_events(raw_events, *daily.METRIC_INPUT_COLUMNS)
    with cached(
        deduplicated_df.select(*USER_DAY_KEY, *daily.METRIC_INPUT_COLUMNS)
    ) as events:
        run_concurrently(
            warehouse.spark,
            *(partial(update_table, table, events) for table in aggregators),
        )


def _lightly_touched(
    warehouse: Warehouse, appended: IncrementalBatch, unpublished: set[date]
) -> tuple[set[date], DataFrame]:
    """Return the days to patch incrementally and their users in the ``appended`` rows.

    A day is fully rebuilt unless its summary has at least twice as many events and users as the
    new rows: otherwise filtering by user could shuffle the whole day while saving little
    deduplication work. New rows are read only for days that the journal's row counts do not rule
    out, and summaries only for ``unpublished`` days, whose counts are not yet in the aggregates.
    """
    summarized_days = set(appended.days).intersection(
        warehouse.viewer_days.partitions(), warehouse.viewer_titles.partitions()
    )
    event_count = aggregate(
        "devices.event_count", lit(0).cast("long"), lambda acc, x: acc + x
    )
    daily_counts = (
        warehouse.viewer_days.read(summarized_days & unpublished)
        .groupBy("event_date")
        .agg(F.count("*").alias("users"), F.sum(event_count).alias("events"))
    )
    user_counts = {
        row.event_date: row.users
        for row in daily_counts.collect()
        if row.events >= 2 * appended.sizes[row.event_date]
    }
    user_counts |= _get_patchable_day_user_counts(
        warehouse, appended, summarized_days - unpublished
    )
    users = appended.rows.filter(
        date_partition_filter("event_date", user_counts)
    ).select(*USER_DAY_KEY)
    if not user_counts:
        return set(), users
    users = materialize(users.distinct())
    appended_user_counts = dict(users.groupBy("event_date").count().collect())
    patched_days = {
        day
        for day, user_count in user_counts.items()
        if user_count >= 2 * appended_user_counts.get(day, 0)
    }
    return patched_days, users.filter(date_partition_filter("event_date", patched_days))


def _get_patchable_day_user_counts(
    warehouse: Warehouse, appended: IncrementalBatch, days: set[date]
) -> dict[date, int]:
    """Return active user counts for ``days`` with at least twice the ``appended`` event count."""
    event_counts = (
        warehouse.devices.read(days).groupBy("metric_date").sum("event_count")
    )
    candidate_days = [
        day for day, count in event_counts.collect() if count >= 2 * appended.sizes[day]
    ]
    return dict(
        warehouse.active_users.read(candidate_days)
        .select("metric_date", "dau")
        .collect()
    )


def _compute_membership_changes(warehouse: Warehouse, scope: RefreshScope) -> DataFrame:
    """Return each affected user's ``days``, new ``cohort_date`` and prior cohorts (``were_in``).

    All users of a rebuilt day count as affected. The days in ``scope`` suffice to determine the
    cohort unless a correction removed the user's first start; only then are later days scanned.
    """
    other_days = set(warehouse.viewer_days.partitions()) - scope.rebuilt
    rebuilt_df = warehouse.viewer_days.read(scope.rebuilt)
    patched_df = warehouse.viewer_days.read(scope.patched).join(
        scope.users, USER_DAY_KEY, "left_semi"
    )
    user_activity = rebuilt_df.unionByName(patched_df).groupBy("user_id")
    user_activity = user_activity.agg(
        _first_start_date(), collect_list("event_date").alias("days")
    )
    membership_log = warehouse.memberships.read()
    if other_days:
        affected_users = rebuilt_df.select("user_id").union(
            scope.users.select("user_id")
        )
        membership_log = membership_log.join(affected_users, "user_id", "left_semi")
    prior_memberships = retention.members(membership_log)
    prior_memberships = prior_memberships.groupBy("user_id").agg(
        collect_list("cohort_date").alias("were_in")
    )
    users = user_activity.join(prior_memberships, "user_id", "left")
    users = materialize(users.withColumn("were_in", coalesce("were_in", array())))

    old_cohort = array_min("were_in")
    new_cohort = col("cohort_date")
    start_removed = array_contains("days", old_cohort).eqNullSafe(True) & (
        new_cohort.isNull() | (new_cohort > old_cohort)
    )
    changes = users.withColumn(
        "cohort_date",
        when(start_removed, new_cohort).otherwise(least(old_cohort, new_cohort)),
    )
    if not other_days or max(other_days) <= min(scope.rebuilt | scope.patched):
        return changes
    unresolved_df = changes.filter(start_removed).withColumnRenamed(
        "cohort_date", "seen"
    )
    if (earliest_cohort := unresolved_df.agg(F.min(old_cohort)).first()[0]) is None:
        return changes
    later_activity = warehouse.viewer_days.read(
        [day for day in other_days if day > earliest_cohort]
    )
    first_starts = (
        later_activity.join(unresolved_df, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(_first_start_date())
    )
    resolved_df = unresolved_df.join(first_starts, "user_id", "left").withColumn(
        "cohort_date", least(new_cohort, "seen")
    )
    return changes.filter(~start_removed).unionByName(
        materialize(resolved_df.drop("seen"))
    )


def _collect_affected_cohorts(membership_changes: DataFrame) -> list[Row]:
    """Collect one row per ``cohort`` and change type: users ``joined``, ``left`` or returned."""
    new_cohort = col("cohort_date")

    def build_change_struct(cohort: Column) -> Column:
        joined = ~array_contains("were_in", cohort)
        left = ~cohort.eqNullSafe(new_cohort)
        return struct(
            cohort.alias("cohort"), joined.alias("joined"), left.alias("left")
        )

    in_retention_window = exists(
        "days",
        lambda day: datediff(day, new_cohort).between(0, retention.MAX_DAY_NUMBER),
    )
    changed_df = membership_changes.filter(
        in_retention_window | (col("were_in") != _current_cohort_array())
    )
    return periods_of(
        changed_df,
        explode(
            transform(
                array_union("were_in", _current_cohort_array()), build_change_struct
            )
        ),
    )


def _write_membership_changes(
    warehouse: Warehouse,
    membership_changes: DataFrame,
    affected_cohorts: list[Row],
    position: int,
) -> None:
    """Append cohort additions before removals, so a failure in between cannot drop a user."""

    def append_memberships(cohorts: Column, member: bool) -> None:
        metadata_columns = {"member": lit(member), "position": lit(position)}
        memberships = membership_changes.select(
            "user_id", explode(cohorts).alias("cohort_date")
        )
        warehouse.memberships.append(memberships.withColumns(metadata_columns))

    if any(row.joined for row in affected_cohorts):
        append_memberships(
            array_except(_current_cohort_array(), "were_in"), member=True
        )
    if any(row.left for row in affected_cohorts):
        append_memberships(
            array_except("were_in", _current_cohort_array()), member=False
        )


def _current_cohort_array() -> Column:
    return array_compact(array("cohort_date"))


def _first_start_date() -> Column:
    return F.min(when(col("started") > 0, col("event_date"))).alias("cohort_date")
