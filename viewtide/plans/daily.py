"""Daily job that builds the aggregate tables, user registry, mart and archive from the fact table.

Every step is idempotent, overwriting or skipping earlier output, so an interrupted run can be
completed by rerunning it.
"""

import logging
import time
from collections.abc import Callable, Collection
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtide.operators.audits import FAILURE, FRESH, SUCCESS, audit_stale_days
from viewtide.operators.summary import unpivot_metrics_with_nulls
from viewtide.plans import aggregates, condensing, publishing
from viewtide.session import run_concurrently
from viewtide.sources.literals import create_literal_df, periods_of
from viewtide.sources.warehouse import Warehouse

BACKFILL_DAYS = 8

log = logging.getLogger(__name__)


class DayReport(NamedTuple):
    """Run result for one day. All fields except ``metrics`` are written to the run log."""

    run_id: int
    target_date: date
    started_at: datetime
    duration_s: float
    status: str
    records_processed: int | None
    error: str | None
    metrics: dict | None


def date_range(first: date, last: date) -> list[date]:
    """Return the dates from ``first`` to ``last``, inclusive."""
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def run_day(
    warehouse: Warehouse, day: date | None = None, stored: DataFrame | None = None
) -> DayReport:
    """Run the job for one day, by default yesterday in UTC."""
    [report] = run_days(
        warehouse, [day or datetime.now(UTC).date() - timedelta(1)], stored
    )
    return report


def backfill(
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
    stored: DataFrame | None = None,
) -> list[DayReport]:
    """Run the job for a range of days, by default today in UTC and the seven days before."""
    last = last or datetime.now(UTC).date()
    first = first or last - timedelta(BACKFILL_DAYS - 1)
    return run_days(warehouse, date_range(first, last), stored)


def publish_stale_partitions(warehouse: Warehouse) -> list[DayReport]:
    """Run the job for days with new rows, and refresh only retention for other stale cohorts."""
    days, cohorts = condensing.refresh_summaries(warehouse)
    if cohorts := cohorts - days:
        now = datetime.now(UTC)
        summary = aggregates.refresh_cohorts(warehouse, cohorts, now)
        publishing.upsert_metrics(warehouse, unpivot_metrics_with_nulls(summary), now)
        publishing.export_archive(warehouse, cohorts)
        condensing.mark_published(warehouse, (), cohorts)
    return run_days(warehouse, days)


def catch_up(warehouse: Warehouse, stored: DataFrame | None = None) -> list[DayReport]:
    """Run the job for every day that was never built or has new rows since its last successful run.

    When reading the warehouse's fact table, also reprocess the cohorts affected by those rows.
    """
    events = warehouse.events.read() if stored is None else stored
    stale_days_df = audit_stale_days(events, warehouse.runs.read()).filter(
        col("state") != FRESH
    )
    stale_partitions = condensing.refresh_summaries(warehouse) if stored is None else ()
    return run_days(
        warehouse,
        set(periods_of(stale_days_df, "event_date")).union(*stale_partitions),
        stored,
    )


def run_days(
    warehouse: Warehouse, days: Collection[date], stored: DataFrame | None = None
) -> list[DayReport]:
    """Publish ``days`` from the ``stored`` events, by default the warehouse's fact table.

    All days share one query plan. Aggregation and export failures are reported per day and do not
    block the remaining days.
    """
    started_at = datetime.now(UTC)
    run_id = time.time_ns()
    timer_start = time.perf_counter()
    days = sorted(set(days), reverse=True)
    metrics_by_day: dict[date, dict] = {}

    def publish_batch(batch_days: list[date]) -> None:
        if stored is None:
            others_published = condensing.refresh_summaries(warehouse).days.issubset(
                batch_days
            )
            daily_aggregates = aggregates.aggregate_from_summaries(
                warehouse, batch_days, others_published
            )
        else:
            daily_aggregates = aggregates.aggregate_from_events(stored, batch_days)
        summary = aggregates.refresh_aggregates(
            warehouse, daily_aggregates, batch_days, started_at
        )
        rows, *_ = run_concurrently(
            warehouse.spark,
            summary.collect,
            lambda: publishing.register_viewers(
                warehouse, daily_aggregates.starts, started_at
            ),
            lambda: publishing.upsert_metrics(
                warehouse, unpivot_metrics_with_nulls(summary), started_at
            ),
        )
        metrics_by_day.update(
            {row.metric_date: row.asDict(recursive=True) for row in rows}
        )

    errors = _run_with_bisection("aggregation", publish_batch, days)
    published_days = [day for day in days if day not in errors]
    errors |= _run_with_bisection(
        "export",
        lambda batch_days: publishing.export_archive(warehouse, batch_days),
        published_days,
    )
    if stored is None:
        successful_days = set(days).difference(errors)
        condensing.mark_published(warehouse, successful_days, successful_days)

    duration_s = time.perf_counter() - timer_start
    reports = [
        DayReport(
            run_id + offset,
            day,
            started_at,
            duration_s,
            FAILURE if day in errors else SUCCESS,
            metrics_by_day.get(day, {}).get("records_processed"),
            errors.get(day),
            metrics_by_day.get(day),
        )
        for offset, day in enumerate(days)
    ]
    if reports:
        run_log_rows = [report[:-1] for report in reports]
        warehouse.runs.append(
            create_literal_df(
                warehouse.spark, run_log_rows, warehouse.runs.schema
            ).coalesce(1)
        )
    return reports


def raise_on_failure(reports: Collection[DayReport]) -> None:
    """Raise a ``RuntimeError`` listing the failed days in ``reports``, if any."""
    failures = [
        f"{report.target_date}: {report.error}" for report in reports if report.error
    ]
    if failures:
        raise RuntimeError("; ".join(failures))


def _run_with_bisection(
    step: str, action: Callable[[list[date]], None], days: list[date]
) -> dict[date, str]:
    """Run ``action`` on all days, bisecting on failure, and return the error per failed day."""
    if not days:
        return {}
    try:
        action(days)
        return {}
    except Exception as error:
        if len(days) == 1:
            log.exception("%s failed for %s", step, days[0])
            return {days[0]: f"{step} failed: {error}"}
    midpoint = len(days) // 2
    # Process older days first so the registry still records each new viewer's earliest date.
    return _run_with_bisection(step, action, days[midpoint:]) | _run_with_bisection(
        step, action, days[:midpoint]
    )
