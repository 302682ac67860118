"""Batch monitoring jobs over the request log and scraped metric samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, xxhash64

from viewtide.functions.numbers import floor_div
from viewtide.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_hour
from viewtide.operators import alerts, instruments, service_levels
from viewtide.operators.requests import load_summary
from viewtide.operators.series import ALL_TIME, SERIES_KEY, STEP_S, Period
from viewtide.session import SizeStats, cached, checkpoint_reliably, size_aggregates
from viewtide.sources.warehouse import Warehouse

ALERT_HISTORY_S = 3600


def instrument_requests(
    warehouse: Warehouse, requests: DataFrame, delivery_id: str | None = None
) -> None:
    """Merge one batch of the request log into the stored counter and histogram samples.

    Requests have no ID, so redelivered batches are deduplicated by ``delivery_id``, which defaults
    to a content checksum. Running totals are carried forward into the last stored hour before the
    batch's first request, and only ticks from that hour onward are rewritten.
    """
    hour = floor_div(col("tick"), MICROS_PER_HOUR)
    with cached(
        instruments.compute_request_increments(requests).withColumn("hour", hour)
    ) as new_increments:
        hourly_stats = (
            new_increments.groupBy("hour").agg(*size_aggregates(*SERIES_KEY)).collect()
        )
        counts_by_hour = {
            hour: row_count for hour, row_count, _ in hourly_stats if hour is not None
        }
        if not counts_by_hour:
            return
        size = SizeStats(
            sum(counts_by_hour.values()),
            sum(text_size for *_, text_size in hourly_stats),
        )
        delivery_df = new_increments.withColumn(
            "delivery", lit(delivery_id or _checksum(requests))
        )
        warehouse.increments.replace(delivery_df, size=size, counts=counts_by_hour)
    first_hour = min(counts_by_hour)
    stored_hours = warehouse.increments.partitions()
    start_hour = max(
        (hour for hour in stored_hours if hour < first_hour), default=first_hour
    )
    next_tick = unix_micros("ts") + STEP_S * MICROS_PER_SECOND
    previous_samples = warehouse.samples.read([start_hour - 1]).withColumn(
        "tick", next_tick
    )
    initial_totals = previous_samples.filter(
        col("tick") == start_hour * MICROS_PER_HOUR
    ).select(*SERIES_KEY, "tick", "value")
    stored_increments = warehouse.increments.read(
        [hour for hour in stored_hours if hour >= start_hour]
    )
    increments = stored_increments.select(*SERIES_KEY, "tick", "amount").union(
        initial_totals
    )
    stats = instruments.compute_accumulation_stats(increments)
    samples = instruments.compute_running_totals(increments, extent=stats).withColumn(
        "hour", epoch_hour("ts")
    )
    warehouse.samples.replace(samples, size=stats.size, counts=stats.samples_by_hour)


def evaluate_alerts(
    warehouse: Warehouse, samples: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Write the state of all six alert rules at each tick in ``period``; return notifications."""
    states = warehouse.publish_report("alert_states", alert_states(samples, period))
    return alerts.group_notifications(states)


def alert_states(
    samples: DataFrame, period: Period, history_s: int = ALERT_HISTORY_S
) -> DataFrame:
    """Return the alert states at each tick in ``period``, identical to a full-history evaluation.

    Rules are evaluated with a lookback of ``history_s`` seconds, which is extended only if an
    alert has been active for the entire lookback window.
    """
    extended_period = period.extended_back(history_s)
    states = period.within(
        alerts.alert_states(extended_period.evaluate(alerts.all_breaches, samples))
    )
    if extended_period.start is None:
        return states
    states = checkpoint_reliably(states)
    needs_longer_lookback = (
        col("active_since") < extended_period.extended_back(-STEP_S).start
    )
    if states.filter(needs_longer_lookback).isEmpty():
        return states
    return alert_states(samples, period, 8 * history_s)


def report_service_levels(
    warehouse: Warehouse, samples: DataFrame, period: Period = ALL_TIME
) -> tuple[DataFrame, DataFrame]:
    """Write and return the SLI checks for ``period`` and the last tick's verdict (as JSON)."""
    checks = warehouse.publish_report(
        "sli_checks", service_levels.sli_checks(samples, period)
    )
    verdict = warehouse.publish_report(
        "sli_verdict", service_levels.sli_verdict(checks), "json"
    )
    return checks, verdict


def report_load(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Write the load summary of a request log as JSON and return it."""
    return warehouse.publish_report("load_summary", load_summary(requests), "json")


def _checksum(df: DataFrame) -> str:
    """Return a checksum of ``df`` that is independent of row order."""
    return f"content{df.agg(F.sum(xxhash64(*df.columns).cast('decimal(38,0)'))).first()[0]}"
