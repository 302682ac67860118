"""Queries that evaluate alert rules on metric samples and process the alert feed."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.functions.labels import label_columns, format_series_name
from viewtide.operators import alerts
from viewtide.plans import monitoring
from viewtide.sources.inputs import read_input
from viewtide.sources.warehouse import Warehouse

STATE_COLUMNS = ("ts", "severity", "value", "active_since", "state")


def error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-tick pending and firing alerts for the error-rate and availability rules."""
    states = alerts.alert_states(
        alerts.find_error_breaches(_read_metric_samples(spark, data_dir))
    )
    return states.select("alertname", *label_columns("job"), *STATE_COLUMNS)


def latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-tick pending and firing alerts for the two p95 latency rules."""
    states = alerts.alert_states(
        alerts.find_latency_breaches(_read_metric_samples(spark, data_dir))
    )
    return states.select("alertname", *label_columns("job"), *STATE_COLUMNS)


def gauge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-tick pending and firing alerts for the target-down and consumer-lag rules."""
    states = alerts.alert_states(
        alerts.find_gauge_breaches(_read_metric_samples(spark, data_dir))
    )
    return states.select("alertname", format_series_name(), *STATE_COLUMNS)


def evaluate_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all six rules at every tick, then apply inhibition and group the firing alerts."""
    return monitoring.evaluate_alerts(
        Warehouse.scratch(spark), _read_metric_samples(spark, data_dir)
    )


def inhibit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag firing alerts inhibited by a critical alert, matched on name and job or on job only."""
    match_labels_by_flag = {
        "muted_by_name_and_job": ["alertname", "job"],
        "muted_by_job": ["job"],
    }
    firing = alerts.firing(_read_alert_feed(spark, data_dir))
    for flag_column, match_labels in match_labels_by_flag.items():
        firing = alerts.flag_inhibited_alerts(firing, match_labels, flag_column)
    return firing.select(
        "alertname", "severity", format_series_name(), "ts", *match_labels_by_flag
    )


def route_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the feed's uninhibited firing alerts by tick, name, job and severity."""
    return alerts.group_notifications(_read_alert_feed(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's per-tick alert states into episodes."""
    return alerts.summarize_episodes(_read_alert_feed(spark, data_dir)).select(
        "alertname",
        "severity",
        format_series_name(),
        *(
            "active_since",
            "ticks",
            "fired_at",
            "last_seen",
            "firing_seconds",
            "last_value",
        ),
    )


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "metric_samples")


def _read_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "alert_feed")
