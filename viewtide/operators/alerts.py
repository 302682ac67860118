"""Alert rule evaluation, state transitions, and the inhibition and grouping of firing alerts.

A *breach* is one row per rule, label set and evaluation tick at which the rule's condition is true.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    create_map,
    explode,
    inline,
    lag,
    lit,
    max_by,
    nullif,
    sort_array,
    struct,
    when,
)

from viewtide import metric_names as names
from viewtide.functions.histograms import bucket_quantile
from viewtide.functions.labels import label, label_set
from viewtide.functions.numbers import is_above
from viewtide.functions.times import epoch_hour, add_seconds, seconds_between
from viewtide.operators import service_levels
from viewtide.operators.request_windows import BUCKET_COLUMNS
from viewtide.operators.series import (
    LONG_RANGE_S,
    STEP_S,
    series_selector,
    metric_value,
)
from viewtide.operators.skew import lookup_join
from viewtide.session import checkpoint_reliably

WARNING, CRITICAL = "warning", "critical"
PENDING = "pending"
FIRING = "firing"
RESOLVED = "resolved"


class AlertRule(NamedTuple):
    """A rule that fires after being breached for ``hold_s``, optionally scoped to one ``job``."""

    name: str
    severity: str
    hold_s: int
    job: str | None = None


# Alert rules and their thresholds.
HIGH_ERROR_RATE = AlertRule("HighErrorRate", WARNING, 300)
HIGH_LATENCY = AlertRule("HighLatencyP95", WARNING, 300)
SERVICE_DOWN = AlertRule("ServiceDown", CRITICAL, 60)
CONSUMER_LAG = AlertRule("KafkaConsumerLag", WARNING, 300)
AVAILABILITY_SLO = AlertRule(
    "SLO_AvailabilityBreach", CRITICAL, 120, names.PRODUCER_JOB
)
LATENCY_SLO = AlertRule("SLO_LatencyBreach", CRITICAL, 120, names.PRODUCER_JOB)
MAX_ERROR_RATE = 0.05
MAX_P95_S = 1.0
MAX_LAG = 1000

ALERT_KEY = ["alertname", "labels", "severity", "hold_s"]
INHIBIT_EQUAL = ("alertname", "job")
ROUTE_GROUP_BY = ("alertname", "job", "severity")


def find_error_breaches(samples: DataFrame) -> DataFrame:
    """Find breaches of the error-rate and availability rules from the request counters."""
    return find_request_breaches(
        samples.filter(series_selector(names.REQUESTS, names.ERRORS))
    )


def find_latency_breaches(samples: DataFrame) -> DataFrame:
    """Find breaches of the two latency rules from the duration histograms."""
    return find_request_breaches(
        samples.filter(series_selector(names.REQUEST_DURATION.bucket))
    )


def find_request_breaches(samples: DataFrame) -> DataFrame:
    """Find breaches of the four error and latency rules, computing all counter rates together."""
    p95 = bucket_quantile(col("buckets"), 0.95)
    job_metrics = service_levels.job_health(samples).withColumn("p95_s", p95)
    return _evaluate_request_rules(
        job_metrics,
        is_above(col("error_rate"), MAX_ERROR_RATE),
        is_above(col("p95_s"), MAX_P95_S),
    )


def find_gauge_breaches(samples: DataFrame) -> DataFrame:
    """Find breaches of the service-down and consumer-lag rules, aligning both gauges together."""
    series = service_levels.build_gauge_series(samples, names.UP, names.CONSUMER_LAG)
    value = col("value")
    return find_breaches(
        series,
        col("labels"),
        {
            SERVICE_DOWN: (metric_value(names.UP) == 0, value),
            CONSUMER_LAG: (metric_value(names.CONSUMER_LAG) > MAX_LAG, value),
        },
    )


def all_breaches(samples: DataFrame) -> DataFrame:
    """Find breaches of all six rules."""
    return find_request_breaches(samples).unionByName(find_gauge_breaches(samples))


def find_window_breaches(windows: DataFrame) -> DataFrame:
    """Find breaches of the four error and latency rules from exact request window counts."""
    long_windows = windows.filter(col("range_s") == LONG_RANGE_S).withColumnRenamed(
        "window_end", "ts"
    )
    fast_ratio = col(BUCKET_COLUMNS[MAX_P95_S]) / col("requests")
    return _evaluate_request_rules(
        long_windows, col("error_rate") > MAX_ERROR_RATE, fast_ratio < 0.95
    )


def find_breaches(
    df: DataFrame, labels: Column, rules: dict[AlertRule, tuple[Column, Column]]
) -> DataFrame:
    """Return the breaches in ``df``; ``rules`` maps each rule to (condition, reported value)."""
    rule_structs = [
        struct(
            lit(rule.name).alias("alertname"),
            lit(rule.severity).alias("severity"),
            lit(rule.hold_s).alias("hold_s"),
            value.alias("value"),
            (
                condition if rule.job is None else condition & (col("job") == rule.job)
            ).alias("breached"),
        )
        for rule, (condition, value) in rules.items()
    ]
    evaluations = df.select(labels.alias("labels"), "ts", inline(array(*rule_structs)))
    return evaluations.filter("breached").select(*ALERT_KEY, "ts", "value")


def alert_states(breaches: DataFrame) -> DataFrame:
    """Annotate each breach with the start of its consecutive run and its pending or firing state.

    Runs are first computed within each hour. Only those that touch an hour boundary are then
    merged, so the task that handles an alert's full history gets at most two rows per hour.
    """
    hourly = _with_active_since(
        breaches.withColumn("hour", epoch_hour("ts")), "ts", "ts", "hour"
    )
    hourly = checkpoint_reliably(hourly.withColumnRenamed("active_since", "first"))
    intervals = hourly.groupBy(*ALERT_KEY, "first").agg(F.max("ts").alias("last"))
    prev_tick_hour = epoch_hour(add_seconds("first", -STEP_S))
    next_tick_hour = epoch_hour(add_seconds("last", STEP_S))
    boundary_runs = _with_active_since(
        intervals.filter(prev_tick_hour != next_tick_hour), "first", "last"
    )
    active_since = coalesce("active_since", "first")
    state = when(
        seconds_between(active_since, "ts") >= col("hold_s"), FIRING
    ).otherwise(PENDING)
    states = hourly.join(boundary_runs.drop("last"), [*ALERT_KEY, "first"], "left")
    states = states.withColumns({"active_since": active_since, "state": state})
    return states.drop("hold_s", "hour", "first")


def merge_breach_intervals(
    intervals: DataFrame, start_col: str, end_col: str, *partition_cols: str
) -> DataFrame:
    """Merge each alert's adjacent intervals into runs from ``active_since`` to ``last_breach``.

    An interval covers the ticks from ``start_col`` to ``end_col``, inclusive. Intervals that
    differ in any of ``partition_cols`` are not merged.
    """
    runs = _with_active_since(intervals, start_col, end_col, *partition_cols)
    return runs.groupBy(*ALERT_KEY, *partition_cols, "active_since").agg(
        F.max(end_col).alias("last_breach")
    )


def get_state_transitions(runs: DataFrame) -> DataFrame:
    """Return when each run became pending, fired (if it lasted long enough) and was resolved."""
    fires_at = add_seconds("active_since", col("hold_s"))
    state_timestamps = create_map(
        lit(PENDING),
        col("active_since"),
        lit(FIRING),
        when(fires_at <= col("last_breach"), fires_at),
        lit(RESOLVED),
        add_seconds("last_breach", STEP_S),
    )
    transitions = runs.select(
        *ALERT_KEY, "active_since", explode(state_timestamps).alias("state", "ts")
    )
    return transitions.filter(col("ts").isNotNull()).drop("hold_s")


def firing(alerts: DataFrame) -> DataFrame:
    """Return the deduplicated firing alerts, with the ``job`` label extracted to a column."""
    return (
        alerts.filter(col("state") == FIRING).distinct().withColumn("job", label("job"))
    )


def flag_inhibited_alerts(
    alerts: DataFrame,
    equal_cols: Sequence[str] = INHIBIT_EQUAL,
    output_col: str = "muted",
) -> DataFrame:
    """Flag firing warnings that match a critical alert on ``ts`` and ``equal_cols``."""
    join_keys = ["ts", *equal_cols]
    severity = col("severity")
    critical = (
        alerts.filter(severity == CRITICAL)
        .groupBy(*join_keys)
        .agg(lit(True).alias(output_col))
    )
    joined = lookup_join(alerts, critical, join_keys, "left")
    return joined.withColumn(
        output_col, col(output_col).isNotNull() & (severity == WARNING)
    )


def group_notifications(
    alerts: DataFrame, group_cols: Sequence[str] = ROUTE_GROUP_BY
) -> DataFrame:
    """Group firing, uninhibited alerts into one notification per tick and ``group_cols``."""
    uninhibited = flag_inhibited_alerts(firing(alerts)).filter(~col("muted"))
    instances = collect_set(nullif(label("instance"), lit("")))
    return uninhibited.groupBy("ts", *group_cols).agg(
        count("*").alias("alerts"),
        F.min("active_since").alias("first_active_since"),
        array_join(sort_array(instances), ",").alias("instances"),
    )


def summarize_episodes(alerts: DataFrame) -> DataFrame:
    """Return one row per alert activation. Missing ticks do not split an episode."""
    episode_key = ["alertname", "severity", "labels", "active_since"]
    fired_at = F.min(when(col("state") == FIRING, col("ts")))
    firing_seconds = coalesce(seconds_between(fired_at, F.max("ts")) + STEP_S, lit(0.0))
    return (
        alerts.distinct()
        .groupBy(*episode_key)
        .agg(
            count("*").alias("ticks"),
            fired_at.alias("fired_at"),
            F.max("ts").alias("last_seen"),
            firing_seconds.alias("firing_seconds"),
            max_by("value", "ts").alias("last_value"),
        )
    )


def _evaluate_request_rules(
    job_metrics: DataFrame, is_failing: Column, is_slow: Column
) -> DataFrame:
    error_rate = col("error_rate")
    p95 = col("p95_s")
    return find_breaches(
        job_metrics,
        label_set("job"),
        {
            HIGH_ERROR_RATE: (is_failing, error_rate),
            AVAILABILITY_SLO: (is_failing, 1 - error_rate),
            HIGH_LATENCY: (is_slow, p95),
            LATENCY_SLO: (is_slow, p95),
        },
    )


def _with_active_since(
    intervals: DataFrame, start_col: str, end_col: str, *partition_cols: str
) -> DataFrame:
    window = Window.partitionBy(*ALERT_KEY, *partition_cols).orderBy(start_col)
    is_contiguous = seconds_between(lag(end_col).over(window), start_col).eqNullSafe(
        STEP_S
    )
    with_starts = intervals.withColumn(
        "run_start", when(~is_contiguous, col(start_col))
    )
    return with_starts.withColumn("active_since", F.max("run_start").over(window)).drop(
        "run_start"
    )
