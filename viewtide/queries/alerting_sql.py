"""DuckDB SQL reference implementations of the alerting queries."""

from viewtide.queries.shared_sql import (
    METRIC_POINTS,
    SERIES,
    SERVICE_LEVELS,
    approx_gte,
    instant,
    label,
    build_query,
)

# Requires a preceding CTE: breaches(alertname, subject, tick, severity, hold_s, value).
BREACH_RUNS_CTE = """
runs AS (
    SELECT *, min(tick) OVER (PARTITION BY alertname, subject, island) AS since,
           max(tick) OVER (PARTITION BY alertname, subject, island) AS final_tick
    FROM (
        SELECT *, tick - 15000000 * row_number()
            OVER (PARTITION BY alertname, subject ORDER BY tick)
            AS island
        FROM breaches
    )
)"""

GAUGE_BREACHES_CTE = f"""{METRIC_POINTS},
breaches(alertname, subject, tick, severity, hold_s, value) AS (
    SELECT 'ServiceDown', {SERIES}, tick, 'critical', 60, value
    FROM instants WHERE metric = 'up' AND value = 0
    UNION ALL
    SELECT 'KafkaConsumerLag', 'consumergroup=' || consumergroup || ',topic=' || topic, tick,
           'warning', 300, lag
    FROM lags WHERE lag > 1000
)"""

_FIRING_CTE = f"""
firing AS (SELECT DISTINCT *, {label('job')} AS job FROM alert_feed WHERE state = 'firing'),
marked AS (
    SELECT *,
        severity = 'warning' AND EXISTS (
            SELECT 1 FROM firing WHERE severity = 'critical' AND ts = f.ts AND job = f.job
                                   AND alertname = f.alertname) AS muted_by_name_and_job,
        severity = 'warning' AND EXISTS (
            SELECT 1 FROM firing WHERE severity = 'critical' AND ts = f.ts AND job = f.job
        ) AS muted_by_job
    FROM firing f
)"""


def _alert_states_sql(subject_alias: str) -> str:
    return f"""
SELECT alertname, subject AS {subject_alias}, {instant('tick')} AS ts, severity, value,
       {instant('since')} AS active_since,
       CASE WHEN tick - since >= hold_s * 1000000 THEN 'firing' ELSE 'pending' END AS state
FROM runs"""


ERROR_RATE_ALERTS = build_query(
    SERVICE_LEVELS,
    f"""
high AS (SELECT * FROM error_rates WHERE NOT {approx_gte('0.05', 'error_rate')}),
breaches(alertname, subject, tick, severity, hold_s, value) AS (
    SELECT 'HighErrorRate', job, tick, 'warning', 300, error_rate FROM high
    UNION ALL
    SELECT 'SLO_AvailabilityBreach', job, tick, 'critical', 120, 1 - error_rate
    FROM high WHERE job = 'producer'
)""",
    BREACH_RUNS_CTE,
    _alert_states_sql("job"),
)

LATENCY_ALERTS = build_query(
    SERVICE_LEVELS,
    f"""
slow AS (SELECT * FROM latencies WHERE NOT {approx_gte('1', 'p95')}),
breaches(alertname, subject, tick, severity, hold_s, value) AS (
    SELECT 'HighLatencyP95', job, tick, 'warning', 300, p95 FROM slow
    UNION ALL
    SELECT 'SLO_LatencyBreach', job, tick, 'critical', 120, p95 FROM slow WHERE job = 'producer'
)""",
    BREACH_RUNS_CTE,
    _alert_states_sql("job"),
)

GAUGE_ALERTS = build_query(
    GAUGE_BREACHES_CTE, BREACH_RUNS_CTE, _alert_states_sql("series")
)

INHIBIT_ALERTS = build_query(
    _FIRING_CTE,
    f"""
SELECT alertname, severity, {SERIES}, ts, muted_by_name_and_job, muted_by_job FROM marked""",
)

ROUTE_ALERT_GROUPS = build_query(
    _FIRING_CTE,
    f"""
SELECT ts, alertname, job, severity, count(*) AS alerts, min(active_since) AS first_active_since,
       coalesce(string_agg(DISTINCT instance, ',' ORDER BY instance) FILTER (instance <> ''), '')
           AS instances
FROM (SELECT *, {label('instance')} AS instance FROM marked WHERE NOT muted_by_name_and_job)
GROUP BY ALL""",
)

# Each rule has a single severity, so no alert here can inhibit another with the same name.
EVALUATE_ALERT_RULES = build_query(
    f"""
states AS (
    SELECT * FROM ({ERROR_RATE_ALERTS})
    UNION ALL BY NAME SELECT * FROM ({LATENCY_ALERTS})
    UNION ALL BY NAME
    SELECT *, {label('job')} AS job, nullif({label('instance')}, '') AS instance
    FROM ({GAUGE_ALERTS}) LEFT JOIN (
        SELECT DISTINCT 'ServiceDown' AS alertname, {SERIES}, labels
        FROM metric_samples WHERE metric = 'up'
    ) USING (alertname, series)
)""",
    """
SELECT ts, alertname, job, severity, count(*) AS alerts, min(active_since) AS first_active_since,
       coalesce(string_agg(DISTINCT instance, ',' ORDER BY instance), '') AS instances
FROM states WHERE state = 'firing' GROUP BY ALL""",
)

ALERT_EPISODES = f"""
SELECT alertname, severity, series, active_since, count(DISTINCT ts) AS ticks,
       min(ts) FILTER (state = 'firing') AS fired_at, max(ts) AS last_seen,
       coalesce((epoch_us(last_seen) - epoch_us(fired_at)) / 1e6 + 15, 0) AS firing_seconds,
       arg_max(value, ts) AS last_value
FROM (SELECT *, {SERIES} FROM alert_feed) GROUP BY alertname, severity, series, active_since"""
