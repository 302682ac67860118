"""DuckDB reference SQL for the streaming queries' final results, computed over the full tables."""

from viewtide.queries.alerting_sql import GAUGE_BREACHES_CTE, BREACH_RUNS_CTE
from viewtide.queries.facts_sql import COMPACT_EVENT_TABLE
from viewtide.queries.product_sql import COHORT_RETENTION, TOP_MOVIES_DAILY
from viewtide.queries.shared_sql import (
    AGGREGATES,
    ENRICHED_REQUESTS,
    bucket_quantile,
    instant,
    build_query,
    ceil_to_tick,
)

_WINDOWED_REQUESTS = f"""{ENRICHED_REQUESTS},
windowed AS (
    SELECT job, fault, duration_s, range_s,
           unnest(range({ceil_to_tick('(us + 1)')}, us + range_s * 1000000 + 1, 15000000)) AS tick
    FROM (SELECT *, unnest([60, 300]) AS range_s FROM measured)
), windows AS (
    SELECT job, range_s, tick, count(*) AS requests, count(fault) AS errors,
           count(*) FILTER (duration_s > 1) AS slow, avg(duration_s) AS mean_s
    FROM windowed GROUP BY ALL
)"""


def _state_changes_sql(subject_alias: str, source_table: str) -> str:
    return f"""
SELECT alertname, subject AS {subject_alias}, {instant('moment')} AS ts, severity, state,
       {instant('since')} AS active_since
FROM (
    SELECT *, 'pending' AS state, tick AS moment FROM runs WHERE tick = since
    UNION ALL SELECT *, 'firing', tick FROM runs WHERE tick = since + hold_s * 1000000
    UNION ALL SELECT *, 'resolved', tick + 15000000 FROM runs WHERE tick = final_tick
) WHERE moment <= (SELECT epoch_us(max(ts)) FROM {source_table})"""


STREAM_DEDUP_EVENTS = COMPACT_EVENT_TABLE

STREAM_TOP_MOVIES = TOP_MOVIES_DAILY

STREAM_COHORT_RETENTION = COHORT_RETENTION

STREAM_REFRESH_LATE_DAYS = build_query(
    AGGREGATES,
    """
SELECT metric_date, dau, started, finished, conversion_rate, total_views, avg_seconds
FROM totals WHERE dau > 0""",
)

STREAM_REQUEST_METRICS = build_query(
    _WINDOWED_REQUESTS,
    f"""
buckets AS (
    SELECT job, range_s, tick, le, count(*) FILTER (duration_s <= le) AS n, count(*) AS total
    FROM (
        SELECT *, unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 'inf'::DOUBLE]) AS le
        FROM windowed
    ) GROUP BY ALL
), latencies AS (
    SELECT job, range_s, tick, {bucket_quantile(0.95)} AS p95_s
    FROM (
        SELECT *, lag(le) OVER rising AS lower_le, lag(n, 1, 0) OVER rising AS lower_n
        FROM buckets WINDOW rising AS (PARTITION BY job, range_s, tick ORDER BY le)
    ) GROUP BY job, range_s, tick
)""",
    f"""
SELECT job, range_s, {instant('tick')} AS window_end, requests, errors,
       requests / range_s AS per_second, errors / requests AS error_rate, mean_s, p95_s
FROM windows JOIN latencies USING (job, range_s, tick)""",
)

STREAM_REQUEST_ALERTS = build_query(
    _WINDOWED_REQUESTS,
    """
rules(alertname, severity, hold_s, only_job, signal) AS (VALUES
    ('HighErrorRate', 'warning', 300, NULL, 'errors'),
    ('SLO_AvailabilityBreach', 'critical', 120, 'producer', 'errors'),
    ('HighLatencyP95', 'warning', 300, NULL, 'slow'),
    ('SLO_LatencyBreach', 'critical', 120, 'producer', 'slow')
), breaches AS (
    SELECT alertname, job AS subject, tick, severity, hold_s
    FROM windows JOIN rules ON job = coalesce(only_job, job)
    WHERE range_s = 300 AND 20 * CASE signal WHEN 'errors' THEN errors ELSE slow END > requests
)""",
    BREACH_RUNS_CTE,
    _state_changes_sql("job", "request_log"),
)

STREAM_GAUGE_ALERTS = build_query(
    GAUGE_BREACHES_CTE, BREACH_RUNS_CTE, _state_changes_sql("series", "metric_samples")
)
