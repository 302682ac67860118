"""DuckDB SQL that defines the expected results of the telemetry queries."""

from viewtide.queries.shared_sql import (
    ENRICHED_REQUESTS,
    METRIC_POINTS,
    SERIES,
    SERVICE_LEVELS,
    approx_gte,
    instant,
    label,
    rates,
    build_query,
    ceil_to_tick,
)

_TICK_AS_TS = f"{instant('tick')} AS ts"
_MICROS_PER_HOUR = 3_600_000_000


def _status_band_sql(expr: str, yellow_threshold: float, red_threshold: float) -> str:
    return f"""CASE WHEN {approx_gte(expr, red_threshold)} THEN 'red'
        WHEN {approx_gte(expr, yellow_threshold)} THEN 'yellow' WHEN {expr} IS NOT NULL THEN 'green' END"""


SELECT_SERIES = build_query(
    METRIC_POINTS,
    f"""
SELECT metric, {SERIES}, {instant('us')} AS ts, value FROM points
WHERE metric = 'up' AND {label('job')} = 'producer'
   OR metric = 'kafka_consumergroup_lag' AND {label('consumergroup')} = 'clickhouse-raw-consumer'
   OR metric = 'pg_stat_database_tup_fetched' AND {label('job')} = 'postgres'
      AND {label('datname')} = 'aggregates'""",
)

INSTANT_VALUES = build_query(
    METRIC_POINTS,
    f"""
SELECT metric, {SERIES}, {_TICK_AS_TS}, {instant('sample_us')} AS sample_ts, value FROM instants""",
)

SERIES_STATS = build_query(
    METRIC_POINTS,
    f"""
SELECT metric, series, count(*) AS samples, avg(value) AS mean_value, max(value) AS max_value,
       sum(value) AS sum_value, {instant('max(us)')} AS last_ts, arg_max(value, us) AS last_value
FROM (SELECT *, {SERIES} FROM points) GROUP BY metric, series""",
)

COUNTER_RATE = build_query(
    METRIC_POINTS,
    rates(60),
    f"""
SELECT metric, {SERIES}, {_TICK_AS_TS}, value AS rate, value * 60 AS increase FROM rates_60
WHERE regexp_matches(metric, '(_total|_bucket|_sum|_seconds_count)$') OR metric IN (
    'pg_stat_database_tup_fetched', 'pg_stat_database_tup_inserted',
    'ClickHouseProfileEvents_InsertedRows'
)""",
)

SERIES_RATIO = build_query(
    METRIC_POINTS,
    rates(300),
    f"""
SELECT {SERIES}, {_TICK_AS_TS}, spent.value / nullif(served.value, 0) AS mean_seconds
FROM rates_300 spent JOIN rates_300 served USING (labels, tick)
WHERE spent.metric = 'http_request_duration_seconds_sum'
  AND served.metric = 'http_request_duration_seconds_count'""",
)

REQUEST_RATE = build_query(
    METRIC_POINTS,
    rates(60),
    f"""
SELECT {_TICK_AS_TS}, {label('job')} AS job, {label('endpoint')} AS endpoint, sum(value) AS per_second
FROM rates_60 WHERE metric = 'http_requests_total' GROUP BY ALL""",
)

PUBLISHED_PER_MINUTE = build_query(
    METRIC_POINTS,
    rates(60),
    f"""
SELECT {_TICK_AS_TS}, {label('event_type')} AS event_type, 60 * sum(value) AS events
FROM rates_60 WHERE metric = 'events_published_total' AND {label('job')} = 'producer'
    GROUP BY ALL""",
)

ERROR_RATE_AVAILABILITY = build_query(
    SERVICE_LEVELS,
    f"""
SELECT {_TICK_AS_TS}, job, error_rate, 1 - error_rate AS availability,
       {_status_band_sql('error_rate', 0.01, 0.05)} AS band
FROM error_rates""",
)

ERROR_RATE_BY_TYPE = build_query(
    METRIC_POINTS,
    rates(60),
    f"""
typed AS (
    SELECT tick, {label('job')} AS job, {label('error_type')} AS error_type, sum(value) AS errors
    FROM rates_60 WHERE metric = 'http_request_errors_total' GROUP BY ALL
), served AS (
    SELECT tick, {label('job')} AS job, sum(value) AS requests
    FROM rates_60 WHERE metric = 'http_requests_total' GROUP BY ALL
)""",
    f"""
SELECT {_TICK_AS_TS}, job, error_type, errors / nullif(requests, 0) AS share
FROM typed JOIN served USING (tick, job)""",
)

LATENCY_QUANTILES = build_query(
    SERVICE_LEVELS,
    f"""
SELECT {_TICK_AS_TS}, job, p50, p95, p99, {_status_band_sql('p95', 0.3, 0.5)} AS band FROM latencies""",
)

CONSUMER_LAG = build_query(
    METRIC_POINTS, f"SELECT {_TICK_AS_TS}, * EXCLUDE tick FROM lags"
)

BROKER_STATUS_BANDS = build_query(
    METRIC_POINTS,
    f"""
SELECT 'brokers' AS gauge, {SERIES}, {_TICK_AS_TS}, value,
       CASE WHEN value >= 2 THEN 'green' WHEN value >= 1 THEN 'yellow' ELSE 'red' END AS band
FROM instants WHERE metric = 'kafka_brokers'
UNION ALL
SELECT 'partitions', '', {_TICK_AS_TS}, sum(value), {_status_band_sql('sum(value)', 50, 100)}
FROM instants WHERE metric = 'kafka_topic_partitions' GROUP BY tick""",
)

SLI_REPORT = build_query(
    SERVICE_LEVELS,
    f"""
ticks AS (
    SELECT unnest(range({ceil_to_tick('epoch_us(min(ts))')}, epoch_us(max(ts)) + 1, 15000000)) AS tick
    FROM metric_samples
), indicators AS (
    SELECT tick,
        coalesce((SELECT 1000 * p95 FROM latencies WHERE tick = t.tick AND job = 'producer'), 0)
            AS p95_ms,
        coalesce((SELECT 100 * error_rate FROM error_rates
            WHERE tick = t.tick AND job = 'producer'), 0)
            AS error_pct,
        coalesce((SELECT sum(lag) FROM lags
                  WHERE tick = t.tick AND consumergroup = 'clickhouse-raw-consumer'), 0) AS lag,
        tick IN (SELECT tick FROM instants
                 WHERE metric = 'up' AND {label('job')} = 'producer' AND value = 1) AS producer_up
    FROM ticks t
)""",
    f"""
SELECT {_TICK_AS_TS}, p95_ms, error_pct, lag, NOT {approx_gte('p95_ms', 500)} AS latency_ok,
       NOT {approx_gte('error_pct', 1)} AS errors_ok, NOT {approx_gte('lag', 10000)} AS lag_ok,
       producer_up, latency_ok AND errors_ok AND lag_ok AND producer_up AS passed
FROM indicators""",
)

REFRESH_SERVICE_DASHBOARD = build_query(
    f"quantiles AS ({LATENCY_QUANTILES})",
    f"""
panel_points AS (
    SELECT 'request_rate' AS panel, 'endpoint=' || endpoint || ',job=' || job AS series, ts,
           per_second AS value, NULL::VARCHAR AS band
    FROM ({REQUEST_RATE})
    UNION ALL SELECT 'error_share', 'error_type=' || error_type || ',job=' || job, ts, share, NULL
    FROM ({ERROR_RATE_BY_TYPE})
    UNION ALL SELECT 'published_per_minute', 'event_type=' || event_type, ts, events, NULL
    FROM ({PUBLISHED_PER_MINUTE})
    UNION ALL SELECT 'producer_error_rate', 'job=producer', ts, error_rate, band
    FROM ({ERROR_RATE_AVAILABILITY}) WHERE job = 'producer'
    UNION ALL SELECT 'producer_p95', 'job=producer', ts, p95, band
    FROM quantiles WHERE job = 'producer'
    UNION ALL
    SELECT 'latency', 'job=' || job || ',quantile=' || unnest(['p50', 'p95', 'p99']), ts,
           unnest([p50, p95, p99]), NULL
    FROM quantiles
)""",
    """
SELECT *, avg(value) OVER line AS mean_value, max(value) OVER line AS max_value,
       sum(value) OVER line AS sum_value, arg_max(value, ts) OVER line AS last_value
FROM panel_points WHERE value IS NOT NULL WINDOW line AS (PARTITION BY panel, series)""",
)

REFRESH_INFRASTRUCTURE_DASHBOARD = build_query(
    METRIC_POINTS,
    rates(60),
    f"""
lines AS (
    SELECT metric, {SERIES}, tick, value FROM instants
    WHERE metric IN ('kafka_brokers', 'pg_stat_activity_count',
                     'ClickHouseAsyncMetrics_MemoryResident', 'ClickHouseMetrics_Query')
    UNION ALL
    SELECT 'kafka_consumergroup_lag', 'consumergroup=' || consumergroup || ',topic=' || topic,
           tick, lag
    FROM lags
    UNION ALL
    SELECT metric, '', tick, sum(value) FROM instants
    WHERE metric = 'kafka_topic_partitions' GROUP BY metric, tick
    UNION ALL
    SELECT metric, {SERIES}, tick, value FROM rates_60
    WHERE metric = 'ClickHouseProfileEvents_InsertedRows' OR {label('datname')} = 'aggregates'
      AND metric IN ('pg_stat_database_tup_fetched', 'pg_stat_database_tup_inserted')
)""",
    """
SELECT metric, series, count(*) AS ticks, avg(value) AS mean_value, max(value) AS max_value,
       arg_max(value, tick) AS last_value
FROM lines GROUP BY ALL""",
)

CLASSIFY_REQUESTS = build_query(
    ENRICHED_REQUESTS,
    """
SELECT job, method, endpoint, recorded AS status, coalesce(fault, '') AS error_type,
       count(*) AS requests
FROM measured GROUP BY ALL""",
)

INSTRUMENT_REQUESTS = build_query(
    ENRICHED_REQUESTS,
    f"""
observed AS (
    SELECT *, 'http_requests_total' AS metric, recorded::VARCHAR AS detail, 1::DOUBLE AS amount
    FROM measured
    UNION ALL SELECT *, 'http_request_errors_total', fault, 1 FROM measured WHERE fault IS NOT NULL
    UNION ALL SELECT *, 'http_request_duration_seconds_count', '', 1 FROM measured
    UNION ALL SELECT *, 'http_request_duration_seconds_sum', '', duration_s FROM measured
    UNION ALL
    SELECT * EXCLUDE le, 'http_request_duration_seconds_bucket', le, (duration_s <= le::DOUBLE)::INT
    FROM (
        SELECT *, unnest(string_split('0.005 0.01 0.025 0.05 0.1 0.25 0.5 1.0 2.5 5.0 +Inf', ' '))
            AS le
        FROM measured
    )
), per_tick AS (
    SELECT job, instance, method, endpoint, metric, detail, {ceil_to_tick('us')} AS tick,
           sum(amount) AS amount
    FROM observed GROUP BY ALL
), grid AS (
    SELECT job, instance, method, endpoint, metric, detail,
           unnest(range(min(tick), (SELECT max(tick) FROM per_tick) + 1, 15000000)) AS tick
    FROM per_tick GROUP BY job, instance, method, endpoint, metric, detail
)""",
    f"""
SELECT job, instance, method, endpoint, metric, detail, {_TICK_AS_TS}, sum(amount) OVER (
           PARTITION BY job, instance, method, endpoint, metric, detail ORDER BY tick
       ) AS value
FROM grid NATURAL LEFT JOIN per_tick""",
)

AGGREGATION_RUN_METRICS = build_query(
    f"""
ended AS (SELECT *, epoch_us(started_at) + round(duration_s * 1e6)::BIGINT AS us
    FROM aggregation_runs),
ticks AS (
    SELECT unnest(range({ceil_to_tick('min(us)', _MICROS_PER_HOUR)}, max(us) + {_MICROS_PER_HOUR}, {_MICROS_PER_HOUR})) AS tick
        FROM ended
), covered AS (SELECT *, {_TICK_AS_TS} FROM ticks JOIN ended ON us <= tick)""",
    """
SELECT 'aggregation_runs_total' AS metric, status AS detail, ts, count(*)::DOUBLE AS value
FROM covered GROUP BY status, ts
UNION ALL SELECT 'aggregation_duration_seconds_count', '', ts, count(*) FROM covered GROUP BY ts
UNION ALL SELECT 'aggregation_duration_seconds_sum', '', ts, sum(duration_s) FROM covered
    GROUP BY ts
UNION ALL
SELECT 'aggregation_duration_seconds_bucket', le, ts, count(*) FILTER (duration_s <= le::DOUBLE)
FROM (
    SELECT *, unnest(string_split('1.0 5.0 10.0 30.0 60.0 120.0 300.0 +Inf', ' ')) AS le
        FROM covered
) GROUP BY le, ts""",
)

REQUEST_SUMMARY = """
SELECT *, coalesce(p95_ms < 500 AND failure_rate < 0.01 AND per_second > 5, false) AS passed
FROM (
    SELECT job, method, endpoint, count(*) AS requests,
           count(*) / (SELECT nullif(epoch_us(max(ts)) - epoch_us(min(ts)), 0) / 1e6
               FROM request_log)
               AS per_second,
           avg((exception IS NOT NULL OR coalesce(status, 400) >= 400)::INT) AS failure_rate,
           avg(ms) AS avg_ms, min(ms) AS min_ms, quantile_cont(ms, 0.5) AS median_ms,
           quantile_cont(ms, 0.9) AS p90_ms, quantile_cont(ms, 0.95) AS p95_ms, max(ms) AS max_ms
    FROM (SELECT *, duration_s * 1000 AS ms FROM request_log) GROUP BY job, method, endpoint
)"""

SLO_COMPLIANCE = build_query(
    ENRICHED_REQUESTS,
    f"""
hourly AS (
    SELECT job, {instant(f'floor(us / {_MICROS_PER_HOUR})::BIGINT * {_MICROS_PER_HOUR}')} AS hour_start,
           count(*) AS requests, count(fault) AS errors,
           1 - count(fault) / count(*) AS availability,
           count(fault) / count(*) / 0.005 AS budget_used, quantile_cont(duration_s, 0.95) AS p95_s
    FROM measured GROUP BY ALL
)""",
    f"""
SELECT *,
    CASE WHEN NOT {approx_gte('0.995', 'availability')} THEN 'met'
         WHEN {approx_gte('availability', 0.95)} THEN 'missed' ELSE 'failed' END
             AS availability_verdict,
    CASE WHEN NOT {approx_gte('p95_s', 0.5)} THEN 'met'
         WHEN {approx_gte('1', 'p95_s')} THEN 'missed' ELSE 'failed' END AS latency_verdict
FROM hourly""",
)
