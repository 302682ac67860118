"""Shared CTEs and expressions for the DuckDB reference SQL that validates the Spark queries.

These follow the metric definitions as literally as possible. They use range joins and unbounded
windows, which would not scale, so that the implementation is independent of the Spark plans.
"""


def build_query(*parts: str) -> str:
    """Build a query from CTEs, using the last part as the final SELECT."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL for the ratio of two integers, rounded half to even to ``digits`` decimals.

    The expression evaluates to 0 when the denominator is zero.
    """
    scaled = f"(abs({numerator})::HUGEINT * {10**digits})"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} // {divisor})"
    twice_remainder = f"(2 * ({scaled} % {divisor}))"
    rounded = f"({quotient} + ({twice_remainder} + {quotient} % 2 > {divisor})::INT)"
    return f"coalesce((sign({numerator}) * {rounded})::DOUBLE / {10**digits}, 0)"


def utc_day(ts: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({ts}))::DATE"


def instant(micros: str) -> str:
    """Return SQL that converts epoch microseconds to a timestamp."""
    return f"make_timestamptz(({micros})::BIGINT)"


def label(name: str) -> str:
    """Return SQL for a label's value, defaulting to an empty string if the label is missing."""
    return f"coalesce(labels ->> '{name}', '')"


def approx_gte(value: str, bound: str | float) -> str:
    """Return SQL for ``value >= bound`` within a relative tolerance of 1e-9."""
    return f"({value} >= {bound} - 1e-9 * greatest(abs({value}), abs({bound})))"


def json_to_double(value: str) -> str:
    """Return SQL that casts a JSON number to a double, yielding NULL for other JSON types."""
    is_number = f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN ({value})::DOUBLE END"


def ceil_to_tick(micros: str, step_us: int = 15_000_000) -> str:
    """Return SQL that rounds epoch microseconds up to a multiple of ``step_us``."""
    return f"({micros} + ({step_us} - ({micros}) % {step_us}) % {step_us})"


def rates(range_s: int) -> str:
    """Return CTEs defining ``rates_<range_s>``, the counter rate per series and tick.

    Requires ``METRIC_POINTS`` in the same query.
    """
    range_us = range_s * 1_000_000
    return f"""
members_{range_s} AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, labels, tick ORDER BY us) AS previous
    FROM (SELECT *, unnest(range({ceil_to_tick('us')}, us + {range_us} + 1, 15000000)) AS tick
        FROM points)
), ranges_{range_s} AS (
    SELECT metric, labels, tick, arg_min(value, us) AS opening,
           sum(CASE WHEN value < previous THEN value ELSE value - previous END) AS delta,
           (max(us) - min(us)) / 1e6 AS span, (max(us) - min(us)) / 1e6 / (count(*) - 1) AS gap,
           (min(us) - tick + {range_us}) / 1e6 AS lead_in, (tick - max(us)) / 1e6 AS tail
    FROM members_{range_s} GROUP BY metric, labels, tick HAVING count(*) >= 2
), rates_{range_s} AS (
    SELECT metric, labels, tick, delta / span / {range_s} * (span
               + CASE WHEN {approx_gte('head', '1.1 * gap')} THEN gap / 2 ELSE head END
               + CASE WHEN {approx_gte('tail', '1.1 * gap')} THEN gap / 2 ELSE tail END) AS value
    FROM (
        SELECT *, CASE WHEN delta > 0 THEN least(lead_in, span * opening / delta)
                       ELSE lead_in END AS head
        FROM ranges_{range_s}
    )
)"""


def bucket_quantile(q: float) -> str:
    """Return a SQL aggregate that interpolates quantile ``q`` from cumulative histogram buckets.

    Expects the columns ``le, n, lower_le, lower_n, total``.
    """
    bucket_fraction = f"({q} * total - lower_n) / (n - lower_n)"
    return f"""first(
        CASE WHEN isinf(le) THEN lower_le
             ELSE coalesce(lower_le, 0) + (le - coalesce(lower_le, 0)) * {bucket_fraction} END ORDER BY le
    ) FILTER (total > 0 AND {approx_gte('n', f'{q} * total')})"""


LATEST_FIRST_ORDER = """inserted_at DESC, user_id DESC, movie_id DESC, event_type DESC, event_ts DESC,
    event_date DESC, device_type DESC, session_id DESC, progress_seconds DESC NULLS LAST"""
IS_LATEST_VERSION = f"""row_number() OVER (
    PARTITION BY event_date, user_id, event_id ORDER BY {LATEST_FIRST_ORDER}
) = 1"""
TODAY = f"(SELECT {utc_day('max(inserted_at)')} FROM movie_events)"
SERIES = """coalesce(array_to_string(list_transform(
    list_sort(map_entries(labels::JSON::MAP(VARCHAR, VARCHAR))), lambda e: e.key || '=' || e.value
), ','), '') AS series"""

EVENTS = f"""
current_events AS (SELECT * FROM movie_events QUALIFY {IS_LATEST_VERSION}),
calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS metric_date
    FROM movie_events
)"""

AGGREGATES = f"""{EVENTS},
days AS (SELECT * FROM calendar UNION SELECT {TODAY} - unnest(range(8))::INT),
day_counts AS (
    SELECT event_date AS metric_date, count(DISTINCT user_id) AS dau,
           count(*) FILTER (event_type = 'VIEW_STARTED') AS started,
           count(*) FILTER (event_type = 'VIEW_FINISHED') AS finished,
           count(progress_seconds) FILTER (event_type = 'VIEW_FINISHED') AS total_views,
           sum(progress_seconds) FILTER (event_type = 'VIEW_FINISHED') AS watched
    FROM (SELECT * FROM current_events UNION ALL BY NAME SELECT metric_date AS event_date FROM days)
    GROUP BY event_date
), totals AS (
    SELECT *, {rounded_ratio('finished', 'started', 4)} AS conversion_rate,
           {rounded_ratio('watched', 'total_views', 2)} AS avg_seconds
    FROM day_counts
), devices AS (
    SELECT event_date AS metric_date, device_type, count(*) AS event_count
    FROM current_events GROUP BY ALL
), top_movies AS (
    SELECT metric_date, row_number() OVER (
               PARTITION BY metric_date ORDER BY view_count DESC, movie_id
           )::INT AS rank, movie_id, view_count
    FROM (
        SELECT event_date AS metric_date, movie_id, count(DISTINCT user_id) AS view_count
        FROM current_events WHERE event_type = 'VIEW_STARTED' GROUP BY ALL
    ) QUALIFY rank <= 10
), best_movies AS (
    SELECT movie_id, sum(view_count)::BIGINT AS total_views
    FROM top_movies GROUP BY ALL ORDER BY total_views DESC, movie_id LIMIT 10
), cohorts AS (
    SELECT user_id, min(event_date) AS cohort_date
    FROM current_events WHERE event_type = 'VIEW_STARTED' GROUP BY ALL
), member_days AS (
    SELECT *, EXISTS (
        SELECT 1 FROM current_events e
        WHERE e.user_id = m.user_id AND e.event_date = m.cohort_date + m.day_number
    ) AS active
    FROM (SELECT *, unnest(range(8))::INT AS day_number FROM cohorts) m
), retention AS (
    SELECT *, {rounded_ratio('returned', 'cohort_size', 4)} AS retention_rate
    FROM (
        SELECT cohort_date, day_number, count(*) AS cohort_size, count(*) FILTER (active)
            AS returned
        FROM member_days GROUP BY ALL
    )
)"""

ENRICHED_REQUESTS = """
measured AS (
    SELECT *, epoch_us(ts) AS us,
           CASE WHEN exception IS NOT NULL THEN 500 ELSE coalesce(status, 500) END AS recorded,
           CASE WHEN exception IS NOT NULL THEN exception
                WHEN status BETWEEN 400 AND 499 THEN 'client_error'
                WHEN status >= 500 THEN 'server_error' END AS fault
    FROM request_log WHERE endpoint NOT IN ('/metrics', '/health', '/docs', '/openapi.json')
)"""

METRIC_POINTS = f"""
points AS (
    SELECT DISTINCT metric, labels, epoch_us(ts) AS us, value
    FROM metric_samples WHERE isfinite(value)
), instants AS (
    SELECT metric, labels, tick, max(us) AS sample_us, arg_max(value, us) AS value
    FROM (SELECT *, unnest(range({ceil_to_tick('us')}, us + 300000001, 15000000)) AS tick FROM points)
    GROUP BY metric, labels, tick
), lags AS (
    SELECT tick, {label('consumergroup')} AS consumergroup, {label('topic')} AS topic,
           sum(value) AS lag, count(*) AS series_count
    FROM instants WHERE metric = 'kafka_consumergroup_lag' GROUP BY ALL
)"""

SERVICE_LEVELS = f"""{METRIC_POINTS}, {rates(300)},
error_rates AS (
    SELECT tick, {label('job')} AS job,
           coalesce(sum(value) FILTER (metric = 'http_request_errors_total'), 0)
               / nullif(sum(value) FILTER (metric = 'http_requests_total'), 0) AS error_rate
    FROM rates_300 GROUP BY 1, 2 HAVING bool_or(metric = 'http_requests_total')
), bucket_rates AS (
    SELECT tick, {label('job')} AS job, try_cast({label('le')} AS DOUBLE) AS le, sum(value) AS n
    FROM rates_300 WHERE metric = 'http_request_duration_seconds_bucket' GROUP BY ALL
), latencies AS (
    SELECT tick, job, {bucket_quantile(0.5)} AS p50, {bucket_quantile(0.95)} AS p95,
           {bucket_quantile(0.99)} AS p99
    FROM (
        SELECT *, lag(le) OVER rising AS lower_le, lag(n, 1, 0) OVER rising AS lower_n,
               max(n) FILTER (isinf(le)) OVER (PARTITION BY tick, job) AS total
        FROM bucket_rates WHERE le IS NOT NULL WINDOW rising AS (PARTITION BY tick, job ORDER BY le)
    ) GROUP BY tick, job
)"""
