"""DuckDB reference SQL for the publishing queries."""

from viewtide.queries.shared_sql import (
    AGGREGATES,
    TODAY,
    instant,
    json_to_double,
    build_query,
)

_MART_VALUE = "(metric_value -> '$.value')"

PUBLISHED_METRICS = """
items AS (
    SELECT metric_date,
           unnest(['dau', 'started', 'finished', 'conversion_rate', 'total_finished_views',
                   'avg_watch_seconds']) AS metric_name,
           '' AS item,
           unnest([dau, started, finished, conversion_rate, total_views, avg_seconds]) AS value
    FROM totals
    UNION ALL SELECT metric_date, 'top_movies', movie_id, view_count FROM top_movies
    UNION ALL SELECT metric_date, 'device_distribution', device_type, event_count FROM devices
    UNION ALL SELECT cohort_date, 'retention', day_number::VARCHAR, retention_rate FROM retention
    UNION ALL
    SELECT cohort_date, 'retention_d' || day_number, '', retention_rate
    FROM retention WHERE day_number IN (1, 7)
)"""

RUN_DAILY_AGGREGATION = build_query(
    AGGREGATES,
    PUBLISHED_METRICS,
    f"""
SELECT * FROM items WHERE metric_date = {TODAY} - 1""",
)

BACKFILL_RECENT_DAYS = build_query(
    AGGREGATES,
    PUBLISHED_METRICS,
    f"""
SELECT * FROM items WHERE metric_date BETWEEN {TODAY} - 7 AND {TODAY}""",
)

CATCH_UP_STALE_DAYS = build_query(
    AGGREGATES,
    PUBLISHED_METRICS,
    """
SELECT * FROM items WHERE metric_date IN (
    SELECT event_date
    FROM (SELECT event_date, max(inserted_at) AS arrived FROM movie_events GROUP BY ALL)
    ANTI JOIN aggregation_runs
        ON target_date = event_date AND status = 'success' AND started_at >= arrived
)""",
)

ARCHIVE_MONTHLY_REPORT = build_query(
    f"""
days AS (
    PIVOT (SELECT metric_date, metric_name, {json_to_double(_MART_VALUE)} AS n FROM metric_mart)
    ON metric_name IN ('dau', 'started', 'finished', 'avg_watch_seconds', 'total_finished_views')
    USING max(n) GROUP BY metric_date
), entries AS (
    SELECT date_trunc('month', metric_date) AS month,
           {json_to_double("(entry -> '$.day_number')")} AS day_number,
           {json_to_double("(entry -> '$.returned')")} AS returned,
           {json_to_double("(entry -> '$.cohort_size')")} AS cohort_size
    FROM (
        SELECT metric_date, unnest(metric_value -> '$.value[*]') AS entry
        FROM metric_mart WHERE metric_name = 'retention'
    )
), rates AS (
    SELECT month, day_number, sum(returned) / nullif(sum(cohort_size), 0) AS rate
    FROM entries WHERE returned + cohort_size IS NOT NULL GROUP BY ALL
), months AS (
    SELECT date_trunc('month', metric_date)::DATE AS month_start, count(*)::INT AS days,
           avg(dau) AS mean_dau, max(dau) AS peak_dau,
           sum(finished) FILTER (started IS NOT NULL)
               / nullif(sum(started) FILTER (finished IS NOT NULL), 0) AS conversion_rate,
           sum(avg_watch_seconds * total_finished_views)
               / nullif(sum(total_finished_views) FILTER (avg_watch_seconds IS NOT NULL), 0)
               AS avg_watch_seconds
    FROM days GROUP BY 1
)""",
    """
SELECT *, (SELECT rate FROM rates WHERE month = month_start AND day_number = 1) AS retention_d1,
       (SELECT rate FROM rates WHERE month = month_start AND day_number = 7) AS retention_d7
FROM months""",
)

REFRESH_PRODUCT_DASHBOARD = build_query(
    AGGREGATES,
    """
dated AS (
    SELECT unnest(['dau', 'conversion_rate', 'avg_watch_seconds']) AS panel, metric_date,
           unnest([dau, conversion_rate, avg_seconds]) AS value
    FROM totals WHERE dau > 0
    UNION ALL SELECT 'retention_d' || day_number, cohort_date, retention_rate FROM retention
)""",
    f"""
SELECT panel, metric_date::VARCHAR AS item, {instant('epoch_us(metric_date)')} AS time, value
FROM dated
UNION ALL SELECT 'top_movies', movie_id, NULL, total_views FROM best_movies
UNION ALL SELECT 'devices', device_type, NULL, count(*) FROM current_events GROUP BY device_type""",
)

REWRITE_AGGREGATE_DAYS = build_query(
    AGGREGATES,
    """
rerun AS (
    SELECT event_date FROM movie_events
    WHERE inserted_at > (SELECT max(inserted_at) FROM movie_events) - INTERVAL 168 HOUR
)""",
    """
SELECT *, 1 AS run_no FROM top_movies WHERE metric_date NOT IN (SELECT * FROM rerun)
UNION ALL SELECT *, 2 FROM top_movies WHERE metric_date IN (SELECT * FROM rerun) AND rank <= 5""",
)

UPSERT_METRIC_MART = build_query(
    AGGREGATES,
    """
written AS (
    SELECT metric_date, unnest(['dau', 'started', 'finished', 'conversion_rate']) AS metric_name,
           unnest([to_json({'value': dau}), to_json({'value': started}),
                   to_json({'value': finished}), to_json({'value': conversion_rate})]) AS new_value
    FROM totals WHERE dau > 0
), merged AS (
    SELECT metric_date, metric_name, coalesce(new_value::VARCHAR, m.metric_value) AS metric_value,
           CASE WHEN new_value IS NULL THEN m.computed_at
                ELSE (SELECT max(inserted_at) FROM movie_events) END AS computed_at,
           CASE WHEN new_value IS NULL THEN 'kept'
                WHEN m.metric_value IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM metric_mart m FULL JOIN written USING (metric_date, metric_name)
)""",
    f"""
SELECT metric_date, metric_name, metric_value, {json_to_double(_MART_VALUE)} AS number,
       computed_at, action
FROM merged""",
)

EXPORT_DAILY_ARCHIVE = f"""
SELECT metric_date::VARCHAR AS metric_date, metric_name,
       coalesce({_MART_VALUE}::VARCHAR, 'null') AS value,
       replace(strftime(make_timestamp(epoch_us(computed_at)), '%Y-%m-%d %H:%M:%S.%f+00:00'),
               '.000000', '') AS computed_at,
       {json_to_double(_MART_VALUE)} AS number,
       CASE WHEN json_type({_MART_VALUE}) = 'ARRAY'
            THEN json_array_length({_MART_VALUE})::INT END AS entries
FROM metric_mart"""

READ_MART_METRICS = build_query(
    f"""
parsed AS (
    SELECT *, {_MART_VALUE} AS content, json_extract(metric_value, '$.value[*]') AS entries,
           coalesce(list_bool_and(list_transform(
               entries, lambda e: json_type(e) = 'OBJECT' AND len(json_keys(e)) > 0
           )), false) AS is_list
    FROM metric_mart
), listed AS (
    SELECT *, unnest(entries)::MAP(VARCHAR, JSON) AS entry, generate_subscripts(entries, 1) AS n
    FROM parsed WHERE is_list
), members AS (
    SELECT metric_date, metric_name, n::INT AS entry_no, unnest(map_keys(entry)) AS field,
           unnest(map_values(entry)) AS member
    FROM listed
    UNION ALL SELECT metric_date, metric_name, 0, '', content FROM parsed WHERE NOT is_list
)""",
    f"""
SELECT * EXCLUDE member, {json_to_double('member')} AS number,
       CASE WHEN json_type(member) = 'VARCHAR' THEN member ->> '$' END AS text_value
FROM members""",
)

DAILY_METRICS_WIDE = build_query(
    f"""
numbers AS (SELECT *, {json_to_double(_MART_VALUE)} AS n FROM metric_mart)""",
    """
SELECT metric_date, max(try_cast(n AS BIGINT)) FILTER (metric_name = 'dau' AND n = floor(n)) AS dau,
       max(n) FILTER (metric_name = 'avg_watch_seconds') AS avg_watch_seconds,
       max(n) FILTER (metric_name = 'conversion_rate') AS conversion_rate,
       max(computed_at) AS last_computed_at,
       row_number() OVER (ORDER BY metric_date DESC)::INT AS recency
FROM numbers GROUP BY metric_date""",
)

LATEST_DAYS = f"SELECT * EXCLUDE recency FROM ({DAILY_METRICS_WIDE}) WHERE recency <= 7"

MART_DRIFT_CHECK = build_query(
    AGGREGATES,
    f"""
compared AS (
    SELECT metric_date, metric_name, actual, {json_to_double(_MART_VALUE)} AS published
    FROM (
        SELECT metric_date, unnest(['dau', 'started', 'finished']) AS metric_name,
               unnest([dau, started, finished]) AS actual
        FROM totals WHERE dau > 0
    ) LEFT JOIN metric_mart USING (metric_date, metric_name)
)""",
    """
SELECT *, CASE WHEN published IS NULL THEN 'missing'
               WHEN published = actual THEN 'equal' ELSE 'differs' END AS verdict
FROM compared""",
)

LATEST_REGISTRY_VERSIONS = """
SELECT user_id, first_date, computed_at, count(*) OVER (PARTITION BY user_id) AS versions
FROM user_registry
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY computed_at DESC, first_date) = 1"""

REGISTER_NEW_USERS = build_query(
    AGGREGATES,
    """
SELECT user_id, cohort_date AS first_date
FROM cohorts WHERE user_id NOT IN (SELECT user_id FROM user_registry)""",
)

MERGE_USER_REGISTRY = build_query(
    AGGREGATES,
    f"registered AS ({LATEST_REGISTRY_VERSIONS})",
    """
SELECT user_id, least(r.first_date, cohort_date) AS first_date,
       CASE WHEN r.first_date IS NULL THEN 'inserted'
            WHEN cohort_date < r.first_date THEN 'updated' ELSE 'kept' END AS action
FROM cohorts FULL JOIN registered r USING (user_id)""",
)
