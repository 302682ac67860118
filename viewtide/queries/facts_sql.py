"""DuckDB SQL reference implementations of the fact table queries."""

from viewtide.queries.shared_sql import (
    EVENTS,
    IS_LATEST_VERSION,
    LATEST_FIRST_ORDER,
    TODAY,
    build_query,
    utc_day,
)
from viewtide.schemas import DEVICE_TYPES, EVENT_TYPES

BULK_LOAD_HISTORY = build_query(
    """
loaded AS (
    SELECT *, (SELECT max(inserted_at) FROM movie_events) + INTERVAL 1 SECOND AS inserted_at,
           true AS is_history
    FROM history_events WHERE COLUMNS(* EXCLUDE progress_seconds) IS NOT NULL
)""",
    f"""
SELECT event_date, count(is_history) AS loaded_rows, count(*) FILTER (counts) AS events,
       count(DISTINCT user_id) AS users,
       coalesce(sum(progress_seconds) FILTER (counts), 0)::BIGINT AS progress_total
FROM (
    SELECT *, {IS_LATEST_VERSION} AS counts
    FROM (SELECT * FROM movie_events UNION ALL BY NAME SELECT * FROM loaded)
) GROUP BY ALL""",
)

COMPACT_EVENT_TABLE = build_query(
    EVENTS,
    """
SELECT event_date, user_id, event_id, movie_id, event_type, event_ts, device_type, session_id,
       progress_seconds, inserted_at
FROM current_events""",
)

SCAN_FILTER_EVENTS = build_query(
    EVENTS,
    f"""
SELECT event_date, user_id, event_id, movie_id, event_type, progress_seconds
FROM current_events
WHERE event_date BETWEEN {TODAY} - 7 AND {TODAY} - 1
  AND event_type IN ('VIEW_STARTED', 'VIEW_FINISHED') AND progress_seconds IS NOT NULL""",
)

LOOKUP_EVENTS = f"""
SELECT event_id, count(user_id) OVER (PARTITION BY event_id) AS matches, user_id, movie_id,
       event_type, event_ts, device_type, session_id, progress_seconds
FROM (SELECT DISTINCT event_id FROM purge_requests WHERE event_id IS NOT NULL)
LEFT JOIN movie_events USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {LATEST_FIRST_ORDER}) = 1"""

PURGE_BY_KEY = build_query(
    """
marked AS (
    SELECT 'movie_events' AS table_name, event_date AS row_date,
           event_id IN (SELECT event_id FROM purge_requests)
               OR user_id IN (SELECT user_id FROM purge_requests)
               OR event_date IN (SELECT event_date FROM purge_requests) AS purged
    FROM movie_events
    UNION ALL
    SELECT 'user_registry', first_date, user_id IN (SELECT user_id FROM purge_requests)
    FROM user_registry
    UNION ALL
    SELECT 'metric_mart', metric_date, metric_date IN (SELECT event_date FROM purge_requests)
    FROM metric_mart
)""",
    """
SELECT table_name, row_date, count(*) AS rows_before,
       count(*) FILTER (purged IS NOT TRUE) AS rows_after
FROM marked GROUP BY ALL""",
)

EVENT_QUALITY_AUDIT = build_query(
    """
variants AS (
    SELECT event_date, count(*) AS contents
    FROM (SELECT DISTINCT * EXCLUDE inserted_at FROM movie_events)
    GROUP BY event_date, user_id, event_id
), amended AS (SELECT event_date, count(*) FILTER (contents > 1) AS n FROM variants GROUP BY ALL
)""",
    f"""
SELECT event_date, count(*) AS stored_rows,
       count(*) - count(DISTINCT (user_id, event_id)) AS surplus_rows, max(n) AS amended_events,
       count(*) FILTER ({utc_day('inserted_at')} > event_date) AS late_rows,
       floor(max(epoch_us(inserted_at) - epoch_us(event_ts)) / 1e6)::BIGINT AS max_delay_s,
       count(*) FILTER ({utc_day('event_ts')} <> event_date) AS wrong_date_rows,
       count(*) FILTER (event_type NOT IN {EVENT_TYPES} OR device_type NOT IN {DEVICE_TYPES})
           AS unknown_enum_rows,
       count(*) FILTER (event_type IN {EVENT_TYPES[:4]} AND progress_seconds IS NULL)
           AS views_without_progress
FROM movie_events JOIN amended USING (event_date) GROUP BY event_date""",
)

STALE_DAYS = build_query(
    """
built AS (
    SELECT event_date, (
        SELECT max(started_at) FROM aggregation_runs
        WHERE target_date = event_date AND status = 'success'
    ) AS last_success
    FROM (SELECT DISTINCT event_date FROM movie_events)
), counted AS (
    SELECT *,
        (SELECT count(*) FROM aggregation_runs
         WHERE target_date = b.event_date AND status = 'failure'
           AND coalesce(started_at > last_success, true)) AS failures_since,
        (SELECT count(*) FROM movie_events
         WHERE event_date = b.event_date AND coalesce(inserted_at > last_success, true))
             AS unseen_rows
    FROM built b
)""",
    """
SELECT *, CASE WHEN last_success IS NULL THEN 'never_built'
               WHEN unseen_rows > 0 THEN 'stale' ELSE 'fresh' END AS state
FROM counted""",
)
