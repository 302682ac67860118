"""DuckDB SQL reference implementations of the product queries."""

from viewtide.queries.shared_sql import (
    AGGREGATES,
    EVENTS,
    TODAY,
    instant,
    rounded_ratio,
    build_query,
)

DAILY_ACTIVE_USERS = build_query(
    AGGREGATES,
    """
SELECT metric_date, dau FROM calendar JOIN totals USING (metric_date)""",
)

AVG_WATCH_TIME = build_query(
    AGGREGATES,
    """
SELECT metric_date, avg_seconds, total_views FROM calendar JOIN totals USING (metric_date)""",
)

VIEW_CONVERSION = build_query(
    AGGREGATES,
    """
SELECT metric_date, started, finished, conversion_rate
FROM calendar JOIN totals USING (metric_date)""",
)

DEVICE_DISTRIBUTION = build_query(AGGREGATES, "SELECT * FROM devices")

TOP_MOVIES_DAILY = build_query(AGGREGATES, "SELECT * FROM top_movies")

DAILY_VOLUME = """
SELECT event_date, count(DISTINCT (user_id, event_id)) AS events, count(DISTINCT user_id) AS users
FROM movie_events GROUP BY ALL"""

AUDIENCE_GROWTH = build_query(
    EVENTS,
    """
visitors AS (SELECT user_id, list(DISTINCT event_date) AS visits FROM movie_events GROUP BY ALL),
flags AS (
    SELECT metric_date, list_contains(visits, metric_date) AS here,
           list_contains(visits, metric_date - 1) AS was_here,
           list_min(visits) = metric_date AS is_new
    FROM calendar JOIN visitors ON list_min(visits) <= metric_date
)""",
    """
SELECT metric_date, count(*) FILTER (here) AS dau, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (here AND was_here) AS retained_users,
       count(*) FILTER (here AND NOT was_here AND NOT is_new) AS returning_users,
       count(*) FILTER (was_here AND NOT here) AS lapsed_users
FROM flags GROUP BY ALL""",
)

FIRST_VIEW_COHORTS = build_query(AGGREGATES, "SELECT * FROM cohorts")

COHORT_ACTIVITY = build_query(
    AGGREGATES,
    """
SELECT cohort_date, event_date, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM current_events JOIN cohorts USING (user_id) GROUP BY ALL""",
)

COHORT_RETENTION = build_query(AGGREGATES, "SELECT * FROM retention")

RETENTION_BY_FIRST_DEVICE = build_query(
    AGGREGATES,
    f"""
first_devices AS (
    SELECT user_id, first(device_type ORDER BY event_date, event_ts, device_type) AS device_type
    FROM current_events WHERE event_type = 'VIEW_STARTED' GROUP BY ALL
), pooled AS (
    SELECT device_type, day_number, count(*) FILTER (cohort_date + day_number < {TODAY})
        AS eligible,
           count(*) FILTER (cohort_date + day_number < {TODAY} AND active) AS returned
    FROM member_days JOIN first_devices USING (user_id) GROUP BY device_type, day_number
)""",
    "SELECT *, returned / nullif(eligible, 0) AS retention_rate FROM pooled",
)

DAILY_SUMMARY = build_query(
    AGGREGATES,
    """
lists AS (
    SELECT t.*,
        (SELECT coalesce(list({'rank': rank, 'movie_id': movie_id, 'view_count': view_count}
                              ORDER BY rank), [])
         FROM top_movies WHERE metric_date = t.metric_date) AS movie_list,
        (SELECT coalesce(list({'day_number': day_number, 'cohort_size': cohort_size,
                               'returned': returned, 'retention_rate': retention_rate}
                              ORDER BY day_number), [])
         FROM retention WHERE cohort_date = t.metric_date) AS day_list,
        (SELECT coalesce(list({'device_type': device_type, 'event_count': event_count}
                              ORDER BY event_count DESC, device_type), [])
         FROM devices WHERE metric_date = t.metric_date) AS device_list
    FROM calendar JOIN totals t USING (metric_date)
)""",
    """
SELECT metric_date, dau, avg_seconds AS avg_watch_seconds, total_views AS total_finished_views,
       started, finished, conversion_rate,
       day_list[2].retention_rate AS retention_d1, day_list[8].retention_rate AS retention_d7,
       movie_list AS top_movies, day_list AS retention, device_list AS device_distribution,
       (3 + len(movie_list) + len(day_list) + len(device_list))::INT AS records_processed
FROM lists""",
)

METRIC_SERIES = build_query(
    AGGREGATES,
    f"""
SELECT unnest(['dau', 'conversion_rate', 'avg_watch_seconds']) AS panel,
       {instant('epoch_us(metric_date)')} AS time,
       unnest([dau, conversion_rate, avg_seconds]) AS value
FROM totals WHERE dau > 0""",
)

RETENTION_SERIES = build_query(
    AGGREGATES,
    f"""
SELECT 'retention_d' || day_number AS panel, {instant('epoch_us(cohort_date)')} AS time,
       retention_rate AS value
FROM retention WHERE day_number IN (1, 7)""",
)

RETENTION_HEATMAP = build_query(
    AGGREGATES,
    f"""
cells AS (
    SELECT *, printf('%g%%', {rounded_ratio('round(retention_rate * 10000)::BIGINT', '100', 1)})
        AS cell
    FROM retention
)""",
    f"""
SELECT cohort_date::VARCHAR AS cohort,
       {', '.join(f'max(cell) FILTER (day_number = {day}) AS day_{day}' for day in range(8))}
FROM cells GROUP BY cohort_date ORDER BY cohort_date DESC LIMIT 30""",
)

DEVICE_SHARE = build_query(
    EVENTS,
    """
SELECT device_type, count(*) AS event_count, 100 * count(*) / sum(count(*)) OVER () AS "percent"
FROM current_events GROUP BY device_type""",
)

TOP_MOVIES_OVERALL = build_query(
    AGGREGATES,
    """
SELECT row_number() OVER (ORDER BY total_views DESC, movie_id)::INT AS rank, * FROM best_movies""",
)

VIEWING_SESSIONS = build_query(
    EVENTS,
    """
switches AS (
    SELECT *, lead(event_type) OVER in_order AS next_type, lead(event_ts) OVER in_order AS next_ts
    FROM current_events WHERE event_type IN ('VIEW_PAUSED', 'VIEW_RESUMED')
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY event_ts, event_type)
), breaks AS (
    SELECT user_id, session_id, sum(epoch_us(next_ts) - epoch_us(event_ts)) / 1e6 AS paused
    FROM switches WHERE event_type = 'VIEW_PAUSED' AND next_type = 'VIEW_RESUMED' GROUP BY ALL
)""",
    """
SELECT user_id, session_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS events,
       first(movie_id ORDER BY event_ts, movie_id) FILTER (event_type = 'VIEW_STARTED') AS movie_id,
       count(*) FILTER (event_type = 'VIEW_PAUSED') AS pauses,
       bool_or(event_type = 'VIEW_FINISHED') AS finished, max(progress_seconds) AS max_progress,
       coalesce(max(paused), 0) AS paused_seconds
FROM current_events LEFT JOIN breaks USING (user_id, session_id)
WHERE session_id <> '' GROUP BY user_id, session_id""",
)

MOVIE_SCORECARD = build_query(
    EVENTS,
    """
begun AS (
    SELECT movie_id, user_id, session_id, min(event_ts) AS started_at
    FROM current_events WHERE event_type = 'VIEW_STARTED' GROUP BY ALL
), outcomes AS (
    SELECT movie_id, count(DISTINCT user_id) AS starters, count(*) AS plays,
           count(*) FILTER (EXISTS (
               SELECT 1 FROM current_events e
               WHERE e.movie_id = b.movie_id AND e.user_id = b.user_id
                 AND e.session_id = b.session_id AND e.event_type = 'VIEW_FINISHED'
                 AND e.event_ts >= b.started_at
           )) AS completed_plays
    FROM begun b GROUP BY movie_id
), reactions AS (
    SELECT movie_id, count(DISTINCT user_id) FILTER (event_type = 'LIKED') AS likers,
           median(progress_seconds::DOUBLE) FILTER (event_type = 'VIEW_FINISHED') AS middle
    FROM current_events GROUP BY ALL
)""",
    """
SELECT movie_id, starters, likers, plays, completed_plays,
       completed_plays / plays AS completion_rate, middle AS median_watch_seconds
FROM outcomes JOIN reactions USING (movie_id)""",
)

METRICS_LONG = f"""
UNPIVOT (
    SELECT metric_date, CASE WHEN COLUMNS(* EXCLUDE metric_date) IS NOT NULL
                             THEN json_object('value', COLUMNS(* EXCLUDE metric_date))::VARCHAR END
    FROM (
        SELECT * EXCLUDE records_processed REPLACE (
            [struct_insert(e, metric_date := metric_date) FOR e IN top_movies] AS top_movies,
            [struct_insert(e, cohort_date := metric_date) FOR e IN retention] AS retention,
            [struct_insert(e, metric_date := metric_date) FOR e IN device_distribution]
                AS device_distribution
        ) FROM ({DAILY_SUMMARY})
    )
) ON COLUMNS(* EXCLUDE metric_date) INTO NAME metric_name VALUE metric_value"""
