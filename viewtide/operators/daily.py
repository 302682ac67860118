"""Daily product metrics. Each operator computes every day of its input in a single query plan.

Parameters named ``events`` expect one row per event (see ``current_events``); those named
``raw_events`` may also contain duplicates and superseded versions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    stack,
    struct,
    when,
)

from viewtide.functions.numbers import rounded_ratio
from viewtide.operators.versions import EVENT_KEY
from viewtide.schemas import FINISHED, STARTED

TOP_MOVIES_LIMIT = 10
# Event columns that the metrics read in addition to the event key.
METRIC_INPUT_COLUMNS = ("movie_id", "event_type", "device_type", "progress_seconds")


def build_calendar(raw_events: DataFrame) -> DataFrame:
    """Build a date spine with every ``metric_date`` from the first event date to the last."""
    date_range = raw_events.agg(
        sequence(F.min("event_date"), F.max("event_date")).alias("days")
    )
    return date_range.select(explode("days").alias("metric_date"))


def fill_missing_dates(metrics: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ``metrics`` for every date in ``calendar``, filling missing dates with zeros."""
    return calendar.join(metrics, "metric_date", "left").fillna(0)


def active_users(raw_events: DataFrame) -> DataFrame:
    """Count distinct users with an event of any type."""
    return _aggregate_by_day(raw_events, _dau())


def watch_time(events: DataFrame) -> DataFrame:
    """Compute the mean playback position and count of finished views with a non-null position."""
    return _aggregate_by_day(events, *_watch_time_columns(_event_aggregates()))


def conversion(events: DataFrame) -> DataFrame:
    """Divide finished views by started views. Sessions are not matched, so this can exceed 1."""
    return _aggregate_by_day(events, *_conversion_columns(_event_aggregates()))


def reach(events: DataFrame) -> DataFrame:
    """Compute active users and conversion in one pass, using only the event key and type."""
    return _aggregate_by_day(events, _dau(), *_conversion_columns(_event_aggregates()))


def totals(events: DataFrame) -> DataFrame:
    """Compute active users, watch time and conversion in one pass."""
    return _aggregate_by_day(
        events,
        _dau(),
        *_conversion_columns(_event_aggregates()),
        *_watch_time_columns(_event_aggregates()),
    )


def devices(events: DataFrame) -> DataFrame:
    """Count events per device type."""
    return events.groupBy(_metric_date(), "device_type").agg(
        count("*").alias("event_count")
    )


def top_movies(events: DataFrame, top_n: int = TOP_MOVIES_LIMIT) -> DataFrame:
    """Return each day's ``top_n`` movies by the number of distinct users who started them."""
    start_events = events.filter(col("event_type") == STARTED)
    view_count = count_distinct("user_id").alias("view_count")
    return rank_movies(
        start_events.groupBy(_metric_date(), "movie_id").agg(view_count), top_n
    )


def rank_movies(view_counts: DataFrame, top_n: int) -> DataFrame:
    """Return each day's ``top_n`` movies by ``view_count``, breaking ties by ascending id.

    Spark applies the rank limit in every task before the shuffle, so no task sees a whole day.
    """
    rank_window = Window.partitionBy("metric_date").orderBy(
        desc("view_count"), "movie_id"
    )
    ranked = view_counts.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= top_n).select(
        "metric_date", "rank", "movie_id", "view_count"
    )


def user_days(events: DataFrame) -> DataFrame:
    """Pre-aggregate events to one row per user and day, with partial totals and device counts."""
    aggs = _event_aggregates()
    group_keys = ["event_date", "user_id"]
    by_device = events.groupBy(*group_keys, "device_type").agg(
        count("*").alias("event_count"),
        *(expr.alias(name) for name, expr in aggs.items()),
    )
    return by_device.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in aggs),
        collect_list(struct("device_type", "event_count")).alias("devices"),
    )


def user_titles(events: DataFrame) -> DataFrame:
    """Return one row per user, day and started movie. Other events yield a null ``movie_id``."""
    started_movie = when(col("event_type") == STARTED, col("movie_id")).alias(
        "movie_id"
    )
    return events.select("event_date", "user_id", started_movie).distinct()


def totals_from_user_days(summaries: DataFrame) -> DataFrame:
    """Compute ``totals`` from ``user_days`` using plain sums, which avoids shuffling by user."""
    aggs = {name: F.sum(name) for name in _event_aggregates()}
    return _aggregate_by_day(
        summaries,
        count("*").alias("dau"),
        *_conversion_columns(aggs),
        *_watch_time_columns(aggs),
    )


def devices_from_user_days(summaries: DataFrame) -> DataFrame:
    """Compute ``devices`` from ``user_days``."""
    counts = summaries.select(_metric_date(), inline("devices"))
    return counts.groupBy("metric_date", "device_type").agg(
        F.sum("event_count").alias("event_count")
    )


def top_movies_from_user_titles(
    summaries: DataFrame, top_n: int = TOP_MOVIES_LIMIT
) -> DataFrame:
    """Compute ``top_movies`` from ``user_titles``."""
    by_movie = summaries.dropna(subset="movie_id").groupBy(_metric_date(), "movie_id")
    return rank_movies(by_movie.agg(count("*").alias("view_count")), top_n)


def compute_daily_volume(raw_events: DataFrame) -> DataFrame:
    """Count distinct events and users per day, omitting days with no events."""
    return (
        raw_events.select(*EVENT_KEY)
        .distinct()
        .groupBy("event_date")
        .agg(count("*").alias("events"), count_distinct("user_id").alias("users"))
    )


def compute_audience_growth(raw_events: DataFrame) -> DataFrame:
    """Split each day's active users into new, retained and returning, and count lapsed users."""
    event_date = col("event_date")
    user_window = Window.partitionBy("user_id").orderBy(event_date)
    active_days = (
        raw_events.select("user_id", event_date)
        .distinct()
        .select(
            event_date,
            datediff(event_date, lag(event_date).over(user_window)).alias("since_last"),
            datediff(lead(event_date).over(user_window), event_date).alias(
                "until_next"
            ),
        )
    )
    gap_days = col("since_last")
    active_status = (
        when(gap_days.isNull(), "new")
        .when(gap_days == 1, "retained")
        .otherwise("returning")
    )
    lapsed_status = when(~col("until_next").eqNullSafe(1), "lapsed")
    transitions = active_days.select(
        stack(
            lit(2), event_date, active_status, date_add(event_date, 1), lapsed_status
        ).alias("event_date", "move")
    )
    statuses = ("new", "retained", "returning", "lapsed")
    return _aggregate_by_day(
        transitions,
        count_if(col("move") != "lapsed").alias("dau"),
        *(
            count_if(col("move") == status).alias(f"{status}_users")
            for status in statuses
        ),
    )


def _metric_date() -> Column:
    return col("event_date").alias("metric_date")


def _aggregate_by_day(df: DataFrame, *metrics: Column) -> DataFrame:
    return df.groupBy(_metric_date()).agg(*metrics)


def _dau() -> Column:
    return count_distinct("user_id").alias("dau")


def _event_aggregates() -> dict[str, Column]:
    event_type = col("event_type")
    watched_seconds = when(event_type == FINISHED, col("progress_seconds"))
    return {
        "started": count_if(event_type == STARTED),
        "finished": count_if(event_type == FINISHED),
        "total_views": count(watched_seconds),
        "watched": F.sum(watched_seconds),
    }


def _watch_time_columns(aggs: dict[str, Column]) -> list[Column]:
    avg_seconds = rounded_ratio(aggs["watched"], aggs["total_views"], 2)
    return [avg_seconds.alias("avg_seconds"), aggs["total_views"].alias("total_views")]


def _conversion_columns(aggs: dict[str, Column]) -> list[Column]:
    rate = rounded_ratio(aggs["finished"], aggs["started"], 4).alias("conversion_rate")
    return [aggs["started"].alias("started"), aggs["finished"].alias("finished"), rate]
