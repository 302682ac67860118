"""Daily product metrics, cohorts and dashboard panels, computed directly from the fact table."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators import daily, panels, retention, summary, viewing
from viewtide.operators.versions import EVENT_CONTENT_COLUMNS, current_events
from viewtide.queries import clock
from viewtide.sources.inputs import read_input


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users for every calendar day, with 0 for days without events."""
    stored_events = _read_stored_events(spark, data_dir)
    return daily.fill_missing_dates(
        daily.active_users(stored_events), daily.build_calendar(stored_events)
    )


def avg_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean watch time and number of finished views for every calendar day."""
    stored_events = _read_stored_events(spark, data_dir)
    events = current_events(stored_events, "event_type", "progress_seconds")
    return daily.fill_missing_dates(
        daily.watch_time(events), daily.build_calendar(stored_events)
    )


def view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of finished to started views for every calendar day."""
    stored_events = _read_stored_events(spark, data_dir)
    events = current_events(stored_events, "event_type")
    return daily.fill_missing_dates(
        daily.conversion(events), daily.build_calendar(stored_events)
    )


def device_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day and device type."""
    return daily.devices(_read_current_events(spark, data_dir, "device_type"))


def top_movies_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten movies by the number of users who started them."""
    return daily.top_movies(
        _read_current_events(spark, data_dir, "movie_id", "event_type")
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events and users for each day that has events."""
    return daily.compute_daily_volume(_read_stored_events(spark, data_dir))


def audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per day."""
    stored_events = _read_stored_events(spark, data_dir)
    return daily.fill_missing_dates(
        daily.compute_audience_growth(stored_events),
        daily.build_calendar(stored_events),
    )


def first_view_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each viewer's first started view."""
    return retention.get_first_views(
        _read_current_events(spark, data_dir, "event_type")
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users per cohort, day and event type."""
    return retention.compute_cohort_activity(
        _read_current_events(spark, data_dir, "event_type")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day 0 to day 7 retention for each first-view cohort."""
    return retention.compute_cohort_retention(
        retention.viewer_days(_read_current_events(spark, data_dir, "event_type"))
    )


def retention_by_first_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by first-view device type, counting complete days only."""
    stored_events = _read_stored_events(spark, data_dir)
    events = current_events(stored_events, "event_type", "event_ts", "device_type")
    return retention.compute_retention_by_first_device(
        events, clock.today(stored_events)
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested record per calendar day with all eleven published metrics."""
    stored_events = _read_stored_events(spark, data_dir)
    events = current_events(stored_events, *EVENT_CONTENT_COLUMNS)
    return summary.build_daily_summary(
        daily.build_calendar(stored_events),
        daily.totals(events),
        daily.top_movies(events),
        retention.compute_cohort_retention(retention.viewer_days(events)),
        daily.devices(events),
    )


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the daily summary into mart rows with one JSON value per day and metric name."""
    return summary.metrics_long(daily_summary(spark, data_dir))


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time series of active users, conversion rate and watch time."""
    totals = daily.totals(
        _read_current_events(spark, data_dir, "event_type", "progress_seconds")
    )
    metric_names = ("dau", "conversion_rate", "avg_watch_seconds")
    points = panels.build_metric_series(
        summary.rename_totals_for_publishing(totals), *metric_names
    )
    return points.select("panel", "time", "value").orderBy("panel", "time")


def retention_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time series of day 1 and day 7 retention by cohort date."""
    points = panels.build_retention_series(cohort_retention(spark, data_dir))
    return points.select("panel", "time", "value").orderBy("panel", "time")


def retention_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention percentages for the latest thirty cohorts, pivoted by day number."""
    return panels.build_retention_heatmap(cohort_retention(spark, data_dir))


def device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device type's share of all events."""
    return panels.compute_device_share(device_distribution(spark, data_dir))


def top_movies_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall top ten movies, summing view counts from the daily top-ten lists."""
    return panels.rank_movies_overall(top_movies_daily(spark, data_dir))


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, movie, pauses and completion status of each viewing session."""
    return viewing.summarize_sessions(
        _read_current_events(spark, data_dir, *EVENT_CONTENT_COLUMNS)
    )


def movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach, completion rate, likes and median watch time for each started movie."""
    return viewing.build_movie_scorecard(
        _read_current_events(spark, data_dir, *EVENT_CONTENT_COLUMNS)
    )


def _read_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "movie_events")


def _read_current_events(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return current_events(_read_stored_events(spark, data_dir), *columns)
