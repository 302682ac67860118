"""Low-cost approximations of distinct user counts and latency percentiles."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators import daily, requests, retention, sketches
from viewtide.sources.inputs import read_input
from viewtide.sources.warehouse import Warehouse


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users for every calendar day."""
    stored_events = read_input(spark, data_dir, "movie_events")
    daily_users = sketches.active_users(sketches.user_sketches(stored_events))
    return daily.fill_missing_dates(daily_users, daily.build_calendar(stored_events))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling weekly and monthly active users by merging stored daily sketches."""
    stored_events = read_input(spark, data_dir, "movie_events")
    sketch_table = Warehouse.scratch(spark).user_sketches
    sketch_table.replace(sketches.user_sketches(stored_events))
    daily_sketches = sketch_table.read()
    calendar = daily.build_calendar(
        daily_sketches.withColumnRenamed("metric_date", "event_date")
    )
    return daily.fill_missing_dates(
        sketches.estimate_rolling_users(daily_sketches), calendar
    )


def approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten movies by the estimated number of users who started them.

    Events are not deduplicated, so superseded versions are included.
    """
    return sketches.top_movies(read_input(spark, data_dir, "movie_events"))


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention without the deduplication shuffle, so superseded versions are included.

    Exact cohorts need one row per user and day anyway; counting those is cheaper than a sketch.
    """
    stored_events = read_input(spark, data_dir, "movie_events")
    return retention.compute_cohort_retention(retention.viewer_days(stored_events))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per job, endpoint and hour."""
    return requests.estimate_latency_percentiles(
        read_input(spark, data_dir, "request_log")
    )
