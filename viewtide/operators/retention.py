"""Cohort retention, with users assigned to cohorts by the date of their first view.

Events are pre-aggregated to one row per user and day before any per-user step. This limits skew,
as the cost of even the most active user is bounded by the number of days.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from viewtide.functions.numbers import rounded_ratio
from viewtide.schemas import STARTED

MAX_DAY_NUMBER = 7
DAY_NUMBERS = range(MAX_DAY_NUMBER + 1)


def viewer_days(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate events per user and active day, with a ``started`` flag and any ``extra_aggs``."""
    return events.groupBy("user_id", "event_date").agg(
        F.max(_is_start()).alias("started"), *extra_aggs
    )


def get_first_views(events: DataFrame) -> DataFrame:
    """Return each user's ``cohort_date``, the date of their first started view."""
    starts = events.filter(_is_start())
    return starts.groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))


def with_cohort(user_days: DataFrame) -> DataFrame:
    """Add ``cohort_date`` and ``day_number``, dropping users who never started a view."""
    first_start_date = F.min(when(col("started"), col("event_date")))
    cohort_days = user_days.withColumn(
        "cohort_date", first_start_date.over(Window.partitionBy("user_id"))
    )
    return cohort_days.filter(col("cohort_date").isNotNull()).withColumn(
        "day_number", datediff("event_date", "cohort_date")
    )


def compute_cohort_retention(user_days: DataFrame) -> DataFrame:
    """Compute day 0 to day 7 retention per cohort. ``user_days`` must cover the full history."""
    return build_retention_table(with_cohort(user_days))


def get_retention_dates(cohort_dates: Iterable[date]) -> set[date]:
    """Return every date in the retention periods of the given cohorts."""
    return {
        cohort_date + timedelta(day)
        for cohort_date in cohort_dates
        for day in DAY_NUMBERS
    }


def members(membership_log: DataFrame) -> DataFrame:
    """Return the current cohort members, using the latest ``member`` flag per user and cohort."""
    latest_flag = max_by("member", "position").alias("member")
    return (
        membership_log.groupBy("user_id", "cohort_date")
        .agg(latest_flag)
        .filter("member")
        .drop("member")
    )


def compute_member_retention(cohorts: DataFrame, user_days: DataFrame) -> DataFrame:
    """Compute retention for ``cohorts(user_id, cohort_date)`` from one row per user and active day."""
    member_days = user_days.select("user_id", "event_date").join(cohorts, "user_id")
    return build_retention_table(
        member_days.withColumn("day_number", datediff("event_date", "cohort_date"))
    )


def build_retention_table(member_days: DataFrame) -> DataFrame:
    """Build eight retention rows per cohort from one row per member and active ``day_number``."""
    returned_counts = array(
        *(count_if(col("day_number") == day) for day in DAY_NUMBERS)
    )
    cohorts = member_days.groupBy("cohort_date").agg(returned_counts.alias("returns"))
    return explode_retention_counts(
        cohorts.withColumn("cohort_size", col("returns")[0])
    )


def explode_retention_counts(cohorts: DataFrame) -> DataFrame:
    """Explode each cohort's ``returns`` array into one row per day, with its retention rate."""
    exploded = cohorts.select(
        "cohort_date",
        "cohort_size",
        posexplode("returns").alias("day_number", "returned"),
    )
    rate = rounded_ratio(col("returned"), col("cohort_size"), 4)
    return exploded.select(
        "cohort_date",
        "day_number",
        "cohort_size",
        "returned",
        rate.alias("retention_rate"),
    )


def compute_cohort_activity(events: DataFrame) -> DataFrame:
    """Count events and users per cohort, day and event type, including days before the first view."""
    activity = events.groupBy("user_id", "event_date", "event_type").count()
    member_activity = with_cohort(activity.withColumn("started", _is_start()))
    return member_activity.groupBy("cohort_date", "event_date", "event_type").agg(
        F.sum("count").alias("events"), count("*").alias("users")
    )


def compute_retention_by_first_device(events: DataFrame, today: Column) -> DataFrame:
    """Compute retention by first-view device, counting only complete days before ``today``."""
    start_event = when(_is_start(), struct("event_date", "event_ts", "device_type"))
    user_days = events.groupBy("user_id", "event_date").agg(
        F.min(start_event).alias("start")
    )
    member_days = user_days.withColumn(
        "start", F.min("start").over(Window.partitionBy("user_id"))
    )
    member_days = member_days.filter(col("start").isNotNull()).select(
        "start.device_type",
        datediff("event_date", "start.event_date").alias("active_on"),
        datediff(today, "start.event_date").alias("days_ended"),
    )

    def retention_counts(day: int) -> Column:
        is_day_complete = col("days_ended") > day
        return struct(
            lit(day).alias("day_number"),
            count_if(is_day_complete & (col("active_on") == 0)).alias("eligible"),
            count_if(is_day_complete & (col("active_on") == day)).alias("returned"),
        )

    counts_by_device = member_days.groupBy("device_type").agg(
        array(*map(retention_counts, DAY_NUMBERS)).alias("days")
    )
    return counts_by_device.select("device_type", inline("days")).withColumn(
        "retention_rate", try_divide("returned", "eligible")
    )


def _is_start() -> Column:
    return col("event_type") == STARTED
