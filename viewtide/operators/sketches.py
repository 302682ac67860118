"""Approximate distinct user counts with HyperLogLog sketches, which avoid shuffling user IDs."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from viewtide.operators.daily import TOP_MOVIES_LIMIT, rank_movies
from viewtide.schemas import STARTED

# 2^15 registers give a standard error of 0.6% and at most 32 kB per sketch.
HLL_LG_CONFIG_K = 15
ROLLING_WINDOW_DAYS = {"users_7d": 7, "users_30d": 30}


def user_sketches(events: DataFrame) -> DataFrame:
    """Build one sketch of users per day. Sketches can be merged across any set of days."""
    metric_date = col("event_date").alias("metric_date")
    return events.groupBy(metric_date).agg(_sketch_users().alias("sketch"))


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily active users from the daily sketches."""
    return sketches.select("metric_date", hll_sketch_estimate("sketch").alias("dau"))


def estimate_users_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct ``users`` over an inclusive date range."""
    sketches_in_range = sketches.filter(
        col("metric_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users")
    )


def estimate_rolling_users(
    sketches: DataFrame, windows: Mapping[str, int] = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct users over trailing windows ending on each day, one column per window."""
    day_offset = col("age")
    day_offsets = sequence(lit(0), lit(max(windows.values()) - 1))
    by_window_end = sketches.withColumn("age", explode(day_offsets)).groupBy(
        date_add("metric_date", day_offset).alias("metric_date")
    )
    return by_window_end.agg(
        *(
            hll_sketch_estimate(
                hll_union_agg(when(day_offset < window_days, col("sketch")))
            ).alias(name)
            for name, window_days in windows.items()
        )
    )


def top_movies(events: DataFrame, top_n: int = TOP_MOVIES_LIMIT) -> DataFrame:
    """Return each day's top movies by the estimated number of distinct users who started them."""
    start_events = events.filter(col("event_type") == STARTED)
    by_movie = start_events.groupBy(col("event_date").alias("metric_date"), "movie_id")
    approx_viewers = hll_sketch_estimate(_sketch_users())
    return rank_movies(by_movie.agg(approx_viewers.alias("view_count")), top_n)


def _sketch_users() -> Column:
    # Hash the user ID first: sketches skip empty strings, but an empty ID counts as a user.
    sketch = hll_sketch_agg(xxhash64("user_id"), HLL_LG_CONFIG_K)
    # Union the sketch with itself: until it has been merged, its estimate depends on input order.
    return hll_union(sketch, sketch)
