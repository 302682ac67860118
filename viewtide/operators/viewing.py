"""Viewing session summaries and per-movie engagement metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    struct,
    try_divide,
    unix_micros,
    when,
)

from viewtide.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_hour,
    truncate_timestamp,
)
from viewtide.operators.skew import compute_exact_quantiles, pair_consecutive_values
from viewtide.schemas import FINISHED, LIKED, PAUSED, RESUMED, STARTED

SESSION_KEY = ["user_id", "session_id"]


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each session's time range, movie, pauses and outcome, ignoring empty session IDs."""
    events = events.filter(col("session_id") != "")
    first_start = F.min(when(_is_event_type(STARTED), struct("event_ts", "movie_id")))
    sessions = events.groupBy(*SESSION_KEY).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        count("*").alias("events"),
        first_start["movie_id"].alias("movie_id"),
        count_if(_is_event_type(PAUSED)).alias("pauses"),
        F.max(_is_event_type(FINISHED)).alias("finished"),
        F.max("progress_seconds").alias("max_progress"),
    )
    return sessions.join(_compute_paused_seconds(events), SESSION_KEY, "left").fillna(
        0.0, "paused_seconds"
    )


def build_movie_scorecard(events: DataFrame) -> DataFrame:
    """Compute reach, likes, in-session completion rate and median watch time per started movie."""
    started_at = col("started_at")
    finished_at = col("finished_at")
    plays = (
        events.filter(_is_event_type(STARTED, FINISHED, LIKED))
        .groupBy("movie_id", *SESSION_KEY)
        .agg(
            F.min(when(_is_event_type(STARTED), col("event_ts"))).alias("started_at"),
            F.max(when(_is_event_type(FINISHED), col("event_ts"))).alias("finished_at"),
            F.max(_is_event_type(LIKED)).alias("liked"),
        )
    )
    viewer_stats = plays.groupBy("movie_id", "user_id").agg(
        count(started_at).alias("plays"),
        count_if(finished_at >= started_at).alias("completed"),
        F.max("liked").alias("liked"),
    )
    movie_stats = viewer_stats.groupBy("movie_id").agg(
        count_if(col("plays") > 0).alias("starters"),
        count_if("liked").alias("likers"),
        F.sum("plays").alias("plays"),
        F.sum("completed").alias("completed_plays"),
        try_divide(F.sum("completed"), F.sum("plays")).alias("completion_rate"),
    )
    finish_events = events.filter(_is_event_type(FINISHED))
    progress = col("progress_seconds")
    medians = compute_exact_quantiles(
        finish_events, ["movie_id"], progress, {"median_watch_seconds": 0.5}
    )
    return movie_stats.filter(col("starters") > 0).join(medians, "movie_id", "left")


def count_movie_transitions(start_events: DataFrame) -> DataFrame:
    """Count how often users start a ``source`` movie and then a different ``target`` movie."""
    minute = truncate_timestamp("event_ts", MICROS_PER_MINUTE)
    pairs = pair_consecutive_values(
        start_events, ["user_id"], ["event_ts", "movie_id"], minute
    )
    transitions = pairs.select(
        col("earlier.movie_id").alias("source"), col("later.movie_id").alias("target")
    )
    movie_changes = transitions.filter(col("source") != col("target"))
    return movie_changes.groupBy("source", "target").agg(count("*").alias("weight"))


def _compute_paused_seconds(events: DataFrame) -> DataFrame:
    """Sum the seconds between each pause and a directly following resume, per session."""
    pause_resume_events = events.filter(_is_event_type(PAUSED, RESUMED)).withColumn(
        "resumes", _is_event_type(RESUMED)
    )
    pairs = pair_consecutive_values(
        pause_resume_events,
        SESSION_KEY,
        ["event_ts", "resumes"],
        epoch_hour("event_ts"),
    )
    pause_intervals = pairs.filter(~col("earlier.resumes") & col("later.resumes"))
    duration_micros = unix_micros("later.event_ts") - unix_micros("earlier.event_ts")
    return pause_intervals.groupBy(*SESSION_KEY).agg(
        (F.sum(duration_micros) / MICROS_PER_SECOND).alias("paused_seconds")
    )


def _is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)
