"""Uniformly distributed synthetic events for seeding a fact table before real traffic exists."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, pmod, unix_micros, xxhash64

from viewtide.functions.ids import deterministic_uuid
from viewtide.functions.times import add_seconds, to_utc_date
from viewtide.schemas import DEVICE_TYPES, EVENT_TYPES

# Number of synthetic users and movies, and upper bounds for event age and playback position.
NUM_USERS = 400
NUM_MOVIES = 50
MAX_AGE_S = 8 * 86_400
MAX_PROGRESS_S = 7_200


def generate_synthetic_events(
    spark: SparkSession, count: int, end_time: datetime, seed: int
) -> DataFrame:
    """Generate ``count`` events over the eight days up to ``end_time``.

    Each value is a hash of the seed, row number and column name, so columns are independent
    and the output is deterministic regardless of partitioning or task retries.
    """

    def random_int(name: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(seed), lit(name), "id"), lit(upper_bound)).cast("int")

    def random_choice(name: str, choices: Sequence[str]) -> Column:
        return lit(list(choices))[random_int(name, len(choices))].alias(name)

    def generate_uuid(name: str) -> Column:
        parts = (lit(name), lit(seed), unix_micros(lit(end_time)), col("id"))
        return deterministic_uuid(*parts).alias(name)

    event_ts = add_seconds(lit(end_time), -random_int("age", MAX_AGE_S))
    return spark.range(count).select(
        generate_uuid("event_id"),
        format_string("user_%04d", random_int("user_id", NUM_USERS)).alias("user_id"),
        format_string("movie_%03d", random_int("movie_id", NUM_MOVIES)).alias(
            "movie_id"
        ),
        random_choice("event_type", EVENT_TYPES),
        event_ts.alias("event_ts"),
        to_utc_date(event_ts).alias("event_date"),
        random_choice("device_type", DEVICE_TYPES),
        generate_uuid("session_id"),
        random_int("progress_seconds", MAX_PROGRESS_S).alias("progress_seconds"),
        lit(end_time).alias("inserted_at"),
    )
