"""The user registry, which stores each user's first view date, versioned by ``computed_at``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from viewtide.operators.versions import get_latest_versions


def deduplicate_registry(registry: DataFrame) -> DataFrame:
    """Return the latest row for each user, breaking ties by the earliest ``first_date``."""
    return get_latest_versions(
        registry, ["user_id"], ["computed_at", -unix_date("first_date")]
    )


def find_unregistered_users(start_events: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the users missing from the registry, with their earliest start event date."""
    first_dates = start_events.groupBy("user_id").agg(
        F.min("event_date").alias("first_date")
    )
    return first_dates.join(
        registry.select("user_id").distinct(), "user_id", "left_anti"
    )


def merge_first_seen_dates(start_events: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the earlier of each user's registered and observed first dates.

    The minimum is order-independent, so late events and backfills can be merged at any time.
    """
    observed = start_events.select("user_id", col("event_date").alias("first_date"))
    registered = deduplicate_registry(registry).select("user_id", "first_date")
    return (
        observed.unionByName(registered)
        .groupBy("user_id")
        .agg(F.min("first_date").alias("first_date"))
    )
