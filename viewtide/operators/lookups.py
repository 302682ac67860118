"""Look up or exclude rows by requested key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from viewtide.operators.skew import lookup_join
from viewtide.operators.versions import EVENT_CONTENT_COLUMNS, get_latest_versions


def get_requested_keys(requests: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the ``key`` column in ``requests``."""
    return requests.select(key).dropna().distinct()


def lookup_events(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the stored row count and latest version for each requested event id."""
    requested_ids = get_requested_keys(requests, "event_id")
    matches = lookup_join(stored, requested_ids, "event_id", "left_semi")
    latest_versions = get_latest_versions(matches, ["event_id"], ["inserted_at"])
    return requested_ids.join(latest_versions, "event_id", "left").select(
        "event_id",
        coalesce("versions", lit(0)).alias("matches"),
        "user_id",
        *EVENT_CONTENT_COLUMNS
    )


def exclude_requested_keys(df: DataFrame, requests: DataFrame, *keys: str) -> DataFrame:
    """Drop the rows of ``df`` that match ``requests`` on any of ``keys``.

    Requests grow with the data, so they are broadcast only if Spark measures them as small.
    """
    for key in keys:
        df = lookup_join(df, get_requested_keys(requests, key), key, "left_anti")
    return df
