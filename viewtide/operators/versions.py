"""Deduplicate append-only tables to the latest row per key."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from viewtide.functions.times import date_partition_filter

# event_id comes first because it resolves nearly every sort comparison on its own.
EVENT_KEY = ("event_id", "user_id", "event_date")
EVENT_CONTENT_COLUMNS = (
    "movie_id",
    "event_type",
    "event_ts",
    "device_type",
    "session_id",
    "progress_seconds",
)
# Versions are ordered by insertion time, then source partition and offset, then content columns.
EVENT_VERSION_ORDER = (
    "inserted_at",
    "source_partition",
    "source_offset",
    *EVENT_CONTENT_COLUMNS,
)


def get_latest_versions(
    df: DataFrame, key_columns: Sequence[str], version_order: Sequence[str | Column]
) -> DataFrame:
    """Return the latest row per key according to ``version_order``, with the key's row count.

    Ties are broken by the greatest of the remaining columns, so the result is deterministic.
    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key_columns]
    order_columns = {col for col in version_order if isinstance(col, str)}
    sort_key = struct(
        *version_order, *(name for name in value_columns if name not in order_columns)
    )
    latest_df = df.groupBy(*key_columns).agg(
        F.max(sort_key).alias("newest"), count("*").alias("versions")
    )
    return latest_df.select(
        *key_columns, *(f"newest.{name}" for name in value_columns), "versions"
    )


def current_events(stored: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events to their latest version and add a ``versions`` count.

    Pass the required non-key ``columns`` to enable column pruning: lower-priority tie-breakers
    that cannot affect their values are then neither read nor shuffled.
    """
    available_columns = stored.columns
    version_order = [name for name in EVENT_VERSION_ORDER if name in available_columns]
    needed_columns = set(columns or available_columns).difference(EVENT_KEY)
    if needed_columns.issubset(version_order):
        version_order = version_order[
            : 1 + max(map(version_order.index, needed_columns), default=0)
        ]
        stored = stored.select(*EVENT_KEY, *version_order)
    # The key is never null. An explicit filter stops downstream joins from inferring it on only
    # some branches of the plan, which would prevent those branches from reusing this shuffle.
    non_null_df = stored.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in EVENT_KEY)
    )
    return get_latest_versions(non_null_df, EVENT_KEY, version_order)


def scan_events(
    stored: DataFrame,
    days: Collection[date],
    columns: Sequence[str],
    event_types: Collection[str] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns`` of deduplicated events, filtered by day, type and non-null ``required``.

    Only the date filter is applied before deduplication. Pushing down any other predicate could
    drop the latest version of an event and return a superseded one.
    """
    type_columns = [] if event_types is None else ["event_type"]
    events = current_events(
        stored.filter(date_partition_filter("event_date", days)),
        *columns,
        *required,
        *type_columns,
    )
    if event_types is not None:
        events = events.filter(F.col("event_type").isin(*event_types))
    for name in required:
        events = events.filter(F.col(name).isNotNull())
    return events.select(*columns)
