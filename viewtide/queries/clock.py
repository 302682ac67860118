"""Derive the current time from the fact table's latest insert, so queries are reproducible."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.times import to_utc_date
from viewtide.sources.literals import EPOCH, get_max_timestamp


def now(stored_events: DataFrame) -> datetime:
    """Return the latest ``inserted_at``, or the epoch if the table is empty."""
    return get_max_timestamp(stored_events, "inserted_at") or EPOCH


def today(stored_events: DataFrame) -> Column:
    """Return the UTC date of the latest ``inserted_at`` as a scalar subquery."""
    return stored_events.agg(to_utc_date(F.max("inserted_at"))).scalar()
