"""Data quality and reconciliation checks across the topic, fact table, mart and job runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from viewtide.functions.json_values import json_number
from viewtide.functions.numbers import floor_div
from viewtide.functions.times import MICROS_PER_SECOND, to_utc_date
from viewtide.operators.mart import MART_KEY, parse_mart_value
from viewtide.operators.skew import lookup_join
from viewtide.operators.topic import POSITION_KEY, enum_errors, is_readable
from viewtide.operators.versions import EVENT_CONTENT_COLUMNS, EVENT_KEY
from viewtide.schemas import FINISHED, PAUSED, RESUMED, STARTED

SUCCESS, FAILURE = "success", "failure"
NEVER_BUILT = "never_built"
STALE = "stale"
FRESH = "fresh"


def audit_event_quality(raw_events: DataFrame) -> DataFrame:
    """Report daily duplicates, late arrivals and violations of rules not enforced by the schema."""
    event_date = col("event_date")
    is_view = col("event_type").isin(STARTED, FINISHED, PAUSED, RESUMED)
    violations = {
        "wrong_date_rows": to_utc_date("event_ts") != event_date,
        "unknown_enum_rows": enum_errors() != "",
        "views_without_progress": is_view & col("progress_seconds").isNull(),
    }
    # Compare versions by a 64-bit hash to avoid shuffling their string columns.
    content_hash = xxhash64(*EVENT_CONTENT_COLUMNS)
    event_stats = raw_events.groupBy(*EVENT_KEY).agg(
        count("*").alias("rows"),
        (F.min(content_hash) != F.max(content_hash)).alias("amended"),
        count_if(to_utc_date("inserted_at") > event_date).alias("late_rows"),
        F.max(unix_micros("inserted_at") - unix_micros("event_ts")).alias("delay"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return event_stats.groupBy(event_date).agg(
        F.sum("rows").alias("stored_rows"),
        (F.sum("rows") - count("*")).alias("surplus_rows"),
        count_if("amended").alias("amended_events"),
        F.sum("late_rows").alias("late_rows"),
        floor_div(F.max("delay"), MICROS_PER_SECOND).alias("max_delay_s"),
        *(F.sum(name).alias(name) for name in violations),
    )


def audit_mart_drift(totals: DataFrame, mart: DataFrame) -> DataFrame:
    """Compare the daily counts with the values published in the mart."""
    actual = totals.unpivot(
        "metric_date", ["dau", "started", "finished"], "metric_name", "actual"
    )
    published = mart.select(
        *MART_KEY, json_number(parse_mart_value()).alias("published")
    )
    verdict = (
        when(col("published").isNull(), "missing")
        .when(col("published") == col("actual"), "equal")
        .otherwise("differs")
    )
    return actual.join(published, MART_KEY, "left").withColumn("verdict", verdict)


def audit_stale_days(raw_events: DataFrame, runs: DataFrame) -> DataFrame:
    """Report each event date's freshness: its last successful run, and failures and rows since."""
    runs = runs.withColumnRenamed("target_date", "event_date")
    successes = runs.filter(col("status") == SUCCESS).groupBy("event_date")
    # Safe to broadcast: there is only one date and one timestamp per day.
    last_successes = broadcast(successes.agg(F.max("started_at").alias("last_success")))

    def count_since_last_success(
        df: DataFrame, time_col: str, output_col: str
    ) -> DataFrame:
        is_newer = col("last_success").isNull() | (col(time_col) > col("last_success"))
        by_day = df.join(last_successes, "event_date", "left").groupBy(
            "event_date", "last_success"
        )
        return by_day.agg(count_if(is_newer).alias(output_col))

    failures = count_since_last_success(
        runs.filter(col("status") == FAILURE), "started_at", "failures_since"
    )
    unprocessed = count_since_last_success(raw_events, "inserted_at", "unseen_rows")
    state = (
        when(col("last_success").isNull(), NEVER_BUILT)
        .when(col("unseen_rows") > 0, STALE)
        .otherwise(FRESH)
    )
    return (
        unprocessed.join(failures.drop("last_success"), "event_date", "left")
        .fillna(0)
        .select(
            "event_date",
            "last_success",
            "failures_since",
            "unseen_rows",
            state.alias("state"),
        )
    )


def reconcile_records(decoded: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Classify topic records against the fact table as unreadable, missing, same or different."""
    join_keys = ["event_id", "user_id"]
    content_cols = [name for name in EVENT_CONTENT_COLUMNS if name != "event_ts"]
    # Compare as decimal seconds: any published timestamp fits, and a stored timestamp with
    # fractional seconds never matches.
    published_s = floor_div(col("timestamp_ms"), 1000).cast("decimal(26,6)")
    stored_s = (unix_micros("event_ts").cast("decimal(19,0)") / MICROS_PER_SECOND).cast(
        "decimal(26,6)"
    )
    records = decoded.withColumn(
        "content", struct(*content_cols, published_s.alias("seconds"))
    )
    facts = lookup_join(
        raw_events, decoded.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    content = struct(*content_cols, stored_s.alias("seconds")).alias("content")
    versions = facts.select(*join_keys, content).distinct()
    match_flags = versions.withColumn("same", lit(True))
    records = lookup_join(records, match_flags, [*join_keys, "content"], "left")
    records = lookup_join(
        records, versions.groupBy(*join_keys).count(), join_keys, "left"
    )
    verdict = (
        when(~is_readable(), "unreadable")
        .when(col("same"), "same")
        .when(col("count") > 0, "different")
        .otherwise("missing")
    )
    return records.select(*POSITION_KEY, *join_keys, verdict.alias("verdict"))
