"""Validate posted JSON payloads and convert them to wire events and fact rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    shiftright,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)

from viewtide.functions import json_objects
from viewtide.functions.evaluation import evaluate_once
from viewtide.functions.ids import deterministic_uuid
from viewtide.functions.numbers import floor_div
from viewtide.functions.times import MICROS_PER_MINUTE, truncate_timestamp, to_utc_date
from viewtide.operators.skew import lookup_join, with_chunked_row_number
from viewtide.schemas import (
    DEVICE_TYPES,
    EVENT_TYPES,
    INTAKE_PAYLOADS_SCHEMA,
    MAX_TIMESTAMP_MS,
)

TEXT_FIELDS = (
    "event_id",
    "user_id",
    "movie_id",
    "event_type",
    "device_type",
    "session_id",
)
PAYLOAD_FIELDS = (*TEXT_FIELDS, "timestamp", "progress_seconds")
MIN_INT, MAX_INT = -(2**31), 2**31 - 1


def validate_payload_fields(payloads: DataFrame) -> DataFrame:
    """Parse each payload's wire fields and add its validation ``errors``.

    ``errors`` is ``body`` unless the body is exactly one JSON object. Otherwise it lists the
    invalid fields, sorted and comma-separated, and is empty for a valid payload. ``file`` is empty
    for payloads from the intake log.
    """
    if "file" not in payloads.columns:
        payloads = payloads.withColumn("file", lit(""))
    members = col("members")
    raw_fields = col("sent")
    df = payloads.withColumn(
        "parsed", evaluate_once(json_objects.parse_json_object(col("body")))
    )
    df = df.withColumn("members", json_objects.extract_single_object(col("parsed")))
    df = df.withColumn(
        "sent", evaluate_once(json_objects.select_members(members, PAYLOAD_FIELDS))
    )
    progress = json_objects.as_integer(raw_fields["progress_seconds"], MIN_INT, MAX_INT)
    df = df.withColumns(
        {
            **{name: json_objects.as_string(raw_fields[name]) for name in TEXT_FIELDS},
            "timestamp_ms": json_objects.as_integer(
                raw_fields["timestamp"], 0, MAX_TIMESTAMP_MS
            ),
            "progress_seconds": progress.cast("int"),
        }
    )
    return df.withColumn(
        "errors", evaluate_once(_validation_errors(members, raw_fields))
    ).drop("parsed", "members", "sent")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid payloads with their original body and validation errors."""
    return validated.filter(col("errors") != "").select(
        *INTAKE_PAYLOADS_SCHEMA.names, "file", "errors"
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid payloads as wire events, with defaults for a missing id or timestamp.

    The default id is derived from the payload's position in its log or file, so a replayed
    payload produces a duplicate of the same event rather than a new event.
    """
    id_namespace = concat(lit("payload"), "file")
    default_id = deterministic_uuid(
        id_namespace, col("payload_id"), unix_micros("received_at")
    )
    return (
        validated.filter(col("errors") == "")
        .drop("body", "errors")
        .withColumns(
            {
                "id_generated": col("event_id").isNull(),
                "event_id": coalesce("event_id", default_id),
                "timestamp_ms": coalesce("timestamp_ms", unix_millis("received_at")),
            }
        )
    )


def with_user_seq(events: DataFrame) -> DataFrame:
    """Add ``user_seq``, numbering each user's accepted payloads from 1 in arrival order.

    To limit skew, a high-volume user is chunked by minute, and a bulk upload with a single
    arrival time is chunked by payload position.
    """
    position_chunk = struct(
        "received_at", shiftright("payload_id", 16).alias("stretch")
    )
    chunk_keys = [truncate_timestamp("received_at", MICROS_PER_MINUTE), position_chunk]
    return with_chunked_row_number(
        events, ["user_id"], ["received_at", "payload_id"], chunk_keys, "user_seq"
    )


def sequence_unpublished_events(events: DataFrame, published: DataFrame) -> DataFrame:
    """Return the events not yet in ``published``, continuing each user's ``user_seq``."""
    last_seq = F.max("user_seq").alias("last_seq")
    last_seq_by_user = published.groupBy(
        col("record_key").cast("string").alias("user_id")
    ).agg(last_seq)
    published_keys = published.select(
        "payload_id", "file", col("record_ts").alias("received_at")
    )
    sequenced = with_user_seq(
        events.join(published_keys, published_keys.columns, "left_anti")
    )
    continued_seq = col("user_seq") + zeroifnull("last_seq")
    return lookup_join(sequenced, last_seq_by_user, "user_id", "left").withColumn(
        "user_seq", continued_seq
    )


def sent_event_id() -> Column:
    """Return the client-supplied event id, or null if the id was generated."""
    return when(~col("id_generated"), col("event_id")).alias("sent_event_id")


def normalize_timestamps(wire_events: DataFrame) -> DataFrame:
    """Replace ``timestamp_ms`` with ``event_ts`` in whole seconds and its UTC ``event_date``."""
    event_ts = timestamp_seconds(floor_div(col("timestamp_ms"), 1000))
    normalized = wire_events.withColumns(
        {"event_ts": event_ts, "event_date": to_utc_date(event_ts)}
    )
    return normalized.drop("timestamp_ms")


def payloads_to_facts(validated: DataFrame) -> DataFrame:
    """Convert the valid payloads to fact table rows, versioned by arrival time and log offset."""
    return (
        normalize_timestamps(accepted(validated))
        .withColumn("source", lit("intake"))
        .withColumnsRenamed(
            {"received_at": "inserted_at", "payload_id": "source_offset"}
        )
    )


def _validation_errors(members: Column, raw_fields: Column) -> Column:
    field_checks = {
        "event_id": col("event_id").isNotNull()
        | ~json_objects.has_member(members, "event_id"),
        "user_id": col("user_id").isNotNull(),
        "movie_id": col("movie_id").isNotNull(),
        "event_type": col("event_type").isin(*EVENT_TYPES),
        "timestamp": col("timestamp_ms").isNotNull()
        | ~json_objects.has_member(members, "timestamp"),
        "device_type": col("device_type").isin(*DEVICE_TYPES),
        "session_id": col("session_id").isNotNull(),
        "progress_seconds": (
            col("progress_seconds").isNotNull()
            | raw_fields["progress_seconds"].isNull()
        ),
    }
    invalid_fields = [
        when(~field_checks[name].eqNullSafe(True), name)
        for name in sorted(field_checks)
    ]
    return when(members.isNull(), "body").otherwise(concat_ws(",", *invalid_fields))
