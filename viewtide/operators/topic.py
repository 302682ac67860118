"""Encode and decode event topic records: a zero magic byte, a 4-byte schema ID, then one Avro event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    get,
    length,
    lit,
    substr,
    substring,
    try_validate_utf8,
    when,
)

from viewtide.functions import avro
from viewtide.functions.evaluation import evaluate_once
from viewtide.functions.numbers import floor_div
from viewtide.operators.intake import normalize_timestamps
from viewtide.schemas import DEVICE_TYPES, EVENT_TYPES, MAX_TIMESTAMP_MS

SCHEMA_ID = 1
FRAME_HEADER = b"\x00" + SCHEMA_ID.to_bytes(4, "big")
POSITION_KEY = ["partition_no", "record_offset"]
BLOCK_KEY = ["partition_no", "block_no"]
BAD_TIMESTAMP = "bad_timestamp"

# Wire event fields, in Avro schema order.
WIRE_FIELD_TYPES = {
    "event_id": "string",
    "user_id": "string",
    "movie_id": "string",
    "event_type": "number",
    "timestamp_ms": "number",
    "device_type": "number",
    "session_id": "string",
    "progress_seconds": "optional",
}
ENUM_FIELDS = {"event_type": EVENT_TYPES, "device_type": DEVICE_TYPES}

# Number of offsets the consumer reads per block, and the malformed messages it tolerates in each.
BLOCK_SIZE = 65_536
MAX_BROKEN_MESSAGES = 10


def encode_records(wire_events: DataFrame) -> DataFrame:
    """Add ``record_key`` (the user ID) and ``record_value`` (the frame header and Avro payload)."""
    fields = {name: col(name) for name in WIRE_FIELD_TYPES}
    fields |= {
        name: array_position(_enum_symbols(name), fields[name]) - 1
        for name in ENUM_FIELDS
    }
    return wire_events.withColumns(
        {
            "record_key": col("user_id").cast("binary"),
            "record_value": concat(
                lit(FRAME_HEADER), avro.encode(WIRE_FIELD_TYPES, fields)
            ),
        }
    )


def enum_errors() -> Column:
    """Return the comma-separated names of a stored event's enum fields that violate the wire schema."""
    invalid_fields = [
        when(~col(name).isin(*ENUM_FIELDS[name]), name) for name in sorted(ENUM_FIELDS)
    ]
    return concat_ws(",", *invalid_fields)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode records, adding ``outcome``, ``schema_id`` and, if the outcome is ``ok``, the event fields.

    Malformed records never raise; their outcome is ``bad_frame``, ``unknown_schema`` or ``bad_body``.
    """
    value, raw = col("record_value"), col("raw")
    body = substr(value, lit(len(FRAME_HEADER) + 1))
    fields = {name: _cast_decoded_field(name, raw[name]) for name in WIRE_FIELD_TYPES}
    has_valid_body = raw.isNotNull()
    for name, field in fields.items():
        has_valid_body &= field.isNotNull() | raw[name].isNull()

    has_valid_header = (length(value) >= len(FRAME_HEADER)) & (
        substring(value, 1, 1) == lit(FRAME_HEADER[:1])
    )
    schema_id = when(
        has_valid_header, conv(F.hex(substring(value, 2, 4)), 16, 10).cast("long")
    )
    outcome = (
        when(schema_id.isNull(), "bad_frame")
        .when(schema_id != SCHEMA_ID, "unknown_schema")
        .when(has_valid_body, "ok")
        .otherwise("bad_body")
    )
    decoded = records.withColumn("raw", avro.decode(WIRE_FIELD_TYPES, body))
    return decoded.withColumn("outcome", evaluate_once(outcome)).select(
        *records.columns,
        "outcome",
        schema_id.alias("schema_id"),
        *(when(is_readable(), field).alias(name) for name, field in fields.items()),
    )


def is_readable() -> Column:
    """Return a predicate matching successfully decoded records."""
    return col("outcome") == "ok"


def validate_timestamps(decoded: DataFrame) -> DataFrame:
    """Set the outcome to ``bad_timestamp`` for events outside the fact table's supported time range."""
    is_out_of_range = is_readable() & ~col("timestamp_ms").between(0, MAX_TIMESTAMP_MS)
    return decoded.withColumn(
        "outcome", when(is_out_of_range, BAD_TIMESTAMP).otherwise(col("outcome"))
    )


def records_to_facts(decoded: DataFrame) -> DataFrame:
    """Convert valid records to fact table rows, versioned by publish time, partition and offset."""
    events = normalize_timestamps(decoded.filter(is_readable())).withColumn(
        "source", lit("topic")
    )
    return events.withColumnsRenamed(
        {
            "record_ts": "inserted_at",
            "partition_no": "source_partition",
            "record_offset": "source_offset",
        }
    )


def block_no() -> Column:
    """Return the index of the record's offset block within its partition."""
    return floor_div(col("record_offset"), BLOCK_SIZE).alias("block_no")


def build_block_report(
    decoded: DataFrame, max_malformed: int = MAX_BROKEN_MESSAGES
) -> DataFrame:
    """Count the malformed messages in each block and accept blocks with at most ``max_malformed``."""
    messages = decoded.select(*POSITION_KEY, "outcome").distinct()
    block_stats = messages.groupBy("partition_no", block_no()).agg(
        count("*").alias("messages"),
        count_if(~is_readable()).alias("broken"),
        F.min(when(~is_readable(), col("record_offset"))).alias("first_broken_offset"),
    )
    is_accepted = col("broken") <= max_malformed
    delivered_count = when(is_accepted, col("messages") - col("broken")).otherwise(0)
    return block_stats.withColumns(
        {"accepted": is_accepted, "delivered": delivered_count}
    )


def _enum_symbols(name: str) -> Column:
    return lit(list(ENUM_FIELDS[name]))


def _cast_decoded_field(name: str, raw: Column) -> Column:
    """Cast a decoded field to its target type, returning null if the value is invalid for that type."""
    if name in ENUM_FIELDS:
        return get(_enum_symbols(name), raw.try_cast("int"))
    if WIRE_FIELD_TYPES[name] == "string":
        return try_validate_utf8(raw.cast("string"))
    return raw.try_cast("int") if name == "progress_seconds" else raw
