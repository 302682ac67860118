"""Event constants and explicit schemas for the input tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Wire-format enum symbols, in Avro index order.
EVENT_TYPES = (
    "VIEW_STARTED",
    "VIEW_FINISHED",
    "VIEW_PAUSED",
    "VIEW_RESUMED",
    "LIKED",
    "SEARCHED",
)
DEVICE_TYPES = ("MOBILE", "DESKTOP", "TV", "TABLET")
STARTED, FINISHED, PAUSED, RESUMED, LIKED, SEARCHED = EVENT_TYPES

# User ID shared by all signed-out viewers.
GUEST_USER_ID = "guest"

# Event times are stored as unsigned 32-bit seconds; this is the last millisecond that fits.
MAX_TIMESTAMP_MS = 4_294_967_295_999

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


HISTORY_EVENTS_SCHEMA = build_schema(
    event_id=STRING,
    user_id=STRING,
    movie_id=STRING,
    event_type=STRING,
    event_ts=TIMESTAMP,
    event_date=DATE,
    device_type=STRING,
    session_id=STRING,
    progress_seconds=INT,
)
MOVIE_EVENTS_SCHEMA = build_schema(HISTORY_EVENTS_SCHEMA, inserted_at=TIMESTAMP)
WIRE_EVENTS_SCHEMA = build_schema(
    event_id=STRING,
    user_id=STRING,
    movie_id=STRING,
    event_type=STRING,
    timestamp_ms=LONG,
    device_type=STRING,
    session_id=STRING,
    progress_seconds=INT,
)
INTAKE_PAYLOADS_SCHEMA = build_schema(
    payload_id=LONG, received_at=TIMESTAMP, body=STRING
)
TOPIC_RECORDS_SCHEMA = build_schema(
    partition_no=INT,
    record_offset=LONG,
    record_ts=TIMESTAMP,
    record_key=BINARY,
    record_value=BINARY,
)
USER_REGISTRY_SCHEMA = build_schema(
    user_id=STRING, first_date=DATE, computed_at=TIMESTAMP
)
PURGE_REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    event_id=STRING,
    user_id=STRING,
    event_date=DATE,
    requested_at=TIMESTAMP,
)
METRIC_MART_SCHEMA = build_schema(
    id=LONG,
    metric_date=DATE,
    metric_name=STRING,
    metric_value=STRING,
    computed_at=TIMESTAMP,
)
AGGREGATION_RUNS_SCHEMA = build_schema(
    run_id=LONG,
    target_date=DATE,
    started_at=TIMESTAMP,
    duration_s=DOUBLE,
    status=STRING,
)
REQUEST_LOG_SCHEMA = build_schema(
    ts=TIMESTAMP,
    job=STRING,
    instance=STRING,
    method=STRING,
    endpoint=STRING,
    status=INT,
    exception=STRING,
    duration_s=DOUBLE,
)
METRIC_SAMPLES_SCHEMA = build_schema(
    metric=STRING, labels=STRING, ts=TIMESTAMP, value=DOUBLE
)
ALERT_FEED_SCHEMA = build_schema(
    alertname=STRING,
    severity=STRING,
    labels=STRING,
    ts=TIMESTAMP,
    value=DOUBLE,
    active_since=TIMESTAMP,
    state=STRING,
)

INPUT_SCHEMAS = {
    "movie_events": MOVIE_EVENTS_SCHEMA,
    "history_events": HISTORY_EVENTS_SCHEMA,
    "intake_payloads": INTAKE_PAYLOADS_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "user_registry": USER_REGISTRY_SCHEMA,
    "purge_requests": PURGE_REQUESTS_SCHEMA,
    "metric_mart": METRIC_MART_SCHEMA,
    "aggregation_runs": AGGREGATION_RUNS_SCHEMA,
    "request_log": REQUEST_LOG_SCHEMA,
    "metric_samples": METRIC_SAMPLES_SCHEMA,
    "alert_feed": ALERT_FEED_SCHEMA,
}
