"""Queries that ingest JSON payloads and topic records, and republish stored events."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, when

from viewtide.functions.json_values import json_number
from viewtide.operators import audits, intake, topic
from viewtide.operators.mart import parse_mart_value
from viewtide.plans import intake as intake_jobs
from viewtide.plans import topic as topic_jobs
from viewtide.plans.daily import raise_on_failure
from viewtide.schemas import HISTORY_EVENTS_SCHEMA, WIRE_EVENTS_SCHEMA
from viewtide.sources.inputs import read_input
from viewtide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected payloads to separate tables and list each one's invalid fields."""
    warehouse = Warehouse.scratch(spark)
    intake_jobs.split_payloads(warehouse, _read_payloads(spark, data_dir))
    valid_payloads = warehouse.accepted_payloads.read().select(
        "payload_id", lit("").alias("errors")
    )
    results = valid_payloads.union(
        warehouse.rejected_payloads.read().select("payload_id", "errors")
    )
    return results.select("payload_id", (col("errors") == "").alias("valid"), "errors")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid payloads to fact rows.

    Fill in defaults, truncate timestamps to seconds and derive the event date.
    """
    events = intake.accepted(
        intake.validate_payload_fields(_read_payloads(spark, data_dir))
    )
    return intake.normalize_timestamps(events).select(
        "payload_id", *HISTORY_EVENTS_SCHEMA.names, "id_generated"
    )


def publish_intake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid payloads keyed by user and return the decoded records."""
    warehouse = Warehouse.scratch(spark)
    log.info(
        "%s", intake_jobs.publish_payloads(warehouse, _read_payloads(spark, data_dir))
    )
    return topic.decode_records(warehouse.published.read()).select(
        "payload_id",
        col("record_key").cast("string").alias("record_key"),
        "user_seq",
        "event_id",
        intake.sent_event_id(),
        *WIRE_EVENTS_SCHEMA.names[1:],
    )


def intake_to_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from payloads to mart and archive, and return daily totals."""
    warehouse = Warehouse.scratch(spark)
    raise_on_failure(
        intake_jobs.run_payload_pipeline(warehouse, _read_payloads(spark, data_dir))
    )
    metric_types = {
        "dau": "long",
        "started": "long",
        "finished": "long",
        "conversion_rate": "double",
        "total_finished_views": "long",
        "avg_watch_seconds": "double",
    }
    metric_values = warehouse.mart.read().withColumn(
        "number", json_number(parse_mart_value())
    )
    return metric_values.groupBy("metric_date").agg(
        *(
            F.max(when(col("metric_name") == name, col("number")))
            .cast(data_type)
            .alias(name)
            for name, data_type in metric_types.items()
        )
    )


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded event, or the decoding error, for each topic partition and offset."""
    records = (
        _read_topic_records(spark, data_dir)
        .select(*topic.POSITION_KEY, "record_value")
        .distinct()
    )
    return topic.decode_records(records).drop("record_value")


def encode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored events as framed Avro and return the written bytes as hex."""
    warehouse = Warehouse.scratch(spark)
    topic_jobs.republish_events(warehouse, read_input(spark, data_dir, "movie_events"))
    return warehouse.republished.read().select(
        "event_date",
        col("record_key").cast("string").alias("user_id"),
        "event_id",
        lower(F.hex("record_key")).alias("key_hex"),
        lower(F.hex("record_value")).alias("value_hex"),
    )


def broken_message_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the blocks with at most ten malformed messages and report on every block."""
    return topic_jobs.ingest_blocks_within_limit(
        Warehouse.scratch(spark), _read_topic_records(spark, data_dir)
    )


def reconcile_topic_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each published event exists in the fact table with matching values."""
    stored_events = read_input(spark, data_dir, "movie_events")
    return audits.reconcile_records(
        decode_topic_records(spark, data_dir), stored_events
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "intake_payloads")


def _read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "topic_records")
