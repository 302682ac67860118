"""Ingestion jobs for posted JSON events. Each parses payloads once and quarantines invalid ones."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from viewtide.operators import intake, topic
from viewtide.plans.daily import DayReport, run_days
from viewtide.session import cached
from viewtide.sources.tables import AppendOnlyTable
from viewtide.sources.warehouse import Warehouse


class PublishReport(NamedTuple):
    """Counts of published events by event type, and of rejected payloads."""

    published: dict[str, int]
    rejected: int


def split_payloads(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Write valid payloads as wire events and quarantine the rest with their body and errors."""
    with cached(intake.validate_payload_fields(payloads)) as validated_df:
        _write_rows_and_rejects(
            warehouse,
            validated_df,
            warehouse.accepted_payloads,
            intake.accepted(validated_df),
        )


def publish_payloads(warehouse: Warehouse, payloads: DataFrame) -> PublishReport:
    """Publish the valid payloads as framed Avro records, keyed by user and in order of arrival.

    ``user_seq`` continues from each user's last record. Previously published payloads are not
    written again, but are still counted in the report.
    """
    with cached(intake.validate_payload_fields(payloads)) as validated_df:
        unpublished_df = intake.sequence_unpublished_events(
            intake.accepted(validated_df), warehouse.published.with_replays()
        )
        sorted_df = unpublished_df.orderBy("user_id", "user_seq")
        records = topic.encode_records(sorted_df).withColumnRenamed(
            "received_at", "record_ts"
        )
        _write_rows_and_rejects(warehouse, validated_df, warehouse.published, records)
        event_type = when(col("errors") == "", col("event_type"))
        counts = dict(validated_df.groupBy(event_type).count().collect())
    return PublishReport(rejected=counts.pop(None, 0), published=counts)


def ingest_payloads(warehouse: Warehouse, payloads: DataFrame) -> list[date]:
    """Append the valid payloads to the fact table and return the affected dates."""
    with cached(intake.validate_payload_fields(payloads)) as validated_df:
        warehouse.rejected_payloads.append(intake.rejected(validated_df))
        return warehouse.events.append(intake.payloads_to_facts(validated_df))


def run_payload_pipeline(warehouse: Warehouse, payloads: DataFrame) -> list[DayReport]:
    """Ingest the payloads, then run the daily job for every affected date."""
    return run_days(warehouse, ingest_payloads(warehouse, payloads))


def _write_rows_and_rejects(
    warehouse: Warehouse,
    validated_df: DataFrame,
    table: AppendOnlyTable,
    output_df: DataFrame,
) -> None:
    warehouse.rejected_payloads.append(intake.rejected(validated_df))
    table.append(output_df)
