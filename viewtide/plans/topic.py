"""Jobs that ingest records from the event topic or republish stored events to it."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_millis

from viewtide.operators import topic
from viewtide.operators.skew import lookup_join
from viewtide.operators.versions import current_events
from viewtide.session import cached
from viewtide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class TooManyBrokenMessagesError(RuntimeError):
    """Raised when a topic block exceeds the limit on malformed messages."""


def ingest_records(
    warehouse: Warehouse, records: DataFrame, broken_limit: int | None = None
) -> list[date]:
    """Append the valid events in ``records`` to the fact table and return the affected dates.

    Invalid records are quarantined. If ``broken_limit`` is set and any block in ``records``
    exceeds it, raise ``TooManyBrokenMessagesError`` without writing anything.
    """
    with cached(topic.decode_records(records)) as decoded:
        if broken_limit is not None:
            _enforce_broken_limit(warehouse, decoded, broken_limit)
        return _quarantine_and_append(warehouse, decoded, decoded)


def ingest_blocks_within_limit(
    warehouse: Warehouse,
    records: DataFrame,
    broken_limit: int = topic.MAX_BROKEN_MESSAGES,
) -> DataFrame:
    """Ingest only the blocks within ``broken_limit`` and return a report covering all blocks."""
    with cached(topic.decode_records(records)) as decoded:
        report = warehouse.publish_report(
            "blocks", topic.build_block_report(decoded, broken_limit)
        )
        rejected_blocks = report.filter(~col("accepted")).select(*topic.BLOCK_KEY)
        with_block_no = decoded.select("*", topic.block_no())
        _quarantine_and_append(
            warehouse,
            decoded,
            lookup_join(with_block_no, rejected_blocks, topic.BLOCK_KEY, "left_anti"),
        )
    if rejected_count := rejected_blocks.count():
        log.error(
            "%d blocks were refused: over %d broken messages",
            rejected_count,
            broken_limit,
        )
    return report


def republish_events(warehouse: Warehouse, stored: DataFrame) -> None:
    """Write the latest version of each event as a topic record, sorted by user and time.

    Events that fail enum validation are quarantined instead.
    """
    with cached(
        current_events(stored).withColumn("errors", topic.enum_errors())
    ) as events:
        is_valid = col("errors") == ""
        sorted_events = events.filter(is_valid).orderBy(
            "user_id", "event_ts", "event_id"
        )
        wire_events = sorted_events.withColumn("timestamp_ms", unix_millis("event_ts"))
        records = topic.encode_records(wire_events).withColumnRenamed(
            "event_ts", "record_ts"
        )
        warehouse.rejected_events.append(events.filter(~is_valid))
        warehouse.republished.append(records)


def _enforce_broken_limit(warehouse: Warehouse, decoded: DataFrame, limit: int) -> None:
    """Raise if any block in this batch has more than ``limit`` malformed messages.

    A block can span batches, so malformed messages that are already quarantined count too.
    """
    quarantined = warehouse.rejected_records.read().filter(
        col("outcome") != topic.BAD_TIMESTAMP
    )
    malformed = (
        decoded.filter(~topic.is_readable())
        .select(*quarantined.columns)
        .union(quarantined)
    )
    batch_blocks = decoded.select("partition_no", topic.block_no()).distinct()
    report = topic.build_block_report(malformed, limit).join(
        batch_blocks, topic.BLOCK_KEY, "left_semi"
    )
    if rejected_block := report.filter(~col("accepted")).first():
        raise TooManyBrokenMessagesError(
            f"{rejected_block.broken} broken messages in partition {rejected_block.partition_no},"
            f" from offset {rejected_block.first_broken_offset}"
        )


def _quarantine_and_append(
    warehouse: Warehouse, decoded: DataFrame, records_to_ingest: DataFrame
) -> list[date]:
    """Quarantine the invalid records in ``decoded`` and append the valid ``records_to_ingest``.

    Return the affected dates of the fact table.
    """
    warehouse.rejected_records.append(
        topic.validate_timestamps(decoded).filter(~topic.is_readable())
    )
    return warehouse.events.append(
        topic.records_to_facts(topic.validate_timestamps(records_to_ingest))
    )
