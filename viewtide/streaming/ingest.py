"""Streaming ingestion into the fact table. With ``refresh``, jobs also republish daily metrics.

There is no watermark, since events can arrive arbitrarily late. Batches are appended on arrival,
and ``Warehouse.unique_events`` deduplicates redeliveries, amendments and replayed batches. A
refresh is driven by the fact table's journal, so it also picks up rows appended by other jobs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewtide.plans.daily import publish_stale_partitions, raise_on_failure
from viewtide.plans.intake import ingest_payloads
from viewtide.plans.topic import ingest_records
from viewtide.sources.json_lines import lines_to_payloads
from viewtide.sources.warehouse import Warehouse
from viewtide.streaming.runner import start


def stream_topic(
    warehouse: Warehouse,
    records: DataFrame,
    interval: str | None = None,
    refresh: bool = False,
    broken_limit: int | None = None,
) -> StreamingQuery:
    """Ingest topic records, failing if a block has more than ``broken_limit`` malformed records."""
    write_batch = partial(ingest_records, warehouse, broken_limit=broken_limit)
    return _start_ingest_stream(
        warehouse, "topic", records, write_batch, interval, refresh
    )


def stream_payloads(
    warehouse: Warehouse,
    payloads: DataFrame,
    interval: str | None = None,
    refresh: bool = False,
) -> StreamingQuery:
    """Validate posted payloads, apply defaults and append them to the fact table."""
    write_batch = partial(ingest_payloads, warehouse)
    return _start_ingest_stream(
        warehouse, "payloads", payloads, write_batch, interval, refresh
    )


def stream_payload_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    interval: str | None = None,
    refresh: bool = False,
) -> StreamingQuery:
    """Validate and ingest payloads from JSON Lines files, as read by ``stream_lines``."""

    def write_batch(batch_df: DataFrame) -> None:
        ingest_payloads(warehouse, lines_to_payloads(batch_df))

    return _start_ingest_stream(
        warehouse, "payload_lines", lines, write_batch, interval, refresh
    )


def stream_events(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    refresh: bool = False,
) -> StreamingQuery:
    """Append already normalised events to the fact table."""
    return _start_ingest_stream(
        warehouse, "events", events, warehouse.events.append, interval, refresh
    )


def _start_ingest_stream(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    interval: str | None,
    refresh: bool,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df)
        if refresh:
            raise_on_failure(publish_stale_partitions(warehouse))

    return start(warehouse, job_name, stream_df, process_batch, interval)
