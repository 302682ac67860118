"""Tests for the framed Avro topic: decoding, encoding, malformed records and reconciliation."""

import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import plain
from tests.builders import at, make_event, make_df, read_rows
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from viewtide.operators import topic
from viewtide.operators.versions import EVENT_CONTENT_COLUMNS
from viewtide.plans import topic as topic_jobs
from viewtide.queries import facts_sql, ingestion, streams
from viewtide.queries.facts import EVENT_COLUMNS
from viewtide.schemas import (
    DEVICE_TYPES,
    EVENT_TYPES,
    MAX_TIMESTAMP_MS,
    WIRE_EVENTS_SCHEMA,
)
from viewtide.sources.literals import EPOCH


def make_record(offset: int, value: bytes | None, partition: int = 0) -> dict:
    return {
        "partition_no": partition,
        "record_offset": offset,
        "record_ts": at(),
        "record_value": value,
    }


def encode_valid_record(**overrides) -> bytes:
    return plain.encode_record(make_event(timestamp_ms=1_767_225_600_123, **overrides))


def decoded(rows: list[dict]) -> list[dict]:
    """Decode records with the Python reference decoder and deduplicate by partition and offset."""
    records_by_key = {}
    for row in rows:
        outcome, schema_id, fields = plain.decode_record(row["record_value"])
        decoded_fields = (
            dict.fromkeys(WIRE_EVENTS_SCHEMA.names)
            | fields
            | {"outcome": outcome, "schema_id": schema_id}
        )
        records_by_key[row["partition_no"], row["record_offset"]] = row | decoded_fields
    return list(records_by_key.values())


def assert_records_equal(result_df, expected: list[dict]):
    assert_rows_equal(
        result_df, [[row[name] for name in result_df.columns] for row in expected]
    )


def test_decoding_matches_python_reference(spark, data_dir):
    expected = decoded(read_rows(data_dir, "topic_records"))
    assert len({row["outcome"] for row in expected}) == 4
    assert_records_equal(ingestion.decode_topic_records(spark, data_dir), expected)


def test_decoding_handles_randomly_corrupted_records(spark):
    rng, rows = random.Random(1), []
    for offset in range(5000):
        # Fuzz the decoder by corrupting random bytes of a synthetic record.
        value = bytearray(
            encode_valid_record(
                user_id="é" * rng.randrange(3), progress_seconds=rng.randrange(999)
            )
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(value))
            value[position : position + rng.randrange(3)] = rng.randbytes(
                rng.randrange(3)
            )
        rows.append(make_record(offset, bytes(value)))
    result_df = topic.decode_records(make_df(spark, "topic_records", rows)).drop(
        "record_key"
    )
    assert_records_equal(result_df, decoded(rows))


def test_decoding_handles_batch_with_only_null_or_empty_bodies(spark):
    records_df = make_df(
        spark,
        "topic_records",
        [make_record(0, None), make_record(1, plain.WIRE_HEADER)],
    )
    assert collect_sorted_rows(topic.decode_records(records_df), "outcome") == [
        ("bad_body",),
        ("bad_frame",),
    ]


def test_encoding_matches_python_reference(spark, data_dir):
    expected = []
    for row in run_sql(facts_sql.COMPACT_EVENT_TABLE, data_dir).to_pylist():
        if row["event_type"] in EVENT_TYPES and row["device_type"] in DEVICE_TYPES:
            timestamp_ms = (row["event_ts"] - EPOCH) // timedelta(milliseconds=1)
            value = plain.encode_record(row | {"timestamp_ms": timestamp_ms})
            expected.append(
                row
                | {"key_hex": row["user_id"].encode().hex(), "value_hex": value.hex()}
            )
    assert_records_equal(ingestion.encode_topic_records(spark, data_dir), expected)


def test_republished_files_are_sorted_by_user_and_timestamp(spark, warehouse):
    rows = [make_event(f"u{n % 5}", second=(n * 37) % 101) for n in range(60)]
    invalid_event = make_event(event_type="SHARED", device_type="FRIDGE")
    topic_jobs.republish_events(
        warehouse, make_df(spark, "movie_events", [*rows, invalid_event])
    )
    files = sorted(Path(warehouse.republished.path).glob("*.parquet"))
    written_rows = [
        (r["record_key"], r["record_ts"])
        for f in files
        for r in pq.read_table(f).to_pylist()
    ]
    assert written_rows == sorted(written_rows) and len(written_rows) == 60
    assert collect_sorted_rows(warehouse.rejected_events.read(), "errors") == [
        ("device_type,event_type",)
    ]


def test_block_report_matches_python_reference(spark, data_dir):
    rows_by_block = defaultdict(list)
    for row in decoded(read_rows(data_dir, "topic_records")):
        rows_by_block[row["partition_no"], row["record_offset"] // 65_536].append(row)
    expected = []
    for block_key, rows in rows_by_block.items():
        malformed_offsets = [
            row["record_offset"] for row in rows if row["outcome"] != "ok"
        ]
        is_accepted = len(malformed_offsets) <= 10
        delivered_count = len(rows) - len(malformed_offsets) if is_accepted else 0
        expected.append(
            (
                *block_key,
                len(rows),
                len(malformed_offsets),
                min(malformed_offsets, default=None),
                is_accepted,
                delivered_count,
            )
        )
    assert_rows_equal(ingestion.broken_message_blocks(spark, data_dir), expected)


@pytest.fixture
def two_blocks(spark):
    """Build partitions 0 and 1 with 10 and 11 distinct malformed records, plus one valid each."""
    rows = [
        make_record(n, b"junk", partition)
        for partition in (0, 1)
        for n in range(10 + partition)
    ]
    rows += [
        make_record(99, encode_valid_record(user_id=f"p{partition}"), partition)
        for partition in (0, 1)
    ]
    return make_df(spark, "topic_records", rows + rows[:3])


def test_block_exceeding_malformed_record_limit_is_rejected(
    warehouse, two_blocks, caplog
):
    report_df = topic_jobs.ingest_blocks_within_limit(warehouse, two_blocks)
    assert collect_sorted_rows(report_df, "partition_no", "broken", "accepted") == [
        (0, 10, True),
        (1, 11, False),
    ]
    assert collect_sorted_rows(warehouse.events.read(), "user_id") == [("p0",)]
    assert (
        collect_sorted_rows(warehouse.rejected_records.read(), "record_value")
        == [(b"junk",)] * 21
    )
    assert "1 blocks were refused" in caplog.text


def test_exceeding_optional_malformed_record_limit_raises_before_writing(
    warehouse, two_blocks
):
    with pytest.raises(
        topic_jobs.TooManyBrokenMessagesError, match="11 broken messages in partition 1"
    ):
        topic_jobs.ingest_records(warehouse, two_blocks, broken_limit=10)
    assert warehouse.events.read().isEmpty()
    topic_jobs.ingest_records(
        warehouse, two_blocks.filter("partition_no = 0"), broken_limit=10
    )
    assert warehouse.events.read().count() == 1


def test_streamed_records_are_deduplicated_to_one_fact_per_event(spark, data_dir):
    valid_rows = [
        row
        for row in decoded(read_rows(data_dir, "topic_records"))
        if row["outcome"] == "ok" and 0 <= row["timestamp_ms"] <= MAX_TIMESTAMP_MS
    ]
    latest_by_key = {}
    for row in sorted(
        valid_rows,
        key=lambda r: (r["record_ts"], r["partition_no"], r["record_offset"]),
    ):
        ts = EPOCH + timedelta(seconds=row["timestamp_ms"] // 1000)
        fact = row | {
            "event_ts": ts,
            "event_date": ts.date(),
            "inserted_at": row["record_ts"],
        }
        latest_by_key[ts.date(), row["user_id"], row["event_id"]] = fact
    result_df = streams.stream_ingest_topic(spark, data_dir)
    assert tuple(result_df.columns) == EVENT_COLUMNS
    assert_records_equal(result_df, list(latest_by_key.values()))


def test_reconciliation_matches_python_reference(spark, data_dir):
    fields = [name for name in EVENT_CONTENT_COLUMNS if name != "event_ts"]
    versions_by_key = defaultdict(list)
    for row in read_rows(data_dir, "movie_events"):
        content = [row["event_ts"].timestamp(), *(row[name] for name in fields)]
        versions_by_key[row["event_id"], row["user_id"]].append(content)

    def classify_record(row):
        if row["outcome"] != "ok":
            return "unreadable"
        versions = versions_by_key[row["event_id"], row["user_id"]]
        if [row["timestamp_ms"] // 1000, *(row[name] for name in fields)] in versions:
            return "same"
        return "different" if versions else "missing"

    rows = decoded(read_rows(data_dir, "topic_records"))
    expected = [row | {"verdict": classify_record(row)} for row in rows]
    assert_records_equal(
        ingestion.reconcile_topic_with_facts(spark, data_dir), expected
    )
