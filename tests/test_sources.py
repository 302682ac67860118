"""Tests for the JSON Lines and Kafka sources."""

import json
import os

from tests.builders import DEFAULT_BODY, at, day
from tests.compare import collect_sorted_rows
from viewtide.operators.versions import current_events
from viewtide.plans.intake import ingest_payloads
from viewtide.schemas import TOPIC_RECORDS_SCHEMA
from viewtide.sources import json_lines, kafka
from viewtide.streaming.ingest import stream_payload_lines


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path, configure):
    (tmp_path / "a.jsonl").write_text("".join(f"{n}\n" for n in range(1, 3001)))

    def read_payloads():
        lines_df = json_lines.read_lines(spark, str(tmp_path))
        return collect_sorted_rows(
            json_lines.lines_to_payloads(lines_df), "payload_id", "body"
        )

    unsplit_rows = read_payloads()
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert read_payloads() == unsplit_rows
    assert [(payload_id, int(body)) for payload_id, body in unsplit_rows] == [
        (n, n) for n in range(1, 3001)
    ]


def test_identical_lines_are_distinct_events_and_reingestion_is_idempotent(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    (input_dir / "a.jsonl").write_text(
        f"{json.dumps(DEFAULT_BODY)}\n" * 2 + "not json\n"
    )
    stream_payload_lines(
        warehouse, json_lines.stream_lines(spark, str(input_dir))
    ).awaitTermination()
    ingest_payloads(
        warehouse,
        json_lines.lines_to_payloads(json_lines.read_lines(spark, str(input_dir))),
    )
    assert current_events(warehouse.events.read()).count() == 2
    assert collect_sorted_rows(warehouse.rejected_payloads.read(), "body") == [
        ("not json",)
    ]


def test_payloads_are_keyed_by_file_and_line_number_and_preserve_fields(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "lines"
    body = DEFAULT_BODY | {"timestamp": 1_767_225_601_999, "progress_seconds": 7}
    input_dir.mkdir()
    for name in ("a.jsonl", "b.jsonl"):
        (input_dir / name).write_text(f"[]\n{json.dumps(body)}\n")
        os.utime(input_dir / name, (0, 0))
    ingest_payloads(
        warehouse,
        json_lines.lines_to_payloads(json_lines.read_lines(spark, str(input_dir))),
    )
    columns = (
        *DEFAULT_BODY,
        "event_ts",
        "event_date",
        "progress_seconds",
        "source_offset",
    )
    assert (
        collect_sorted_rows(warehouse.unique_events(), *columns)
        == [(*DEFAULT_BODY.values(), at(1), day(0), 7, 2)] * 2
    )
    rejected = collect_sorted_rows(
        warehouse.rejected_payloads.read(), "file", "payload_id"
    )
    assert [
        (os.path.basename(file), line_number) for file, line_number in rejected
    ] == [("a.jsonl", 1), ("b.jsonl", 1)]


def test_kafka_rows_are_converted_to_topic_records(spark):
    messages_df = spark.sql("""
        SELECT X'6B' AS key, X'76' AS value, 'events' AS topic, 2 AS partition, 7L AS offset,
               timestamp_seconds(0) AS timestamp, 0 AS timestampType""")
    records_df = kafka.to_topic_records(messages_df)
    assert records_df.schema.simpleString() == TOPIC_RECORDS_SCHEMA.simpleString()
    assert collect_sorted_rows(records_df.drop("record_ts")) == [(2, 7, b"k", b"v")]
