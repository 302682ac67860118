"""JSON payload ingestion: validation, defaults, publishing and the daily metrics pipeline."""

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction

import pytest

from tests import plain
from tests.builders import DEFAULT_BODY, at, day, make_df, read_rows
from tests.compare import UUID_PATTERN, assert_rows_equal, collect_sorted_rows
from viewtide.operators import intake
from viewtide.operators.versions import current_events
from viewtide.plans import intake as intake_jobs
from viewtide.queries import ingestion, streams, telemetry
from viewtide.schemas import FINISHED, STARTED
from viewtide.sources.literals import EPOCH


def payloads(spark, *bodies):
    raw_bodies = [
        body if isinstance(body, str) else json.dumps(body) for body in bodies
    ]
    rows = [
        {"payload_id": n, "received_at": at(0.0125), "body": raw}
        for n, raw in enumerate(raw_bodies)
    ]
    return make_df(spark, "intake_payloads", rows)


def reference_valid_events(data_dir) -> list[dict]:
    """Return the events that pass the pure Python reference validator, in arrival order."""
    events = []
    for row in read_rows(data_dir, "intake_payloads"):
        errors, fields = plain.validate_body(row["body"])
        if not errors:
            timestamp_ms = fields.get(
                "timestamp", (row["received_at"] - EPOCH) // timedelta(milliseconds=1)
            )
            event_ts = EPOCH + timedelta(seconds=timestamp_ms // 1000)
            events.append(
                {"progress_seconds": None}
                | fields
                | row
                | {
                    "sent_event_id": fields.get("event_id"),
                    "timestamp_ms": timestamp_ms,
                    "event_ts": event_ts,
                    "event_date": event_ts.date(),
                }
            )
    return sorted(events, key=lambda e: (e["received_at"], e["payload_id"]))


def reference_deduplicated_events(data_dir) -> list[dict]:
    latest_by_key = {
        (e["event_date"], e["user_id"], e.get("event_id", e["payload_id"])): e
        for e in reference_valid_events(data_dir)
    }
    return list(latest_by_key.values())


def assert_events_equal(result_df, expected_events):
    """Assert that the events match, except for generated IDs, which need only be distinct UUIDs."""
    table = result_df.toArrow()
    columns = [name for name in table.column_names if name != "event_id"]
    assert_rows_equal(
        collect_sorted_rows(table, *columns),
        [[e[name] for name in columns] for e in expected_events],
    )
    client_ids = {e["payload_id"]: e["sent_event_id"] for e in expected_events}
    actual_ids = collect_sorted_rows(table, "payload_id", "event_id")
    generated_ids = [
        event_id
        for payload_id, event_id in actual_ids
        if client_ids[payload_id] is None
    ]
    assert all(
        client_ids[payload_id] in (None, event_id)
        for payload_id, event_id in actual_ids
    )
    assert (
        all(map(UUID_PATTERN.fullmatch, generated_ids))
        and len(set(generated_ids)) == len(generated_ids) > 0
    )


def test_validation_matches_python_reference(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(ingestion.validate_payloads(spark, data_dir))
    }
    rows = read_rows(data_dir, "intake_payloads")
    assert len(actual) == len(rows)
    for row in rows:
        errors, _ = plain.validate_body(row["body"])
        assert actual[row["payload_id"]] == (errors == "", errors), row["body"]


def test_validation_reports_all_invalid_fields(spark):
    cases = [
        (DEFAULT_BODY, ""),
        (
            DEFAULT_BODY
            | {"progress_seconds": "-12", "timestamp": 12.0, "event_id": ""},
            "",
        ),
        (
            DEFAULT_BODY | {"event_type": "INVALID_TYPE", "device_type": "FRIDGE"},
            "device_type,event_type",
        ),
        ({"user_id": "u"}, "device_type,event_type,movie_id,session_id"),
        (DEFAULT_BODY | {"event_id": None, "user_id": 5}, "event_id,user_id"),
        (
            DEFAULT_BODY | {"progress_seconds": 1.5, "timestamp": True},
            "progress_seconds,timestamp",
        ),
        (json.dumps(DEFAULT_BODY) + " trailing", "body"),
    ]
    validated_df = intake.validate_payload_fields(
        payloads(spark, *(body for body, _ in cases))
    )
    assert collect_sorted_rows(validated_df, "payload_id", "errors") == list(
        enumerate(e for _, e in cases)
    )


def test_defaults_are_distinct_per_payload_and_stable_across_runs(spark):
    def run():
        events_df = intake.accepted(
            intake.validate_payload_fields(
                payloads(spark, DEFAULT_BODY, DEFAULT_BODY).repartition(2)
            )
        )
        return collect_sorted_rows(
            events_df, "payload_id", "event_id", "timestamp_ms", "progress_seconds"
        )

    first, second = run()
    assert first[1] != second[1]
    assert first[2:] == (int(at().timestamp()) * 1000 + 12, None)
    assert run() == [first, second]


def test_milliseconds_are_truncated_not_rounded(spark):
    validated_df = intake.validate_payload_fields(
        payloads(spark, DEFAULT_BODY | {"timestamp": 1776969932692})
    )
    expected_ts = datetime(2026, 4, 23, 18, 45, 32, tzinfo=UTC)
    assert collect_sorted_rows(
        intake.payloads_to_facts(validated_df), "event_ts", "event_date"
    ) == [(expected_ts, expected_ts.date())]


def test_normalized_events(spark, data_dir):
    events = [
        e | {"id_generated": "event_id" not in e}
        for e in reference_valid_events(data_dir)
    ]
    assert_events_equal(ingestion.normalize_events(spark, data_dir), events)


def test_published_records_decode_to_payloads_in_per_user_order(spark, data_dir):
    events = reference_valid_events(data_dir)
    seq_by_user = Counter()
    for e in events:
        seq_by_user[e["user_id"]] += 1
        e |= {"record_key": e["user_id"], "user_seq": seq_by_user[e["user_id"]]}
    assert_events_equal(ingestion.publish_intake_events(spark, data_dir), events)


def test_publishing_reports_counts_and_stores_rejected_bodies(spark, warehouse):
    payloads_df = payloads(
        spark, DEFAULT_BODY, DEFAULT_BODY, DEFAULT_BODY | {"event_type": "LIKED"}, "{"
    )
    for _ in range(2):
        assert intake_jobs.publish_payloads(warehouse, payloads_df) == (
            {STARTED: 2, "LIKED": 1},
            1,
        )
    assert warehouse.published.read().count() == 3
    assert collect_sorted_rows(
        warehouse.rejected_payloads.read(), "body", "errors"
    ) == [("{", "body")]


def test_user_sequence_numbers_continue_across_batches(spark, warehouse):
    payloads_df = payloads(
        spark, *(DEFAULT_BODY | {"user_id": user} for user in "aabac")
    )
    [overlap_id] = collect_sorted_rows(payloads_df, "payload_id")[2]
    for batch_filter in (f"payload_id <= {overlap_id}", f"payload_id >= {overlap_id}"):
        intake_jobs.publish_payloads(warehouse, payloads_df.filter(batch_filter))
    published = collect_sorted_rows(
        warehouse.published.read(), "payload_id", "record_key", "user_seq"
    )
    assert [row[1:] for row in published] == [
        (b"a", 1),
        (b"a", 2),
        (b"b", 1),
        (b"a", 3),
        (b"c", 1),
    ]


def test_streamed_payloads_are_deduplicated_to_one_fact_per_event(spark, data_dir):
    assert_events_equal(
        streams.stream_intake_to_facts(spark, data_dir),
        reference_deduplicated_events(data_dir),
    )


def test_end_to_end_pipeline_computes_daily_metrics(spark, data_dir):
    events_by_date = defaultdict(list)
    for e in reference_deduplicated_events(data_dir):
        events_by_date[e["event_date"]].append(e)

    def ratio(numerator, denominator, digits):
        return (
            float(round(Fraction(numerator, denominator), digits))
            if denominator
            else 0.0
        )

    expected = []
    for metric_date, events in events_by_date.items():
        type_counts = Counter(e["event_type"] for e in events)
        watch_times = [
            e["progress_seconds"] for e in events if e["event_type"] == FINISHED
        ]
        watch_times = [seconds for seconds in watch_times if seconds is not None]
        expected.append(
            (
                metric_date,
                len({e["user_id"] for e in events}),
                type_counts[STARTED],
                type_counts[FINISHED],
                ratio(type_counts[FINISHED], type_counts[STARTED], 4),
                len(watch_times),
                ratio(sum(watch_times), len(watch_times), 2),
            )
        )
    assert_rows_equal(ingestion.intake_to_daily_metrics(spark, data_dir), expected)


def test_end_to_end_pipeline_is_idempotent(spark, warehouse):
    payloads_df = payloads(
        spark,
        DEFAULT_BODY,
        DEFAULT_BODY | {"event_type": FINISHED, "progress_seconds": 9},
    )
    archives = []
    for _ in range(2):
        [report] = intake_jobs.run_payload_pipeline(warehouse, payloads_df)
        assert (report.target_date, report.status) == (day(0), "success")
        archives.append(
            collect_sorted_rows(warehouse.archive.read(), "metric_name", "value")
        )
    assert archives[0] == archives[1] and ("started", "1") in archives[0]
    assert current_events(warehouse.events.read()).count() == 2


def test_published_counters_match_cumulative_event_counts(spark, awkward_dir):
    events = reference_valid_events(awkward_dir)
    actual = collect_sorted_rows(
        telemetry.published_event_counters(spark, awkward_dir), "detail", "ts", "value"
    )
    for event_type, ts, value in actual:
        assert value == sum(
            e["event_type"] == event_type and e["received_at"] <= ts for e in events
        )
    latest_ts = max(ts for _, ts, _ in actual)
    assert sum(value for _, ts, value in actual if ts == latest_ts) == pytest.approx(
        len(events)
    )
