"""Test that streaming matches batch results regardless of order, batching, restarts or replays."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import plain
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    amended,
    at,
    day,
    deliver,
    make_event,
    make_df,
    make_request,
    sample,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)
from viewtide.functions.labels import label_columns, format_series_name
from viewtide.functions.times import date_partition_filter
from viewtide.operators import daily, instruments, mart
from viewtide.operators.versions import current_events
from viewtide.plans import loading
from viewtide.queries import (
    facts_sql,
    product,
    product_sql,
    streams,
    streams_sql,
    telemetry_sql,
)
from viewtide.queries.facts import EVENT_COLUMNS
from viewtide.schemas import LIKED
from viewtide.sources.inputs import stream_input
from viewtide.streaming import ingest, runner, telemetry


class StreamingHarness:
    """Append files to an input directory and restart the streaming job after each push."""

    def __init__(self, warehouse, input_dir: Path, table: str, job):
        self.warehouse = warehouse
        self.folder = input_dir
        self.table = table
        self.job = job

    def push(self, *batches: list[dict]) -> None:
        for rows in batches:
            deliver(self.folder, self.table, rows)
        stream = stream_input(
            self.warehouse.spark, str(self.folder), self.table, files_per_batch=1
        )
        self.job(self.warehouse, stream).awaitTermination()

    def push_with_crash(self, rows: list[dict]) -> None:
        """Push three shuffled batches, with a restart after the first and a crash in the second."""
        rows = random.Random(0).sample(rows, len(rows))
        self.push(rows[::3])
        with pytest.raises(StreamingQueryException, match="crash for the test"):
            self.push(rows[1::3], rows[2::3])
        self.push()


@pytest.fixture
def feed(warehouse, tmp_path):
    return partial(StreamingHarness, warehouse, tmp_path / "input")


@pytest.fixture
def crashing(monkeypatch):
    """Make batch 1 fail once, after all its writes but before Spark commits it."""
    crashed_batch_ids = []

    def start(warehouse, name, stream, handler, interval):
        def handle_then_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise RuntimeError("crash for the test")

        return runner.start(warehouse, name, stream, handle_then_crash, interval)

    for module in (ingest, telemetry):
        monkeypatch.setattr(module, "start", start)


def changes(warehouse, job, label_col):
    return telemetry.read_alert_changes(warehouse, job).select(
        "alertname", label_col, *streams.STATE_CHANGE_COLUMNS
    )


def test_event_stream_aggregates_match_batch_results(spark, feed, warehouse, crashing):
    harness = feed("movie_events", partial(ingest.stream_events, refresh=True))
    harness.push_with_crash(generate_edge_case_tables()["movie_events"])
    input_dir = str(harness.folder)
    deduplicated_df = warehouse.unique_events().select(*EVENT_COLUMNS)
    assert_matches_sql(deduplicated_df, facts_sql.COMPACT_EVENT_TABLE, input_dir)
    for table, sql in (
        (warehouse.top_movies, product_sql.TOP_MOVIES_DAILY),
        (warehouse.devices, product_sql.DEVICE_DISTRIBUTION),
        (warehouse.retention, product_sql.COHORT_RETENTION),
    ):
        assert_matches_sql(table.read().drop("computed_at"), sql, input_dir)
    expected_totals = run_sql(streams_sql.STREAM_REFRESH_LATE_DAYS, input_dir)
    for table in (warehouse.active_users, warehouse.conversion, warehouse.watch_time):
        stored_df = table.read().drop("computed_at")
        assert_rows_equal(stored_df, expected_totals.select(stored_df.columns))
    partition_filter = date_partition_filter(
        "metric_date", warehouse.events.partitions()
    )
    expected_df = product.metrics_long(spark, input_dir).filter(partition_filter)
    assert_rows_equal(warehouse.mart.read().select(*expected_df.columns), expected_df)
    archived_df = mart.explode_archived_items(warehouse.archive.read())
    assert_rows_equal(
        archived_df,
        mart.explode_metric_items(warehouse.mart.read(), mart.parse_mart_value()),
    )


def test_late_events_reassign_cohorts_and_drop_empty_partitions(feed, warehouse):
    harness = feed("movie_events", partial(ingest.stream_events, refresh=True))

    def collect_cohorts():
        return collect_sorted_rows(
            warehouse.retention.read().filter("returned > 0"),
            "cohort_date",
            "day_number",
        )

    harness.push([make_event(on=20)])
    assert collect_cohorts() == [(day(20), 0)]
    original_top_movies = collect_sorted_rows(warehouse.top_movies.read([day(20)]))

    late_event = make_event(on=2)
    harness.push([late_event, make_event(event_type=LIKED, on=3)])
    assert collect_cohorts() == [(day(2), 0), (day(2), 1)]
    assert warehouse.retention.read().count() == 8

    harness.push([amended(late_event, event_type=LIKED)], [], [late_event])
    assert collect_cohorts() == [(day(20), 0)]
    assert collect_sorted_rows(warehouse.top_movies.read()) == original_top_movies


def test_new_stream_derives_cohorts_from_existing_events(spark, feed, warehouse):
    warehouse.events.append(make_df(spark, "movie_events", [make_event(on=0)]))
    job = partial(ingest.stream_events, refresh=True)
    feed("movie_events", job).push([make_event(on=30)])
    assert warehouse.retention.partitions() == [day(0)]


def test_backfill_between_batches_reassigns_cohorts(spark, feed, warehouse):
    harness = feed("movie_events", partial(ingest.stream_events, refresh=True))
    harness.push([make_event("moved", on=20), make_event("moved", on=21)])
    history_df = make_df(
        spark, "history_events", [make_event("moved", on=1), make_event("loaded", on=1)]
    )
    loading.load_history(warehouse, history_df, at(days=30))
    harness.push([make_event("loaded", on=22)])
    assert set(
        collect_sorted_rows(warehouse.retention.read(), "cohort_date", "cohort_size")
    ) == {(day(1), 2)}
    rates_df = warehouse.archive.read().filter(
        "metric_name IN ('retention_d1', 'retention_d7')"
    )
    assert collect_sorted_rows(rates_df, "day") == [(day(1),), (day(1),)]


def test_counters_accumulate_across_batches_and_include_late_requests(
    feed, warehouse, crashing
):
    harness = feed("request_log", telemetry.stream_request_counters)
    harness.push_with_crash(generate_edge_case_tables()["request_log"])
    first_hour_files = warehouse.samples.read(
        warehouse.samples.partitions()[:1]
    ).inputFiles()
    harness.push(
        [make_request(20_000, endpoint="/new")], [make_request(0, endpoint="/health")]
    )
    assert set(first_hour_files) <= set(warehouse.samples.read().inputFiles())
    stored_df = instruments.flatten_labels(
        warehouse.samples.read(), *instruments.REQUEST_LABELS
    )
    assert_matches_sql(
        stored_df, telemetry_sql.INSTRUMENT_REQUESTS, str(harness.folder)
    )


def test_payload_stream_is_idempotent_on_replay(spark, feed, warehouse, crashing):
    harness = feed("intake_payloads", ingest.stream_payloads)
    rows = generate_edge_case_tables()["intake_payloads"]
    harness.push_with_crash(rows)
    expected_df = streams.stream_intake_to_facts(spark, str(harness.folder))
    facts_df = warehouse.events.read()
    assert collect_sorted_rows(
        current_events(facts_df), "source_offset", "event_id"
    ) == collect_sorted_rows(expected_df, "payload_id", "event_id")
    accepted_count = facts_df.select("source_offset").distinct().count()
    assert accepted_count + warehouse.rejected_payloads.read().count() == len(rows)


def test_topic_stream_is_idempotent_on_replay(spark, feed, warehouse, crashing):
    harness = feed("topic_records", partial(ingest.stream_topic, refresh=True))
    rows = generate_edge_case_tables()["topic_records"]
    harness.push_with_crash(rows)
    facts_df = warehouse.events.read()
    expected_df = streams.stream_ingest_topic(spark, str(harness.folder))
    assert_rows_equal(current_events(facts_df).select(*EVENT_COLUMNS), expected_df)
    assert_rows_equal(
        warehouse.devices.read().drop("computed_at"), daily.devices(expected_df)
    )
    ingested_count = (
        facts_df.select("source_partition", "source_offset").distinct().count()
    )
    partition_offsets = {(row["partition_no"], row["record_offset"]) for row in rows}
    assert ingested_count + warehouse.rejected_records.read().count() == len(
        partition_offsets
    )


def test_malformed_record_limit_applies_per_block_across_batches(feed, warehouse):
    def make_malformed_records(offsets):
        return [
            {
                "partition_no": 0,
                "record_offset": n,
                "record_ts": at(),
                "record_value": plain.WIRE_HEADER,
            }
            for n in offsets
        ]

    harness = feed("topic_records", partial(ingest.stream_topic, broken_limit=10))
    harness.push(make_malformed_records(range(10)))
    with pytest.raises(StreamingQueryException, match="11 broken messages"):
        harness.push(make_malformed_records([9, 10]))


def test_request_windows_count_identical_rows_but_not_replayed_batches(
    feed, warehouse, crashing
):
    harness = feed("request_log", telemetry.stream_request_metrics)
    harness.push_with_crash(generate_edge_case_tables()["request_log"])
    expected = run_sql(streams_sql.STREAM_REQUEST_METRICS, str(harness.folder))
    assert_rows_equal(
        telemetry.read_request_windows(warehouse).select(*expected.column_names),
        expected,
    )


def test_late_requests_update_alerts(feed, warehouse, crashing):
    harness = feed("request_log", telemetry.stream_request_alerts)
    harness.push_with_crash(generate_edge_case_tables()["request_log"])
    changes_df = changes(warehouse, telemetry.REQUEST_ALERTS, *label_columns("job"))
    assert_matches_sql(
        changes_df, streams_sql.STREAM_REQUEST_ALERTS, str(harness.folder)
    )


def test_alerts_match_sql_after_each_batch_of_long_stream_with_late_data(
    feed, warehouse
):
    rng = random.Random(0)
    seconds = [rng.randrange(-3000, 15_000) for _ in range(400)]
    seconds.sort(key=lambda second: second + (5000 if rng.random() < 0.02 else 0))
    rows = [make_request(second, status=rng.choice([202, 500])) for second in seconds]
    harness = feed("request_log", telemetry.stream_request_alerts)
    for batch_start in range(0, len(rows), 100):
        harness.push(rows[batch_start : batch_start + 100])
        changes_df = changes(warehouse, telemetry.REQUEST_ALERTS, *label_columns("job"))
        assert_matches_sql(
            changes_df, streams_sql.STREAM_REQUEST_ALERTS, str(harness.folder)
        )


def test_late_successful_requests_retract_alert(feed, warehouse):
    harness = feed("request_log", telemetry.stream_request_alerts)
    harness.push(
        [make_request(0, status=500, job="other"), make_request(20, endpoint="/health")]
    )
    assert collect_sorted_rows(
        telemetry.read_alert_changes(warehouse, telemetry.REQUEST_ALERTS), "state"
    ) == [("pending",)]
    harness.push([make_request(0, job="other")] * 19)
    assert telemetry.read_alert_changes(warehouse, telemetry.REQUEST_ALERTS).isEmpty()


def test_late_samples_update_alerts(feed, warehouse, crashing):
    harness = feed("metric_samples", telemetry.stream_gauge_alerts)
    harness.push_with_crash(generate_edge_case_tables()["metric_samples"])
    changes_df = changes(warehouse, telemetry.GAUGE_ALERTS, format_series_name())
    assert_matches_sql(changes_df, streams_sql.STREAM_GAUGE_ALERTS, str(harness.folder))


def test_alert_persists_across_hours_and_resolves_when_series_goes_stale(
    feed, warehouse
):
    def make_down_samples(start_s, end_s):
        return [
            sample("up", second, 0, job="a")
            for second in range(start_s, end_s + 1, 300)
        ]

    def collect_alert_history():
        changes_df = telemetry.read_alert_changes(warehouse, telemetry.GAUGE_ALERTS)
        return collect_sorted_rows(changes_df, "ts", "state", "active_since")

    harness = feed("metric_samples", telemetry.stream_gauge_alerts)
    harness.push(make_down_samples(3570, 7470))
    harness.push(make_down_samples(7770, 11_070))
    initial_changes = [(at(3570), "pending", at(3570)), (at(3630), "firing", at(3570))]
    assert collect_alert_history() == initial_changes

    harness.push([sample("other", 40_000, 1)])
    assert collect_alert_history() == [
        *initial_changes,
        (at(11_385), "resolved", at(3570)),
    ]

    harness.push(make_down_samples(3300, 3300))
    assert collect_alert_history() == [
        (at(3300), "pending", at(3300)),
        (at(3360), "firing", at(3300)),
        (at(11_385), "resolved", at(3300)),
    ]
