"""Incremental jobs avoid redundant scans of their input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import amended, day, make_event, make_df, make_request
from tests.compare import assert_rows_equal, collect_sorted_rows
from viewtide.operators import instruments, retention
from viewtide.plans import condensing, daily, monitoring, publishing
from viewtide.schemas import LIKED
from viewtide.sources import tables
from viewtide.sources.literals import EPOCH

NUM_EVENTS = 2000


def append(warehouse, rows: list[dict]) -> None:
    warehouse.events.append(make_df(warehouse.spark, "movie_events", rows))


def make_single_day_events() -> list[dict]:
    return [make_event(f"u{n % 10}") for n in range(NUM_EVENTS)]


def test_refresh_scans_new_or_doubled_partition_once(warehouse, work_of):
    for total_rows in (NUM_EVENTS, 2 * NUM_EVENTS):
        append(warehouse, make_single_day_events())
        assert (
            total_rows
            <= work_of(lambda: condensing.refresh_summaries(warehouse)).rows_read
            < 1.1 * total_rows
        )


def test_refresh_supports_journal_without_row_counts(warehouse):
    for user in ("early", "late"):
        append(warehouse, [make_event(user)])
        [journal_file] = max(Path(f"{warehouse.events.path}_journal").iterdir()).glob(
            "*.parquet"
        )
        pq.write_table(
            pq.ParquetFile(journal_file).read(["load_id", "day"]), journal_file
        )
        journal_file.with_name(f".{journal_file.name}.crc").unlink()
        condensing.refresh_summaries(warehouse)
    assert collect_sorted_rows(warehouse.viewer_days.read(), "user_id") == [
        ("early",),
        ("late",),
    ]


def test_rebuild_skips_null_keys_deduplicates_and_logs_only_cohort_changes(warehouse):
    start_event = make_event("moved")
    null_field_events = [
        make_event(None),
        make_event("no id", event_id=None),
        make_event("bare", LIKED, device_type=None),
    ]
    for batch in (
        [
            start_event,
            start_event,
            make_event("moved", on=3),
            make_event("stayed"),
            *null_field_events,
        ],
        [],
        [amended(start_event, event_type=LIKED), *null_field_events],
    ):
        append(warehouse, batch)
        condensing.refresh_summaries(warehouse)
    assert collect_sorted_rows(
        warehouse.viewer_days.read([day(0)]), "user_id", "started"
    ) == [("bare", 0), ("moved", 0), ("stayed", 1)]
    memberships_df = warehouse.memberships.read()
    assert collect_sorted_rows(retention.members(memberships_df)) == [
        ("moved", day(3)),
        ("stayed", day(0)),
    ]
    assert memberships_df.count() == 4


@pytest.mark.parametrize(("stored_on", "appended_on"), [(2, 4), (4, 2)])
def test_cohort_falls_back_to_next_start_when_first_is_superseded(
    warehouse, stored_on, appended_on
):
    start_event = make_event()
    for batch in (
        [start_event, make_event(on=stored_on)],
        [amended(start_event, event_type=LIKED), make_event(on=appended_on)],
    ):
        append(warehouse, batch)
        condensing.refresh_summaries(warehouse)
    assert collect_sorted_rows(retention.members(warehouse.memberships.read())) == [
        ("u", day(2))
    ]


def test_only_aggregates_with_an_empty_list_are_scanned_for_emptied_partitions(
    warehouse, monkeypatch
):
    scanned_aggregates = []
    original_periods_of = tables.periods_of

    def spy_periods_of(df, period):
        scanned_aggregates.append(df.columns[1])
        return original_periods_of(df, period)

    monkeypatch.setattr(tables, "periods_of", spy_periods_of)
    start_event = make_event()
    for row in (start_event, amended(start_event, event_type=LIKED)):
        append(warehouse, [row])
        daily.raise_on_failure(daily.publish_stale_partitions(warehouse))
    assert sorted(scanned_aggregates) == ["day_number", "rank"]
    assert (
        warehouse.top_movies.read().isEmpty() and warehouse.retention.read().isEmpty()
    )


def test_published_partition_is_sized_without_scanning_its_users(warehouse, work_of):
    null_field_events = [
        make_event(None),
        make_event("no id", event_id=None),
        make_event("bare", LIKED, device_type=None),
    ]
    append(
        warehouse, [make_event(f"u{n}") for n in range(NUM_EVENTS)] + null_field_events
    )
    daily.raise_on_failure(daily.publish_stale_partitions(warehouse))
    late_event = make_event("late")
    original_lightly_touched = condensing._lightly_touched
    rows_read = []
    append(warehouse, [late_event, late_event, *null_field_events])

    def spy_lightly_touched(*args):
        rows_read.append(work_of(lambda: original_lightly_touched(*args)).rows_read)
        patched_days, users = original_lightly_touched(*args)
        assert patched_days == {day(0)}
        return patched_days, users

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(condensing, "_lightly_touched", spy_lightly_touched)
        condensing.refresh_summaries(warehouse)
    assert rows_read[0] < NUM_EVENTS / 10
    totals_df = warehouse.viewer_days.read().selectExpr("count(*)", "sum(started)")
    assert collect_sorted_rows(totals_df) == [(NUM_EVENTS + 2, NUM_EVENTS + 1)]


def test_membership_log_is_written_only_when_membership_changes(warehouse, monkeypatch):
    written_batches = []
    original_append = tables.AppendOnlyTable.append

    def spy_append(table, df):
        if table is warehouse.memberships:
            written_batches.append(collect_sorted_rows(df, "user_id", "member"))
        original_append(table, df)

    monkeypatch.setattr(tables.AppendOnlyTable, "append", spy_append)
    start_event = make_event()
    for batch in (
        [start_event, start_event, make_event(None)],
        [make_event(event_type=LIKED, on=1)],
        [amended(start_event, event_type=LIKED)],
    ):
        append(warehouse, batch)
        condensing.refresh_summaries(warehouse)
    assert written_batches == [[("u", True)], [("u", False)]]


def test_up_to_date_registry_receives_only_new_viewers(warehouse, monkeypatch):
    submitted_batches = []
    original_register_viewers = publishing.register_viewers

    def spy_register_viewers(target, starts_df, computed_at):
        submitted_batches.append(collect_sorted_rows(starts_df, "user_id"))
        original_register_viewers(target, starts_df, computed_at)

    monkeypatch.setattr(publishing, "register_viewers", spy_register_viewers)
    append(
        warehouse,
        [make_event("early"), make_event("early", on=1), make_event("regular", on=1)],
    )
    daily.raise_on_failure([daily.run_day(warehouse, day(1))])
    new_user_event = make_event("new", on=2)
    ignored_events = [make_event(None, on=2), make_event("idle", LIKED, on=2)]
    append(
        warehouse,
        [make_event("regular", on=2), new_user_event, new_user_event, *ignored_events],
    )
    daily.raise_on_failure(daily.publish_stale_partitions(warehouse))
    assert submitted_batches == [[("early",), ("regular",)], [("early",), ("new",)]]
    assert collect_sorted_rows(warehouse.registry.read(), "user_id", "first_date") == [
        ("early", day(1)),
        ("new", day(2)),
        ("regular", day(1)),
    ]


def test_running_totals_read_increments_twice_and_shuffle_once(
    spark, warehouse, work_of
):
    request_rows = [
        make_request(second, instance=f"p{n}")
        for n in range(5)
        for second in range(0, 7200, 15)
    ]
    requests_df = make_df(spark, "request_log", request_rows)
    num_increments = 14 * len(request_rows)
    job_metrics = work_of(
        lambda: monitoring.instrument_requests(warehouse, requests_df)
    )
    assert job_metrics.rows_read < 2.1 * num_increments
    # Writing the increments and writing the samples each add one shuffle.
    assert job_metrics.rows_shuffled < 3.2 * num_increments


def test_samples_are_precounted_and_written_without_range_partitioning(
    spark, warehouse, monkeypatch
):
    request_rows = [
        make_request(second, instance=f"p{second}")
        for second in (-100, 30, 3600, 15_000)
    ]
    requests_df = make_df(spark, "request_log", request_rows)
    monkeypatch.setattr(type(requests_df), "repartitionByRange", None)
    monitoring.instrument_requests(warehouse, requests_df)
    stats = instruments.compute_accumulation_stats(warehouse.increments.read())
    samples_df = warehouse.samples.read()
    assert stats.samples_by_hour == dict(
        collect_sorted_rows(samples_df.groupBy("hour").count())
    )
    assert [stats.size] == collect_sorted_rows(
        samples_df.selectExpr("count(*)", "sum(len(metric || labels))")
    )


def test_running_totals_keep_null_labels_count_duplicates_and_skip_null_ticks(spark):
    rows = [("c", None, 0, 1.0)] * 2 + [
        ("c", "{}", 15_000_000, None),
        ("d", "{}", None, 1.0),
    ]
    schema = "metric string, labels string, tick long, amount double"
    increments_df = spark.createDataFrame(rows, schema)
    next_tick_ts = EPOCH.replace(second=15)
    assert_rows_equal(
        instruments.compute_running_totals(increments_df),
        [
            ("c", None, EPOCH, 2.0),
            ("c", None, next_tick_ts, 2.0),
            ("c", "{}", next_tick_ts, 0.0),
        ],
    )
    assert instruments.compute_running_totals(
        increments_df.filter("tick IS NULL")
    ).isEmpty()
    assert instruments.compute_running_totals(increments_df.limit(0)).isEmpty()
