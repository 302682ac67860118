"""Tests for the daily job: published outputs, idempotent reruns and failure recovery."""

import json
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import amended, day, make_event, make_df, make_mart_row
from tests.compare import collect_sorted_rows
from viewtide import Warehouse
from viewtide.operators import audits
from viewtide.plans import aggregates, condensing, daily, publishing
from viewtide.schemas import FINISHED, LIKED
from viewtide.sources.tables import JournalCheckpoint


@pytest.fixture
def seeded(spark, warehouse):
    """Return a warehouse in which five users start a movie on day 5 and three finish it."""
    rows = [make_event(f"u{n}", on=5) for n in range(5)]
    rows += [
        make_event(f"u{n}", FINISHED, on=5, progress_seconds=1800) for n in range(3)
    ]
    warehouse.events.append(make_df(spark, "movie_events", rows))
    return warehouse


def read_archived_metrics(warehouse, day_offset: int) -> dict:
    rows = collect_sorted_rows(
        warehouse.archive.read([day(day_offset)]), "metric_name", "value"
    )
    return {name: json.loads(value) for name, value in rows}


def files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


def test_run_day_writes_all_tables_and_is_idempotent(spark, seeded):
    existing_rows = [
        make_mart_row(5, "dau", 99),
        make_mart_row(5, "note", "kept"),
        make_mart_row(4, "dau", 7),
    ]
    seeded.mart.publish(make_df(spark, "metric_mart", existing_rows))
    for _ in range(2):
        report = daily.run_day(seeded, day(5))
        assert (report.status, report.records_processed, report.error) == (
            "success",
            13,
            None,
        )
        assert (report.metrics["dau"], report.metrics["top_movies"][0]["movie_id"]) == (
            5,
            "m",
        )
        metrics = read_archived_metrics(seeded, 5)
        assert [entry["returned"] for entry in metrics.pop("retention")] == [
            5,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
        ]
        assert metrics == {
            "dau": 5,
            "avg_watch_seconds": 1800.0,
            "total_finished_views": 3,
            "started": 5,
            "finished": 3,
            "conversion_rate": 0.6,
            "retention_d1": 0.0,
            "retention_d7": 0.0,
            "top_movies": [
                {
                    "metric_date": "2026-01-06",
                    "rank": 1,
                    "movie_id": "m",
                    "view_count": 5,
                }
            ],
            "device_distribution": [
                {"metric_date": "2026-01-06", "device_type": "TV", "event_count": 8}
            ],
            "note": "kept",
        }
    for table, expected_values in (
        (seeded.active_users, (5,)),
        (seeded.watch_time, (1800.0, 3)),
        (seeded.conversion, (5, 3, 0.6)),
        (seeded.top_movies, (1, "m", 5)),
        (seeded.devices, ("TV", 8)),
    ):
        assert collect_sorted_rows(table.read()) == [
            (day(5), *expected_values, report.started_at)
        ]
    assert seeded.retention.read().count() == 8
    assert seeded.registry.read().count() == 5
    assert seeded.mart.read().count() == 13
    assert seeded.archive.partitions() == [day(5)]
    assert collect_sorted_rows(
        audits.audit_stale_days(seeded.events.read(), seeded.runs.read()), "state"
    ) == [("fresh",)]


def test_run_day_defaults_to_yesterday_and_handles_no_events(warehouse):
    report = daily.run_day(warehouse)
    assert datetime.now(UTC).date() - report.target_date in (timedelta(1), timedelta(2))
    values = [
        json.loads(value)
        for (value,) in collect_sorted_rows(warehouse.archive.read(), "value")
    ]
    assert (values.count(0), values.count([]), len(values)) == (6, 3, 9)
    assert report.records_processed == 3


def test_emptied_cohort_has_no_retention_rates_in_mart_or_archive(spark, seeded):
    daily.run_day(seeded, day(5))
    initial_files = files(seeded.viewer_days.path)
    seeded.events.append(
        make_df(spark, "movie_events", [make_event(f"u{n}", on=1) for n in range(5)])
    )
    daily.run_day(seeded, day(5))
    assert seeded.retention.read().isEmpty()
    assert seeded.mart.read().count() == len(read_archived_metrics(seeded, 5)) == 9
    assert initial_files < files(seeded.viewer_days.path)


def test_event_update_with_unchanged_row_count_refreshes_retention(spark, warehouse):
    start_event = make_event()
    for row, expected_count in (
        (start_event, 8),
        (amended(start_event, event_type=LIKED), 0),
    ):
        report = daily.run_day(warehouse, day(0), make_df(spark, "movie_events", [row]))
        assert (
            len(report.metrics["retention"])
            == warehouse.retention.read().count()
            == expected_count
        )


def test_late_event_merges_versions_only_for_its_user_and_day(
    spark, seeded, monkeypatch
):
    merged_keys = []
    original_current_events = condensing.current_events

    def spy_current_events(events_df, *columns):
        merged_keys.extend(collect_sorted_rows(events_df, "event_date", "user_id"))
        return original_current_events(events_df, *columns)

    seeded.events.append(make_df(spark, "movie_events", [make_event("u0", on=6)]))
    daily.publish_stale_partitions(seeded)
    monkeypatch.setattr(condensing, "current_events", spy_current_events)
    seeded.events.append(
        make_df(spark, "movie_events", [make_event("u0", on=5, movie_id="late")])
    )
    [report] = daily.publish_stale_partitions(seeded)
    assert merged_keys == [(day(5), "u0")] * 3
    assert [report.metrics[name] for name in ("dau", "started", "retention_d1")] == [
        5,
        6,
        0.2,
    ]
    assert [entry["view_count"] for entry in report.metrics["top_movies"]] == [5, 1]


@pytest.mark.parametrize("failing_save", [1, 2])
def test_interrupted_summary_refresh_preserves_stale_cohorts(
    spark, seeded, monkeypatch, failing_save
):
    save_calls = []
    original_save = JournalCheckpoint.save

    def flaky_save(*args):
        save_calls.append(args)
        if len(save_calls) == failing_save:
            raise OSError("store is down")
        original_save(*args)

    condensing.mark_published(seeded, *condensing.refresh_summaries(seeded))
    seeded.events.append(make_df(spark, "movie_events", [make_event("u0", on=-20)]))
    monkeypatch.setattr(JournalCheckpoint, "save", flaky_save)
    with pytest.raises(OSError, match="store is down"):
        condensing.refresh_summaries(seeded)
    assert condensing.refresh_summaries(seeded) == ({day(-20)}, {day(-20), day(5)})


def test_fact_table_copied_without_journal_triggers_full_refresh(
    spark, seeded, tmp_path
):
    warehouse_copy = Warehouse(spark, str(tmp_path / "copy"))
    shutil.copytree(seeded.events.path, warehouse_copy.events.path)
    assert (
        daily.run_day(warehouse_copy, day(5)).metrics["retention"][0]["cohort_size"]
        == 5
    )


def test_catch_up_reprocesses_cohorts_affected_by_new_events(spark, seeded):
    def run_catch_up():
        return [report.target_date for report in daily.catch_up(seeded)]

    assert run_catch_up() == [day(5)]
    seeded.events.append(make_df(spark, "movie_events", [make_event("u0", on=6)]))
    assert run_catch_up() == [day(6), day(5)]
    assert read_archived_metrics(seeded, 5)["retention_d1"] == 0.2
    assert run_catch_up() == []


def test_backfill_reports_failures_continues_and_completes_on_rerun(
    seeded, monkeypatch
):
    def inject_failure(failing_day, func, days_arg_index):
        def wrapper(*args):
            if failing_day in args[days_arg_index]:
                raise OSError("store is down")
            return func(*args)

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(
            aggregates,
            "refresh_aggregates",
            inject_failure(day(6), aggregates.refresh_aggregates, 2),
        )
        patch.setattr(
            publishing,
            "export_archive",
            inject_failure(day(4), publishing.export_archive, 1),
        )
        reports = daily.backfill(seeded, day(4), day(6))
    assert [(report.target_date, report.error) for report in reports] == [
        (day(6), "aggregation failed: store is down"),
        (day(5), None),
        (day(4), "export failed: store is down"),
    ]
    assert seeded.archive.partitions() == [day(5)]
    with pytest.raises(RuntimeError, match="store is down"):
        daily.raise_on_failure(reports)

    daily.raise_on_failure(daily.backfill(seeded, day(4), day(6)))
    assert seeded.archive.partitions() == [day(4), day(5), day(6)]
    assert seeded.runs.read().select("run_id").distinct().count() == 6


def test_archive_writes_one_file_with_string_columns_per_day_with_metrics(
    spark, warehouse
):
    for value in (1, 2):
        warehouse.mart.publish(
            make_df(spark, "metric_mart", [make_mart_row(0, "dau", value)])
        )
        publishing.export_archive(warehouse, [day(0), day(1)])
    [archive_file] = files(warehouse.archive.path)
    assert pq.ParquetFile(archive_file).read().to_pylist() == [
        {
            "metric_date": "2026-01-01",
            "metric_name": "dau",
            "value": "2",
            "computed_at": "2026-01-02 00:00:00+00:00",
        }
    ]
