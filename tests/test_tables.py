"""Tests for warehouse tables and the jobs that load and rewrite the fact table."""

from collections import Counter
from datetime import timedelta
from operator import itemgetter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from tests.builders import (
    amended,
    at,
    day,
    make_event,
    make_df,
    make_mart_row,
    read_rows,
)
from tests.compare import UUID_PATTERN, collect_sorted_rows
from viewtide.operators.synthetic import generate_synthetic_events
from viewtide.operators.versions import current_events
from viewtide.plans import loading, maintenance, publishing
from viewtide.queries import facts
from viewtide.schemas import HISTORY_EVENTS_SCHEMA
from viewtide.session import materialize, get_checkpoint_dir
from viewtide.sources.inputs import read_input


def test_partition_overwrite_clears_targets_without_rows_and_preserves_others(
    spark, warehouse
):
    def make_events_df(*day_offsets):
        return make_df(
            spark,
            "movie_events",
            [make_event(f"u{offset}", on=offset) for offset in day_offsets],
        )

    table = warehouse.viewer_days
    table.replace(make_events_df(0, 1, 1, 2))
    untouched_files = list(Path(table.path).glob("event_date=2026-01-01/*"))
    table.replace(make_events_df(1), [day(1), day(2), day(3)])
    assert collect_sorted_rows(table.read(), "event_date") == [(day(0),), (day(1),)]
    assert all(file.exists() for file in untouched_files)
    assert table.read([day(2), day(9)]).isEmpty()


def test_failed_snapshot_is_not_visible_to_readers(spark, warehouse):
    def make_mart_df(value):
        return make_df(
            spark, "metric_mart", [make_mart_row(0, "dau", value)]
        ).repartition(1)

    assert warehouse.mart.read().isEmpty()
    warehouse.mart.publish(make_mart_df(1))
    with pytest.raises(Exception, match="disk is full"):
        warehouse.mart.publish(
            make_mart_df(2).withColumn("metric_name", raise_error("disk is full"))
        )
    assert collect_sorted_rows(warehouse.mart.read(), "metric_value") == [
        ('{"value": 1}',)
    ]
    assert collect_sorted_rows(
        warehouse.mart.publish(make_mart_df(3)), "metric_value"
    ) == [('{"value": 3}',)]


def test_compaction_sorts_by_key_is_idempotent_and_preserves_source(spark, warehouse):
    rows = [make_event(user, on=offset) for user in "cab" for offset in (0, 1)]
    source_rows = rows + [amended(row, movie_id="new") for row in rows]
    warehouse.events.append(make_df(spark, "movie_events", source_rows))
    for _ in range(2):
        maintenance.compact_events(warehouse, [day(1)])
    [file] = Path(warehouse.compacted_events.path).rglob("*.parquet")
    written_rows = [
        (row["user_id"], row["movie_id"]) for row in pq.read_table(file).to_pylist()
    ]
    assert file.parent.name == "event_date=2026-01-02"
    assert written_rows == [("a", "new"), ("b", "new"), ("c", "new")]
    assert warehouse.events.read().count() == len(source_rows)


def test_purge_keeps_duplicates_drops_empty_partitions_and_rejects_existing_target(
    spark, warehouse
):
    retained_event = make_event("kept")
    purged_event = make_event("other")
    events_df = make_df(
        spark,
        "movie_events",
        [
            retained_event,
            retained_event,
            purged_event,
            amended(purged_event),
            make_event("x", on=1),
            make_event(on=2),
        ],
    )
    purge_keys = [
        {"event_id": purged_event["event_id"]},
        {"user_id": "x"},
        {"event_date": day(2)},
        {},
    ]
    input_dfs = (
        make_df(spark, "purge_requests", purge_keys),
        events_df,
        make_df(spark, "user_registry", [{"user_id": "x"}, {"user_id": "X"}]),
        make_df(
            spark,
            "metric_mart",
            [make_mart_row(1, "dau", 1), make_mart_row(2, "dau", 1)],
        ),
    )
    maintenance.purge(warehouse, *input_dfs)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        maintenance.purge(warehouse, *input_dfs)
    assert collect_sorted_rows(warehouse.events.read(), "user_id") == [
        ("kept",),
        ("kept",),
    ]
    assert warehouse.events.partitions() == [day(0)]
    assert collect_sorted_rows(warehouse.registry.read(), "user_id") == [("X",)]
    assert collect_sorted_rows(warehouse.mart.read(), "metric_date") == [(day(1),)]


def test_purge_leaves_retained_mart_rows_unchanged(spark, warehouse, sample_dir):
    table_names = ("purge_requests", "movie_events", "user_registry", "metric_mart")
    maintenance.purge(
        warehouse, *(read_input(spark, sample_dir, name) for name in table_names)
    )
    purged_dates = {
        request["event_date"] for request in read_rows(sample_dir, "purge_requests")
    }
    retained_rows = [
        row
        for row in read_rows(sample_dir, "metric_mart")
        if row["metric_date"] not in purged_dates
    ]
    assert warehouse.mart.read().orderBy("id").toArrow().to_pylist() == sorted(
        retained_rows, key=itemgetter("id")
    )


def test_upsert_preserves_ids_and_assigns_new_ids_after_max(
    spark, warehouse, sample_dir
):
    updated, deleted, *unchanged = sorted(
        read_rows(sample_dir, "metric_mart"), key=itemgetter("id")
    )
    changes = [
        updated | {"metric_value": "{}"},
        make_mart_row(900, "a", 1),
        make_mart_row(900, "b", 2),
    ]
    metrics_df = make_df(
        spark, "metric_mart", [*changes, deleted | {"metric_value": None}]
    ).drop("id")
    warehouse.mart.publish(read_input(spark, sample_dir, "metric_mart"))
    for _ in range(2):
        publishing.upsert_metrics(warehouse, metrics_df, at())
    updated, *inserted = (row | {"computed_at": at()} for row in changes)
    inserted = [
        row | {"id": row_id}
        for row_id, row in enumerate(inserted, unchanged[-1]["id"] + 1)
    ]
    assert warehouse.mart.read().orderBy("id").toArrow().to_pylist() == [
        updated,
        *unchanged,
        *inserted,
    ]


def test_load_history_is_idempotent_and_reports_null_required_fields(spark, warehouse):
    rows = [
        make_event(progress_seconds=None, event_type="odd"),
        make_event(None, session_id=None),
    ]
    for second in (0, 1):
        loading.load_history(
            warehouse, make_df(spark, "history_events", rows), at(second)
        )
    assert collect_sorted_rows(
        current_events(warehouse.events.read()), *HISTORY_EVENTS_SCHEMA.names
    ) == [tuple(rows[0][name] for name in HISTORY_EVENTS_SCHEMA.names)]
    assert collect_sorted_rows(warehouse.rejected_events.read(), "errors") == [
        ("session_id,user_id",)
    ]


def test_synthetic_events_are_uniform_unique_and_recent(spark, sample_dir):
    columns = facts.synthetic_backfill(spark, sample_dir).toArrow().to_pydict()
    reference_ts = max(
        row["inserted_at"] for row in read_rows(sample_dir, "movie_events")
    )
    ids = columns["event_id"] + columns["session_id"]
    assert len(set(ids)) == 240_000 and all(map(UUID_PATTERN.fullmatch, ids))
    assert set(columns["user_id"]) == {f"user_{n:04d}" for n in range(400)}
    assert set(columns["movie_id"]) == {f"movie_{n:03d}" for n in range(50)}
    assert set(columns["inserted_at"]) == {reference_ts}
    assert all(0 <= seconds < 7200 for seconds in columns["progress_seconds"])
    assert all(
        reference_ts - timedelta(8) < ts <= reference_ts for ts in columns["event_ts"]
    )
    assert [ts.date() for ts in columns["event_ts"]] == columns["event_date"]
    pair_counts = Counter(zip(columns["event_type"], columns["device_type"]))
    assert list(pair_counts.values()) == pytest.approx([5000] * 24, rel=0.1)


def test_synthetic_events_are_deterministic_for_seed_and_reference_time(spark):
    baseline, same_seed, other_seed = (
        collect_sorted_rows(generate_synthetic_events(spark, 50, at(), seed))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed and not set(baseline) & set(other_seed)


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(
        get_checkpoint_dir(spark).removeprefix("file:")
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
