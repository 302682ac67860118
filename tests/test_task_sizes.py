"""Test that task count scales with row count and label size, even with few shuffle partitions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from tests.builders import deliver, make_df, make_request
from tests.compare import assert_rows_equal
from viewtide import session
from viewtide.operators import instruments, series
from viewtide.plans import monitoring
from viewtide.sources import tables
from viewtide.sources.inputs import stream_input
from viewtide.streaming import telemetry

MAX_ROWS_PER_TASK = 5000
MAX_TEXT_BYTES_PER_TASK = 1_000_000
# Synthetic endpoint path used to produce large labels.
LONG_PATH = "/search/" + "é" * 1000


@pytest.fixture(autouse=True)
def small_tasks(configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(session, "ROWS_PER_TASK", MAX_ROWS_PER_TASK, raising=False)
    monkeypatch.setattr(tables, "ROWS_PER_WRITER", MAX_ROWS_PER_TASK, raising=False)


@pytest.fixture
def little_text(monkeypatch):
    monkeypatch.setattr(
        session, "TEXT_BYTES_PER_TASK", MAX_TEXT_BYTES_PER_TASK, raising=False
    )


def count_rows_per_partition(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def rows_by_file(table) -> list[int]:
    return [
        pq.read_metadata(file).num_rows for file in Path(table.path).rglob("*.parquet")
    ]


def label_bytes_by_file(table) -> list[int]:
    files = map(pq.ParquetFile, Path(table.path).rglob("*.parquet"))
    return [len("".join(file.read()["labels"].to_pylist()).encode()) for file in files]


@pytest.mark.parametrize("targets", [200, 1000])
@pytest.mark.parametrize(
    ("operator", "ticks"),
    [
        (lambda df: series.compute_counter_rates(df, 60), 102),
        (series.instant_values, 120),
    ],
    ids=["rates", "instant values"],
)
def test_partition_size_stays_bounded_as_sample_count_grows(
    spark, operator, ticks, targets
):
    samples_df = spark.range(100 * targets).selectExpr(
        "'c' AS metric",
        "to_json(named_struct('instance', string(id div 100))) AS labels",
        "timestamp_seconds(id % 100 * 15) AS ts",
        "double(id) AS value",
    )
    row_counts = count_rows_per_partition(operator(samples_df))
    assert sum(row_counts) == ticks * targets
    assert max(row_counts) < 2 * MAX_ROWS_PER_TASK


def test_counter_partitions_scale_with_output_row_count(spark):
    requests = [
        make_request(second, instance=f"p{n}")
        for n in range(30)
        for second in (0, 3585)
    ]
    row_counts = count_rows_per_partition(
        instruments.build_request_samples(make_df(spark, "request_log", requests))
    )
    assert sum(row_counts) == 30 * 14 * 240
    assert max(row_counts) < 2 * MAX_ROWS_PER_TASK


def test_high_volume_hour_is_written_with_bounded_file_sizes(spark, warehouse):
    requests = [
        make_request(second, instance=f"p{n}")
        for n in range(30)
        for second in range(0, 3600, 15)
    ]
    monitoring.instrument_requests(warehouse, make_df(spark, "request_log", requests))
    for row_counts in map(rows_by_file, (warehouse.increments, warehouse.samples)):
        assert sum(row_counts) == 30 * 14 * 240
        assert max(row_counts) < 2 * MAX_ROWS_PER_TASK


def test_late_request_rewrites_high_volume_hour_with_bounded_file_sizes(
    spark, warehouse, tmp_path
):
    requests = [
        make_request(second, instance=f"p{n}")
        for n in range(20)
        for second in (0, 3585)
    ]
    late_requests = [make_request(100)]
    for rows in (requests, late_requests):
        deliver(tmp_path, "request_log", rows)
        stream_df = stream_input(spark, str(tmp_path), "request_log")
        telemetry.stream_request_counters(warehouse, stream_df).awaitTermination()
    assert max(rows_by_file(warehouse.samples)) < 2 * MAX_ROWS_PER_TASK
    expected_df = instruments.build_request_samples(
        make_df(spark, "request_log", requests + late_requests)
    )
    assert_rows_equal(warehouse.samples.read().drop("hour"), expected_df)


def test_counter_partitions_scale_with_label_size(spark, little_text):
    requests = [
        make_request(0, instance=f"p{n}", endpoint=LONG_PATH) for n in range(50)
    ] + [make_request(300)]
    samples_df = instruments.build_request_samples(
        make_df(spark, "request_log", requests)
    )
    by_partition = samples_df.groupBy(spark_partition_id())
    sizes_df = by_partition.agg(
        F.count("*").alias("rows"), F.sum(octet_length("labels")).alias("text")
    )
    total_rows, max_label_bytes = sizes_df.agg(F.sum("rows"), F.max("text")).first()
    assert total_rows == 14 * (50 * 21 + 1)
    assert max_label_bytes < 2 * MAX_TEXT_BYTES_PER_TASK


def test_streamed_long_paths_are_written_with_bounded_file_sizes(
    spark, warehouse, tmp_path, little_text
):
    requests = [
        make_request(second, instance=f"p{n}", endpoint=LONG_PATH)
        for n in range(50)
        for second in range(0, 300, 15)
    ]
    late_requests = [make_request(100, endpoint=LONG_PATH)]
    for rows in (requests, late_requests):
        deliver(tmp_path, "request_log", rows)
        stream_df = stream_input(spark, str(tmp_path), "request_log")
        telemetry.stream_request_counters(warehouse, stream_df).awaitTermination()
    for table in (warehouse.increments, warehouse.samples):
        assert max(label_bytes_by_file(table)) < 2 * MAX_TEXT_BYTES_PER_TASK
    expected_df = instruments.build_request_samples(
        make_df(spark, "request_log", requests + late_requests)
    )
    assert_rows_equal(warehouse.samples.read().drop("hour"), expected_df)


@pytest.mark.parametrize("count", [0, 15_000])
def test_table_computes_label_size_when_no_size_hint_is_given(
    spark, warehouse, little_text, count
):
    warehouse.samples.replace(
        spark.range(count).selectExpr(
            "'c' AS metric",
            f"to_json(named_struct('endpoint', '{LONG_PATH}' || id)) AS labels",
            "timestamp_seconds(0) AS ts",
            "double(id) AS value",
            "0 AS hour",
        )
    )
    assert sum(rows_by_file(warehouse.samples)) == count
    assert all(
        size < 2 * MAX_TEXT_BYTES_PER_TASK
        for size in label_bytes_by_file(warehouse.samples)
    )
