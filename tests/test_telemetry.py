"""Tests for rates, quantiles, SLI checks and alert states against hand-computed values."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import array, lit

from tests.builders import at, make_df, make_request, sample
from tests.compare import assert_rows_equal, collect_sorted_rows
from viewtide.functions.histograms import INFINITY, bucket, bucket_quantile
from viewtide.functions.labels import format_series_name
from viewtide.operators import alerts, instruments, series, service_levels
from viewtide.operators.series import Period
from viewtide.plans import dashboards, monitoring
from viewtide.sources.inputs import read_input
from viewtide.sources.literals import get_max_timestamp


@pytest.fixture
def samples(spark):
    def make_samples_df(metric, points, **labels):
        rows = [sample(metric, second, value, **labels) for second, value in points]
        return make_df(spark, "metric_samples", rows)

    return make_samples_df


@pytest.mark.parametrize(
    ("values", "increase"),
    [
        ([100, 130, 10, 40], 70 * 60 / 45),
        ([0, 30, 60, 90], 110),
        ([7, 7, 7, 7], 0),
        ([1000, 1000, 1000 - 1e-10, 1000], 0),
    ],
    ids=["restart", "not below zero", "idle", "noise is no restart"],
)
def test_counter_increase_over_one_minute(samples, values, increase):
    rates_df = series.compute_counter_rates(
        samples("c", zip([5, 20, 35, 50], values)), 60
    )
    assert dict(collect_sorted_rows(rates_df, "ts", "value"))[
        at(60)
    ] * 60 == pytest.approx(increase)


def test_rate_window_bounds_are_inclusive_across_blocks(samples):
    rates_df = series.compute_counter_rates(
        samples("c", [(3570, 1000), (3630, 1060)]), 60
    )
    assert collect_sorted_rows(rates_df, "ts", "value") == [(at(3630), 1.0)]


def test_earlier_spike_does_not_reduce_precision_of_later_rates(samples):
    rates_df = series.compute_counter_rates(
        samples("c", [(0, 1), (15, 1e30), (600, 100), (660, 160)]), 60
    )
    assert dict(collect_sorted_rows(rates_df, "ts", "value"))[at(660)] == 1.0


def test_instant_values_forward_fill_until_next_finite_sample_or_lookback_expires(
    samples,
):
    points = [(0, 1), (60, float("nan")), (119, 9), (120, 2), (120.5, 3)]
    values_df = series.instant_values(samples("g", points), step_s=60, lookback_s=120)
    assert collect_sorted_rows(values_df, "ts", "value") == [
        (at(0), 1),
        (at(60), 1),
        (at(120), 2),
        (at(180), 3),
        (at(240), 3),
    ]


def test_series_name_sorts_labels_by_name(samples):
    names_df = samples("g", [(0, 1)], **{"a-b": "1", "a": '"x"'}).select(
        format_series_name()
    )
    assert collect_sorted_rows(names_df) == [('a="x",a-b=1',)]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ({0.1: 50, 0.25: 80, 0.5: 96, 1.0: 98, INFINITY: 100}, (0.1, 0.484375, 1.0)),
        ({0.1: 0, INFINITY: 0}, (None, None, None)),
        ({0.1: 5}, (None, None, None)),
    ],
)
def test_bucket_quantiles(spark, counts, expected):
    buckets = array(
        *(bucket(lit(bound), lit(count)) for bound, count in counts.items())
    )
    quantiles = [
        bucket_quantile(buckets, q).alias(str(n))
        for n, q in enumerate((0.5, 0.95, 0.99))
    ]
    assert_rows_equal(spark.range(1).select(*quantiles), [expected])


def test_alert_fires_after_pending_period_and_resets_on_one_healthy_evaluation(samples):
    up_df = samples("up", [(0, 0), (90, 1), (105, 0), (120, 1)])
    states_df = alerts.alert_states(alerts.find_gauge_breaches(up_df))
    assert collect_sorted_rows(states_df, "ts", "active_since", "state") == [
        *((at(second), at(0), "pending") for second in (0, 15, 30, 45)),
        *((at(second), at(0), "firing") for second in (60, 75)),
        (at(105), at(105), "pending"),
    ]


def test_error_rate_from_request_samples_matches_request_log(spark):
    requests = [
        make_request(n + 0.5, status=500 if n % 5 == 0 else 202) for n in range(900)
    ]
    rates_df = service_levels.error_rate(
        instruments.build_request_samples(make_df(spark, "request_log", requests))
    )
    assert dict(collect_sorted_rows(rates_df, "ts", "error_rate"))[
        at(900)
    ] == pytest.approx(0.2)


def test_incremental_counters_match_single_batch_and_are_idempotent(spark, warehouse):
    first_batch = [make_request(1), make_request(2)]
    second_batch = [make_request(602)]
    for rows in (first_batch, second_batch, first_batch):
        monitoring.instrument_requests(warehouse, make_df(spark, "request_log", rows))
    expected_df = instruments.build_request_samples(
        make_df(spark, "request_log", first_batch + second_batch)
    )
    assert_rows_equal(warehouse.samples.read().drop("hour"), expected_df)


def test_alert_starting_long_before_period_preserves_active_since(samples):
    down_df = samples("up", [(second, 0) for second in range(30, 40_000, 300)])
    states_df = monitoring.alert_states(down_df, Period(at(36_001), at(36_030)))
    assert collect_sorted_rows(states_df, "ts", "active_since", "state") == [
        (at(36_015), at(30), "firing"),
        (at(36_030), at(30), "firing"),
    ]


@pytest.mark.parametrize("report", ["checks", "alerts", "dashboard"])
def test_period_run_matches_filtered_full_run(spark, warehouse, sample_dir, report):
    samples_df = read_input(spark, sample_dir, "metric_samples")

    def run_report(period):
        if report == "dashboard":
            points_df = dashboards.refresh_service_dashboard(
                warehouse, samples_df, period
            )
            return points_df.select("panel", "labels", "ts", "value")
        job = (
            service_levels.sli_checks if report == "checks" else monitoring.alert_states
        )
        return job(samples_df, period)

    end = get_max_timestamp(samples_df, "ts") - timedelta(seconds=40)
    period = Period(end - timedelta(seconds=100), end)
    expected = collect_sorted_rows(period.within(run_report(Period())))
    assert expected
    assert_rows_equal(run_report(period), expected)


def read_json_report(warehouse, report_name: str) -> list[dict]:
    files = Path(warehouse.root, "reports", report_name).rglob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_only_liveness_check_fails_without_data(warehouse, samples):
    monitoring.report_service_levels(warehouse, samples("other", [(1, 1), (31, 1)]))
    [verdict] = read_json_report(warehouse, "sli_verdict")
    assert verdict["failed_checks"] == ["producer_up"]
    assert (verdict["passed"], verdict["p95_ms"]) == (False, 0)


def test_throughput_is_null_for_zero_duration_log(spark, warehouse):
    monitoring.report_load(
        warehouse, make_df(spark, "request_log", [make_request(0), make_request(0)])
    )
    [summary] = read_json_report(warehouse, "load_summary")
    assert (summary["requests"], summary.get("per_second"), summary["passed"]) == (
        2,
        None,
        False,
    )
