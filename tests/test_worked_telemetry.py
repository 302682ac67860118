"""Tests for telemetry and alerting queries on small inputs with hand-computed expected values."""

from pyspark.sql.functions import col

from tests.builders import at, day, serialize_labels, make_request, sample
from tests.compare import assert_rows_equal, collect_sorted_rows
from viewtide import metric_names as names
from viewtide.queries import alerting, telemetry


def make_counter_samples(metric: str, per_second: float, **labels: str) -> list[dict]:
    """Build ten minutes of linear counter samples, so every window has exactly the given rate."""
    return [
        sample(metric, s, 10**6 + per_second * s, **labels) for s in range(0, 601, 15)
    ]


def make_histogram_samples(job: str, rates: dict[str, float]) -> list[dict]:
    bucket = names.REQUEST_DURATION.bucket
    return [
        row
        for le, rate in rates.items()
        for row in make_counter_samples(bucket, rate, job=job, le=le)
    ]


def make_traffic_samples(
    job: str, request_rate: float, error_rate: float
) -> list[dict]:
    return make_counter_samples(
        names.REQUESTS, request_rate, job=job
    ) + make_counter_samples(names.ERRORS, error_rate, job=job)


def filter_at_second(df, second: int):
    return df.filter(col("ts") == at(second)).drop("ts")


def make_alert(
    name: str, severity: str, second=0, state="firing", value=0.0, **labels: str
) -> dict:
    return {
        "alertname": name,
        "severity": severity,
        "labels": serialize_labels(**labels),
        "ts": at(second),
        "value": value,
        "active_since": at(),
        "state": state,
    }


def test_series_ratio_drops_unmatched_series_and_is_null_for_zero_denominator(ask):
    sum_metric = names.REQUEST_DURATION.sum
    count_metric = names.REQUEST_DURATION.count
    rows = (
        make_counter_samples(sum_metric, 1, job="a")
        + make_counter_samples(count_metric, 4, job="a")
        + make_counter_samples(sum_metric, 1, job="alone")
    )
    rows += make_counter_samples(sum_metric, 1, job="idle") + make_counter_samples(
        count_metric, 0, job="idle"
    )
    result_df = filter_at_second(ask(telemetry.series_ratio, metric_samples=rows), 300)
    assert_rows_equal(result_df, [("job=a", 0.25), ("job=idle", None)])


def test_series_stats_ignore_duplicates_and_non_finite_values(ask):
    points = [(9, 1), (0, 5), (0, 5), (20, float("nan")), (30, float("inf"))]
    rows = [sample("g", *point) for point in points] + [sample("dead", 0, float("nan"))]
    assert collect_sorted_rows(ask(telemetry.series_stats, metric_samples=rows)) == [
        ("g", "", 2, 3, 5, 6, at(9), 1)
    ]


def test_request_rate_sums_instances_and_treats_missing_label_as_empty(ask):
    rows = make_counter_samples(names.REQUESTS, 2, job="a", endpoint="/x", instance="1")
    rows += make_counter_samples(
        names.REQUESTS, 3, job="a", endpoint="/x", instance="2"
    )
    rows += make_counter_samples(names.REQUESTS, 7, job="a")
    result_df = filter_at_second(ask(telemetry.request_rate, metric_samples=rows), 60)
    assert_rows_equal(result_df, [("a", "", 7.0), ("a", "/x", 5.0)])


def test_published_per_minute_counts_only_producer_job(ask):
    rows = make_counter_samples(
        names.PUBLISHED, 0.5, job="producer", event_type="LIKED"
    )
    rows += make_counter_samples(names.PUBLISHED, 9, job="other", event_type="LIKED")
    assert_rows_equal(
        filter_at_second(ask(telemetry.published_per_minute, metric_samples=rows), 60),
        [("LIKED", 30.0)],
    )


def test_error_rate_by_type_divides_by_total_requests_per_job(ask):
    rows = make_traffic_samples("a", 6, 1) + make_counter_samples(
        names.REQUESTS, 4, job="a", status="500"
    )
    rows += make_counter_samples(names.ERRORS, 2, job="a", error_type="client_error")
    rows += make_traffic_samples("idle", 0, 1) + make_counter_samples(
        names.ERRORS, 1, job="unrequested"
    )
    result_df = filter_at_second(
        ask(telemetry.error_rate_by_type, metric_samples=rows), 60
    )
    assert_rows_equal(
        result_df, [("a", "", 0.1), ("a", "client_error", 0.2), ("idle", "", None)]
    )


def test_status_band_lower_bounds_are_inclusive(ask):
    rows = [sample(names.BROKERS, 0, count, n=str(count)) for count in range(3)]
    rows += [sample(names.TOPIC_PARTITIONS, 0, 25, topic=topic) for topic in "ab"]
    assert collect_sorted_rows(
        filter_at_second(ask(telemetry.broker_status_bands, metric_samples=rows), 300)
    ) == [
        ("brokers", "n=0", 0, "red"),
        ("brokers", "n=1", 1, "yellow"),
        ("brokers", "n=2", 2, "green"),
        ("partitions", "", 50, "yellow"),
    ]


def test_slo_status_is_missed_exactly_at_target_and_at_failure_threshold(ask):
    rows = [
        make_request(0, job="a", duration_s=0.5, status=400 if n == 0 else 399)
        for n in range(200)
    ]
    rows += [
        make_request(3599, job="b", duration_s=1.0, status=500 if n == 0 else None)
        for n in range(20)
    ]
    rows += [
        make_request(3600, job="b"),
        make_request(3600, job="b", endpoint="/health", status=500),
    ]
    assert_rows_equal(
        ask(telemetry.slo_compliance, request_log=rows),
        [
            ("a", at(), 200, 1, 0.995, 1.0, 0.5, "missed", "missed"),
            ("b", at(), 20, 1, 0.95, 10.0, 1.0, "missed", "missed"),
            ("b", at(3600), 1, 0, 1.0, 0.0, 0.02, "met", "met"),
        ],
    )


def test_run_is_counted_from_first_hour_boundary_at_or_after_its_end(ask):
    base_run = {"target_date": day(0), "started_at": at(3595)}
    runs = [
        base_run | {"run_id": 0, "duration_s": 5.0, "status": "success"},
        base_run | {"run_id": 1, "duration_s": 5.5, "status": "failure"},
    ]
    result_df = ask(telemetry.aggregation_run_metrics, aggregation_runs=runs)
    filtered_df = result_df.filter(
        "detail IN ('success', 'failure', '1.0', '5.0', '10.0')"
    )
    first_hour, second_hour = (
        dict(collect_sorted_rows(filter_at_second(filtered_df, end), "detail", "value"))
        for end in (3600, 7200)
    )
    assert first_hour == {"success": 1, "1.0": 0, "5.0": 1, "10.0": 1}
    assert second_hour == {"success": 1, "failure": 1, "1.0": 0, "5.0": 1, "10.0": 2}


def test_error_rate_threshold_is_exclusive_and_slo_alert_applies_only_to_producer(ask):
    rows = (
        make_traffic_samples("edge", 100, 5)
        + make_traffic_samples("other", 100, 6)
        + make_traffic_samples("producer", 100, 6)
    )
    assert_rows_equal(
        filter_at_second(ask(alerting.error_rate_alerts, metric_samples=rows), 135),
        [
            ("HighErrorRate", "other", "warning", 0.06, at(15), "pending"),
            ("HighErrorRate", "producer", "warning", 0.06, at(15), "pending"),
            ("SLO_AvailabilityBreach", "producer", "critical", 0.94, at(15), "firing"),
        ],
    )


def test_p95_latency_of_exactly_one_second_does_not_alert(ask):
    rows = make_histogram_samples("producer", {"1.0": 95, "2.5": 100, "+Inf": 100})
    rows += make_histogram_samples("slow", {"1.0": 90, "2.5": 100, "+Inf": 100})
    states_df = ask(alerting.latency_alerts, metric_samples=rows)
    assert_rows_equal(
        states_df.filter(col("ts").between(at(300), at(315))),
        [
            ("HighLatencyP95", "slow", at(300), "warning", 1.75, at(15), "pending"),
            ("HighLatencyP95", "slow", at(315), "warning", 1.75, at(15), "firing"),
        ],
    )


def test_rate_and_gauge_alerts_are_grouped_and_lag_threshold_is_exclusive(ask):
    rows = make_traffic_samples("api", 10, 5) + [
        sample(names.UP, 255, 0, job="db", instance=n) for n in "ba"
    ]
    for group, lag in (("fine", 500), ("behind", 501)):
        for partition in "01":
            rows.append(
                sample(
                    names.CONSUMER_LAG,
                    15,
                    lag,
                    consumergroup=group,
                    partition=partition,
                )
            )
    assert collect_sorted_rows(
        filter_at_second(ask(alerting.evaluate_alert_rules, metric_samples=rows), 315)
    ) == [
        ("HighErrorRate", "api", "warning", 1, at(15), ""),
        ("KafkaConsumerLag", "", "warning", 1, at(15), ""),
        ("ServiceDown", "db", "critical", 2, at(255), "a,b"),
    ]


def test_inhibition_treats_missing_job_labels_as_equal_and_ignores_pending_alerts(ask):
    alerts = [
        make_alert("A", "critical", site="1"),
        make_alert("A", "warning", site="2"),
        make_alert("B", "warning"),
    ]
    alerts += [
        make_alert("C", "critical", state="pending", job="x"),
        make_alert("C", "warning", job="x"),
    ]
    assert collect_sorted_rows(
        filter_at_second(ask(alerting.inhibit_alerts, alert_feed=alerts), 0)
    ) == [
        ("A", "critical", "site=1", False, False),
        ("A", "warning", "site=2", True, True),
        ("B", "warning", "", False, True),
        ("C", "warning", "job=x", False, False),
    ]


def test_missing_ticks_do_not_split_alert_episode(ask):
    alerts = [
        make_alert("A", "warning", 0, "pending"),
        make_alert("A", "warning", 90, value=3.0),
    ]
    alerts += [make_alert("A", "warning", 30)] * 2 + [
        make_alert("B", "warning", 0, "pending")
    ]
    assert collect_sorted_rows(ask(alerting.alert_episodes, alert_feed=alerts)) == [
        ("A", "warning", "", at(), 3, at(30), at(90), 75, 3),
        ("B", "warning", "", at(), 1, None, at(), 0, 0),
    ]


def test_service_dashboard_computes_panel_values_and_bands(ask):
    rows = make_traffic_samples("producer", 100, 1) + make_histogram_samples(
        "producer", {"0.5": 95, "1.0": 100, "+Inf": 100}
    )
    rows += make_counter_samples(names.PUBLISHED, 2, job="producer", event_type="LIKED")
    rows += make_counter_samples(names.REQUESTS, 3, job="other", endpoint="/x")
    panels_df = filter_at_second(
        ask(telemetry.refresh_service_dashboard, metric_samples=rows), 300
    )
    assert_rows_equal(
        panels_df.select("panel", "series", "value", "band"),
        [
            ("request_rate", "endpoint=,job=producer", 100.0, None),
            ("request_rate", "endpoint=/x,job=other", 3.0, None),
            ("error_share", "error_type=,job=producer", 0.01, None),
            ("published_per_minute", "event_type=LIKED", 120.0, None),
            ("latency", "job=producer,quantile=p50", 0.5 * 50 / 95, None),
            ("latency", "job=producer,quantile=p95", 0.5, None),
            ("latency", "job=producer,quantile=p99", 0.9, None),
            ("producer_p95", "job=producer", 0.5, "red"),
            ("producer_error_rate", "job=producer", 0.01, "yellow"),
        ],
    )


def test_infrastructure_dashboard_computes_legend_stats(ask):
    lag_metric = names.CONSUMER_LAG
    fetched_metric = names.MART_ROWS_FETCHED
    rows = [
        sample(lag_metric, 0, 4, topic="t", partition="0"),
        sample(lag_metric, 300, 6, topic="t", partition="1"),
    ]
    for database in (names.MART_DATABASE, "other"):
        rows += [
            sample(fetched_metric, 0, 1000, datname=database),
            sample(fetched_metric, 60, 1120, datname=database),
        ]
    assert_rows_equal(
        ask(telemetry.refresh_infrastructure_dashboard, metric_samples=rows),
        [
            (lag_metric, "consumergroup=,topic=t", 41, 210 / 41, 10.0, 6.0),
            (fetched_metric, "datname=aggregates", 1, 2.0, 2.0, 2.0),
        ],
    )
