"""Skewed keys are split across tasks with exact results, and plans avoid extra scans and shuffles."""

import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from tests.builders import amended, at, day, make_event, make_df, make_request
from tests.compare import assert_rows_equal, collect_sorted_rows
from viewtide.operators import (
    alerts,
    graphs,
    instruments,
    lookups,
    service_levels,
    skew,
)
from viewtide.operators.series import Period
from viewtide.operators.versions import scan_events
from viewtide.plans import aggregates, condensing, maintenance
from viewtide.queries import alerting, facts, product, telemetry
from viewtide.sources.inputs import read_input


@pytest.fixture
def final_plan(configure, capsys):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) plan."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def execute_and_explain(df) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return execute_and_explain


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and lower AQE thresholds so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame in which half of the rows have key 0."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 997) AS key"
    )


def make_skewed_events(spark):
    """Build events where half of the rows are versions of one event, with the same user and date."""
    return make_skewed_df(spark, 100_000).selectExpr(
        "string(key) AS event_id",
        "string(key) AS user_id",
        "md5(string(id)) AS movie_id",
        "'LIKED' AS event_type",
        "timestamp_seconds(id) AS event_ts",
        "date_from_unix_date(int(key % 3)) AS event_date",
        "'TV' AS device_type",
        "'s' AS session_id",
        "0 AS progress_seconds",
        "timestamp_seconds(id) AS inserted_at",
    )


@pytest.mark.parametrize(
    "operator",
    [
        lookups.lookup_events,
        lambda df, keys_df: lookups.exclude_requested_keys(df, keys_df, "user_id"),
    ],
    ids=["lookup", "purge"],
)
def test_hot_key_uses_skew_join_when_requests_are_too_large_to_broadcast(
    spark, final_plan, as_if_large, operator
):
    requests_df = spark.range(500).selectExpr(
        "string(id) AS event_id", "string(id) AS user_id"
    )
    assert "skew=true" in final_plan(operator(make_skewed_events(spark), requests_df))


def test_alert_storm_at_one_tick_uses_skew_join(spark, final_plan, as_if_large):
    alerts_df = make_skewed_df(spark, 100_000).selectExpr(
        "'Down' AS alertname",
        "if(id % 3 = 0, 'critical', 'warning') AS severity",
        "to_json(named_struct('site', md5(string(id)))) AS labels",
        "timestamp_seconds(key * 15) AS ts",
        "timestamp_seconds(0) AS active_since",
        "'firing' AS state",
    )
    assert "skew=true" in final_plan(alerts.group_notifications(alerts_df))


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, warehouse, as_if_large
):
    warehouse.events.append(make_skewed_events(spark))
    assert len(warehouse.events.read([date(1970, 1, 1)]).inputFiles()) >= 8


def test_high_degree_node_uses_skew_join(spark, final_plan, as_if_large):
    edges_df = make_skewed_df(spark, 200_000).selectExpr(
        "key AS source", "id AS target", "rand(1) AS chance", "1 AS weight"
    )
    scores_df = edges_df.groupBy(col("source").alias("node")).agg(
        lit(1.0).alias("score")
    )
    assert "skew=true" in final_plan(graphs.propagate_scores(edges_df, scores_df, 0.15))


def test_year_long_sparse_series_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    requests_df = make_df(
        spark, "request_log", [make_request(0), make_request(365 * 86_400)]
    )
    increments_df = instruments.compute_request_increments(requests_df).filter(
        "metric = 'http_requests_total'"
    )
    by_partition = instruments.compute_running_totals(increments_df).groupBy(
        spark_partition_id()
    )
    tick_counts, totals = zip(
        *(row[1:] for row in by_partition.agg(count("*"), F.sum("value")).collect())
    )
    assert (sum(tick_counts), sum(totals)) == (365 * 5760 + 1, 365 * 5760 + 2)
    assert max(tick_counts) < 0.3 * sum(tick_counts)


def test_chunked_row_number_matches_window_row_number(spark):
    df = make_skewed_df(spark, 5000)
    chunk_exprs = [expr("id div 900"), expr("id div 70")]
    numbered_df = skew.with_chunked_row_number(df, ["key"], ["id"], chunk_exprs, "n")
    assert_rows_equal(
        numbered_df.select("id", "n"),
        df.selectExpr("id", "row_number() OVER (PARTITION BY key ORDER BY id)"),
    )


def test_consecutive_values_are_paired_across_chunk_boundaries(spark):
    df = make_skewed_df(spark, 5000)
    pairs_df = skew.pair_consecutive_values(
        df.union(df), ["key"], ["id"], expr("id div 70")
    )
    expected_df = df.selectExpr(
        "lag(id) OVER (PARTITION BY key ORDER BY id) AS a", "id"
    ).dropna()
    assert_rows_equal(pairs_df.selectExpr("earlier.id AS a", "later.id"), expected_df)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.normal(size=3000) * 10.0 ** rng.integers(-300, 300, 3000),
        "narrow": 1 + rng.random(3000) * 1e-9,
        "tied": rng.integers(-2, 3, 3000).astype(float),
        "single": np.array([5e-324]),
    }
    df = spark.createDataFrame(
        [(key, float(v)) for key in groups for v in groups[key]], "key string, v double"
    )
    quantiles = {"low": 0.0, "third": 1 / 3, "median": 0.5, "p99": 0.99, "high": 1.0}
    expected = [
        (key, *np.quantile(groups[key], list(quantiles.values())).tolist())
        for key in groups
    ]
    assert_rows_equal(
        skew.compute_exact_quantiles(df, ["key"], col("v"), quantiles), expected
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (product.daily_active_users, "event_date user_id"),
        (
            product.cohort_retention,
            "event_date event_id event_type inserted_at movie_id user_id",
        ),
        (telemetry.classify_requests, "endpoint exception job method status"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, final_plan, query, columns):
    read_schemas = " ".join(
        re.findall("ReadSchema: struct<(.*)>", final_plan(query(spark, sample_dir)))
    )
    assert sorted(set(re.findall(r"(\w+):", read_schemas))) == columns.split()


def test_metric_filter_is_pushed_down_to_scan(spark, sample_dir, final_plan):
    plan = final_plan(telemetry.request_rate(spark, sample_dir))
    assert "EqualTo(metric,http_requests_total)" in plan


def test_period_filter_is_pushed_down_to_every_scan(
    spark, sample_dir, capsys, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    samples_df = read_input(spark, sample_dir, "metric_samples")
    service_levels.sli_checks(samples_df, Period(at(), at(60))).explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert scans and all(
        "GreaterThanOrEqual(ts" in s and "LessThanOrEqual(ts" in s for s in scans
    )


def test_all_rules_scan_counters_once_and_gauges_once(spark, sample_dir, final_plan):
    breaches_df = alerts.all_breaches(read_input(spark, sample_dir, "metric_samples"))
    assert final_plan(breaches_df).count("FileScan") == 2


def test_cohort_retention_reads_only_partitions_in_retention_window(
    spark, warehouse, final_plan
):
    warehouse.events.append(
        make_df(
            spark,
            "movie_events",
            [make_event(f"u{offset}", on=offset) for offset in range(20)],
        )
    )
    condensing.refresh_summaries(warehouse)
    retention_df = aggregates.aggregate_from_summaries(warehouse, [day(5)]).retention
    partitions = set(
        re.findall(r"/(\w+)/event_date=([\d-]+)", " ".join(retention_df.inputFiles()))
    )
    assert partitions == {("viewer_days", str(day(offset))) for offset in range(5, 13)}
    assert "Window" not in final_plan(retention_df)


def test_compacted_partition_is_read_without_shuffle_until_updated(
    spark, warehouse, final_plan
):
    event = make_event()
    warehouse.events.append(make_df(spark, "movie_events", [event, event]))
    maintenance.compact_events(warehouse)
    warehouse.events.append(make_df(spark, "movie_events", [make_event(on=1)]))
    assert "Exchange" not in final_plan(
        warehouse.unique_events("movie_id", days=[day(0)])
    )
    assert collect_sorted_rows(warehouse.unique_events(), "event_date", "versions") == [
        (day(0), 2),
        (day(1), 1),
    ]

    warehouse.events.append(
        make_df(spark, "movie_events", [amended(event, movie_id="new")])
    )
    maintenance.compact_events(warehouse, [day(1)])
    assert warehouse.compacted_days() == {day(1)}
    assert collect_sorted_rows(warehouse.unique_events("movie_id"), "movie_id") == [
        ("m",),
        ("new",),
    ]


def test_scan_prunes_partitions(spark, warehouse, final_plan):
    warehouse.events.append(
        make_df(spark, "movie_events", [make_event(on=offset) for offset in range(3)])
    )
    plan = final_plan(scan_events(warehouse.events.read(), [day(1)], ["movie_id"]))
    assert re.search(r"PartitionFilters: \[[^\]]*= 2026-01-02", plan)
    assert len(warehouse.events.read([day(1)]).inputFiles()) == 1


@pytest.mark.parametrize(
    "query", [product.daily_summary, product.viewing_sessions, product.movie_scorecard]
)
def test_plan_branches_reuse_one_event_shuffle(spark, sample_dir, final_plan, query):
    assert final_plan(query(spark, sample_dir)).count("FileScan parquet [event_id") == 1


@pytest.mark.parametrize(
    "query",
    [
        product.device_share,
        facts.stale_days,
        telemetry.slo_compliance,
        alerting.latency_alerts,
    ],
)
def test_plans_have_no_cartesian_products_or_python_udfs(
    spark, sample_dir, final_plan, query
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", final_plan(query(spark, sample_dir))
    )
