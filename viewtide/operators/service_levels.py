"""Throughput, error, latency and lag metrics and service-level checks, computed from scraped samples."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bround,
    col,
    collect_list,
    count_if,
    desc,
    isnan,
    isnotnull,
    least,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from viewtide import metric_names as names
from viewtide.functions.histograms import bucket, bucket_quantile
from viewtide.functions.labels import label, label_columns, label_set
from viewtide.functions.numbers import ThresholdBands, is_below
from viewtide.operators.series import (
    ALL_TIME,
    LONG_RANGE_S,
    SHORT_RANGE_S,
    Period,
    compute_counter_rates,
    instant_values,
    series_selector,
    sum_by,
    ticks,
    metric_value,
)

LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Colour thresholds for the dashboard gauges.
ERROR_RATE_BANDS = ThresholdBands("green", [(0.01, "yellow"), (0.05, "red")])
P95_BANDS = ThresholdBands("green", [(0.3, "yellow"), (0.5, "red")])
BROKER_BANDS = ThresholdBands("red", [(1, "yellow"), (2, "green")])
PARTITION_BANDS = ThresholdBands("green", [(50, "yellow"), (100, "red")])


class SliThresholds(NamedTuple):
    """Exclusive upper bounds for the service-level indicators (SLIs)."""

    p95_ms: float = 500
    error_pct: float = 1
    lag: float = 10_000


def request_rate(samples: DataFrame, range_s: int = SHORT_RANGE_S) -> DataFrame:
    """Compute requests per second by job and endpoint.

    Rates are computed before summing so that counter resets are handled correctly.
    """
    requests = samples.filter(series_selector(names.REQUESTS))
    rates = compute_counter_rates(requests, range_s, *label_columns("job", "endpoint"))
    return sum_by(rates, "job", "endpoint").select(
        "ts", "job", "endpoint", col("value").alias("per_second")
    )


def published_per_minute(samples: DataFrame) -> DataFrame:
    """Compute the number of events producers published in the minute up to each tick, by event type."""
    published = samples.filter(series_selector(names.PUBLISHED, job=names.PRODUCER_JOB))
    rates = compute_counter_rates(published, 60, *label_columns("event_type"))
    return sum_by(rates, "event_type").select(
        "ts", "event_type", (col("value") * 60).alias("events")
    )


def job_health(samples: DataFrame, range_s: int = LONG_RANGE_S) -> DataFrame:
    """Compute each job's ``requests`` rate, ``error_rate`` and latency ``buckets`` in one pass.

    An error series only exists after the first error, so a job without one has an error rate of 0.
    The error rate is null while the job has no traffic.
    """
    counters = samples.filter(
        series_selector(names.REQUESTS, names.ERRORS, names.REQUEST_DURATION.bucket)
    )
    tags = (*label_columns("job"), label("le").try_cast("double").alias("bound"))
    upper_bound = col("bound")
    bucket_rate = col("observed")
    summed_rates = (
        compute_counter_rates(counters, range_s, *tags)
        .groupBy("ts", "job", upper_bound)
        .agg(
            F.sum(metric_value(names.REQUESTS)).alias("requests"),
            F.sum(metric_value(names.ERRORS)).alias("errors"),
            F.sum(metric_value(names.REQUEST_DURATION.bucket)).alias("observed"),
        )
    )
    valid_bucket = when(
        ~isnan(upper_bound) & isnotnull(upper_bound + bucket_rate),
        bucket(upper_bound, bucket_rate),
    )
    return summed_rates.groupBy("ts", "job").agg(
        F.sum("requests").alias("requests"),
        try_divide(zeroifnull(F.sum("errors")), F.sum("requests")).alias("error_rate"),
        sort_array(collect_list(valid_bucket)).alias("buckets"),
    )


def error_rate(samples: DataFrame, range_s: int = LONG_RANGE_S) -> DataFrame:
    """Compute each job's error-to-request ratio and availability; both are null without traffic."""
    health = job_health(
        samples.filter(series_selector(names.REQUESTS, names.ERRORS)), range_s
    )
    return health.filter(col("requests").isNotNull()).select(
        "ts", "job", "error_rate", (1 - col("error_rate")).alias("availability")
    )


def compute_error_share_by_type(
    samples: DataFrame, range_s: int = SHORT_RANGE_S
) -> DataFrame:
    """Compute each error type's share of its job's total requests."""
    counters = samples.filter(series_selector(names.REQUESTS, names.ERRORS))
    rates = compute_counter_rates(
        counters, range_s, *label_columns("job", "error_type")
    )
    rates_by_type = rates.groupBy("ts", "job", "error_type").agg(
        F.sum(metric_value(names.REQUESTS)).alias("requests"),
        F.sum(metric_value(names.ERRORS)).alias("errors"),
    )
    rates_by_type = rates_by_type.withColumn(
        "requests", F.sum("requests").over(Window.partitionBy("ts", "job"))
    )
    return rates_by_type.filter(
        col("errors").isNotNull() & col("requests").isNotNull()
    ).select("ts", "job", "error_type", try_divide("errors", "requests").alias("share"))


def compute_latency_quantiles(
    samples: DataFrame,
    quantiles: Mapping[str, float] = LATENCY_QUANTILES,
    range_s: int = LONG_RANGE_S,
) -> DataFrame:
    """Compute each job's latency quantiles in seconds from its histogram bucket rates."""
    health = job_health(
        samples.filter(series_selector(names.REQUEST_DURATION.bucket)), range_s
    )
    return health.filter(size("buckets") > 0).select(
        "ts",
        "job",
        *(
            bucket_quantile(col("buckets"), q).alias(name)
            for name, q in quantiles.items()
        ),
    )


def compute_consumer_lag(samples: DataFrame) -> DataFrame:
    """Compute lag per consumer group and topic, summed over partitions."""
    lag_samples = samples.filter(series_selector(names.CONSUMER_LAG))
    values = instant_values(lag_samples, *label_columns("consumergroup", "topic"))
    return sum_by(values, "consumergroup", "topic").withColumnRenamed("value", "lag")


def build_gauge_series(samples: DataFrame, *metrics: str) -> DataFrame:
    """Align the given gauge metrics to ticks in one pass.

    Lag is summed per consumer group and topic, and partition counts are summed into one total.
    Other series are not aggregated.
    """
    metric = col("metric")
    lag_labels = {name: label(name) for name in ("consumergroup", "topic")}
    group_labels = when(metric == names.CONSUMER_LAG, label_set(**lag_labels))
    group_labels = group_labels.when(metric == names.TOPIC_PARTITIONS, "{}").otherwise(
        col("labels")
    )
    values = instant_values(
        samples.filter(series_selector(*metrics)), group_labels.alias("line")
    )
    gauges = sum_by(values, "metric", "line")
    return gauges.select(metric, col("line").alias("labels"), "ts", "value")


def compute_broker_status(samples: DataFrame) -> DataFrame:
    """Return the broker count per series and the total partition count, each with its colour band."""
    value = col("value")
    is_broker_metric = col("metric") == names.BROKERS
    band = when(is_broker_metric, BROKER_BANDS.of(value)).otherwise(
        PARTITION_BANDS.of(value)
    )
    gauge_name = when(is_broker_metric, "brokers").otherwise("partitions")
    gauges = build_gauge_series(samples, names.BROKERS, names.TOPIC_PARTITIONS)
    return gauges.select(
        gauge_name.alias("gauge"), "labels", "ts", value, band.alias("band")
    )


def sli_checks(
    samples: DataFrame,
    period: Period = ALL_TIME,
    limits: SliThresholds = SliThresholds(),
) -> DataFrame:
    """Evaluate the producer's latency, error, lag and liveness checks at every tick of a period.

    Missing latency, error and lag values default to 0 and pass; a producer with no data is down.
    """
    health = period.evaluate(
        job_health, samples.filter(label("job") == names.PRODUCER_JOB)
    )
    gauges = period.evaluate(
        instant_values,
        samples.filter(
            series_selector(names.UP, job=names.PRODUCER_JOB)
            | series_selector(
                names.CONSUMER_LAG, consumergroup=names.INGEST_CONSUMER_GROUP
            )
        ),
    )
    indicators = (
        health.select(
            "ts", "error_rate", bucket_quantile(col("buckets"), 0.95).alias("p95")
        ),
        gauges.groupBy("ts").agg(
            F.sum(metric_value(names.CONSUMER_LAG)).alias("lag"),
            count_if(metric_value(names.UP) == 1).alias("targets_up"),
        ),
    )
    report = ticks(samples, period)
    for indicator in indicators:
        report = report.join(indicator, "ts", "left")
    p95_ms = col("p95") * 1000
    error_pct = col("error_rate") * 100
    lag = col("lag")
    checks = {
        "latency_ok": is_below(p95_ms, limits.p95_ms),
        "errors_ok": is_below(error_pct, limits.error_pct),
        "lag_ok": is_below(lag, limits.lag),
        "producer_up": col("targets_up") > 0,
    }
    return report.fillna(0).select(
        "ts",
        p95_ms.alias("p95_ms"),
        error_pct.alias("error_pct"),
        lag,
        *(check.alias(name) for name, check in checks.items()),
        least(*checks.values()).alias("passed"),
    )


def sli_verdict(checks: DataFrame) -> DataFrame:
    """Return the latest row of ``sli_checks``, rounded for display, with the failed check names."""
    failed_checks = [
        when(~col(name), name)
        for name in ("latency_ok", "errors_ok", "lag_ok", "producer_up")
    ]
    return (
        checks.orderBy(desc("ts"))
        .limit(1)
        .withColumns(
            {
                "p95_ms": bround("p95_ms", 2),
                "error_pct": bround("error_pct", 4),
                "failed_checks": array_compact(array(*failed_checks)),
            }
        )
    )
