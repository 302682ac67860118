"""Exact and approximate statistics from the raw request log."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    percentile_approx,
    try_divide,
    when,
)

from viewtide.functions.numbers import is_above, is_below
from viewtide.functions.times import (
    MICROS_PER_HOUR,
    seconds_between,
    truncate_timestamp,
)
from viewtide.operators.skew import (
    compute_exact_quantiles,
    compute_quantiles_from_counts,
)
from viewtide.session import materialize

# Paths that the services do not instrument.
EXCLUDED_PATHS = ("/metrics", "/health", "/docs", "/openapi.json")


class LoadThresholds(NamedTuple):
    """Thresholds that an endpoint must meet to pass a load test."""

    max_p95_ms: float = 500
    max_failure_rate: float = 0.01
    min_per_second: float = 5


class ServiceLevelObjectives(NamedTuple):
    """SLO targets and the thresholds beyond which a service is considered failed."""

    error_budget: float = 0.005
    failed_availability: float = 0.95
    p95_s: float = 0.5
    failed_p95_s: float = 1.0


def classify(requests: DataFrame) -> DataFrame:
    """Drop excluded paths, normalize ``status`` and add ``error_type`` (null on success).

    A request that raised an exception or got no response is recorded with status 500.
    """
    status = col("status")
    exception = col("exception")
    http_error_type = when(status >= 500, "server_error").when(
        status >= 400, "client_error"
    )
    return requests.filter(~col("endpoint").isin(*EXCLUDED_PATHS)).withColumns(
        {
            "error_type": coalesce(exception, http_error_type),
            "status": when(exception.isNull() & status.isNotNull(), status).otherwise(
                500
            ),
        }
    )


def load_summary(
    requests: DataFrame, thresholds: LoadThresholds = LoadThresholds()
) -> DataFrame:
    """Summarize client-side throughput, failure rate and exact latency quantiles per endpoint."""
    keys = ["job", "method", "endpoint"]
    duration_ms = col("value")
    request_count = col("size")
    is_failure = (
        col("exception").isNotNull() | col("status").isNull() | (col("status") >= 400)
    )
    # Materialize the counts per distinct duration so that the log is scanned only once.
    duration_counts = materialize(
        requests.groupBy(*keys, (col("duration_s") * 1000).alias("value")).agg(
            count("*").alias("size"),
            count_if(is_failure).alias("failures"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    totals = duration_counts.groupBy(*keys).agg(
        F.sum(request_count).alias("requests"),
        (F.sum("failures") / F.sum(request_count)).alias("failure_rate"),
        (F.sum(duration_ms * request_count) / F.sum(request_count)).alias("avg_ms"),
        F.min(duration_ms).alias("min_ms"),
        F.max(duration_ms).alias("max_ms"),
    )
    quantiles = {"median_ms": 0.5, "p90_ms": 0.9, "p95_ms": 0.95}
    elapsed_s = duration_counts.agg(
        seconds_between(F.min("first"), F.max("last"))
    ).scalar()
    summary = totals.join(
        compute_quantiles_from_counts(duration_counts, keys, quantiles), keys
    )
    passed = (
        (col("p95_ms") < thresholds.max_p95_ms)
        & (col("failure_rate") < thresholds.max_failure_rate)
        & (col("per_second") > thresholds.min_per_second).eqNullSafe(True)
    )
    return summary.withColumn("per_second", try_divide("requests", elapsed_s)).select(
        *keys,
        *(
            "requests",
            "per_second",
            "failure_rate",
            "avg_ms",
            "min_ms",
            *quantiles,
            "max_ms",
        ),
        passed.alias("passed"),
    )


def evaluate_slo_compliance(
    requests: DataFrame, objectives: ServiceLevelObjectives = ServiceLevelObjectives()
) -> DataFrame:
    """Report whether each job met, missed or failed its availability and latency SLOs per hour."""
    keys = ["job", "hour_start"]
    classified = classify(requests).withColumn(
        "hour_start", truncate_timestamp("ts", MICROS_PER_HOUR)
    )
    totals = classified.groupBy(*keys).agg(
        count("*").alias("requests"), count("error_type").alias("errors")
    )
    hourly_stats = totals.join(
        compute_exact_quantiles(classified, keys, col("duration_s"), {"p95_s": 0.95}),
        keys,
    )
    error_rate = col("errors") / col("requests")
    p95 = col("p95_s")
    availability = 1 - error_rate
    return hourly_stats.select(
        *keys,
        "requests",
        "errors",
        availability.alias("availability"),
        (error_rate / objectives.error_budget).alias("budget_used"),
        p95,
        _slo_status(
            is_above(availability, 1 - objectives.error_budget),
            is_below(availability, objectives.failed_availability),
        ).alias("availability_verdict"),
        _slo_status(
            is_below(p95, objectives.p95_s), is_above(p95, objectives.failed_p95_s)
        ).alias("latency_verdict"),
    )


def estimate_latency_percentiles(
    requests: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate hourly latency percentiles per endpoint.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    estimates = percentile_approx("duration_s", list(quantiles.values()), accuracy)
    hour_start = truncate_timestamp("ts", MICROS_PER_HOUR).alias("hour_start")
    return (
        classify(requests)
        .groupBy("job", "endpoint", hour_start)
        .agg(
            count("*").alias("requests"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _slo_status(is_met: Column, is_failed: Column) -> Column:
    return when(is_met, "met").when(is_failed, "failed").otherwise("missed")
