"""Rate, latency and service-level queries over scraped metric samples and the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from viewtide import metric_names as names
from viewtide.functions.labels import format_series_name
from viewtide.operators import instruments, intake, requests, series, service_levels
from viewtide.operators.series import (
    LONG_RANGE_S,
    SERIES_KEY,
    SHORT_RANGE_S,
    series_selector,
)
from viewtide.plans import dashboards, monitoring
from viewtide.sources.inputs import read_input
from viewtide.sources.warehouse import Warehouse


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the samples for producer liveness, ingest consumer lag and mart rows fetched."""
    series_filter = (
        series_selector(names.UP, job=names.PRODUCER_JOB)
        | series_selector(names.CONSUMER_LAG, consumergroup=names.INGEST_CONSUMER_GROUP)
        | series_selector(
            names.MART_ROWS_FETCHED, job=names.MART_JOB, datname=names.MART_DATABASE
        )
    )
    samples = series.clean_samples(
        _read_metric_samples(spark, data_dir).filter(series_filter)
    )
    return samples.select("metric", format_series_name(), "ts", "value")


def instant_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sample per series at each tick, within a five-minute lookback window."""
    values = series.instant_values(
        _read_metric_samples(spark, data_dir), format_series_name()
    )
    return values.select("metric", "series", "ts", "sample_ts", "value")


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum, sum and last value of each series."""
    stats = series.compute_legend_stats(
        series.clean_samples(_read_metric_samples(spark, data_dir)), SERIES_KEY
    )
    return stats.select(
        "metric",
        format_series_name(),
        col("points").alias("samples"),
        *("mean_value", "max_value", "sum_value", "last_ts", "last_value"),
    )


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-minute rate and increase of each counter."""
    metric = col("metric")
    is_counter = metric.isin(*names.DATABASE_COUNTERS)
    for suffix in names.COUNTER_SUFFIXES:
        is_counter |= metric.endswith(suffix)
    counters = _read_metric_samples(spark, data_dir).filter(is_counter)
    rates = series.compute_counter_rates(counters, SHORT_RANGE_S, format_series_name())
    rate = col("value")
    return rates.select(
        metric,
        "series",
        "ts",
        rate.alias("rate"),
        (rate * SHORT_RANGE_S).alias("increase"),
    )


def series_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean request latency per label set as ``rate(sum) / rate(count)``."""
    sum_metric = names.REQUEST_DURATION.sum
    count_metric = names.REQUEST_DURATION.count
    samples = _read_metric_samples(spark, data_dir).filter(
        series_selector(sum_metric, count_metric)
    )
    mean_latency = series.compute_series_ratio(
        series.compute_counter_rates(samples, LONG_RANGE_S), sum_metric, count_metric
    )
    return mean_latency.select(
        format_series_name(), "ts", col("value").alias("mean_seconds")
    )


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by job and endpoint."""
    return service_levels.request_rate(_read_metric_samples(spark, data_dir))


def published_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute events published per minute by event type."""
    return service_levels.published_per_minute(_read_metric_samples(spark, data_dir))


def error_rate_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's five-minute error rate, availability and threshold band."""
    rates = service_levels.error_rate(_read_metric_samples(spark, data_dir))
    return rates.withColumn(
        "band", service_levels.ERROR_RATE_BANDS.of(col("error_rate"))
    )


def error_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-minute error rate by job and error type."""
    return service_levels.compute_error_share_by_type(
        _read_metric_samples(spark, data_dir)
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's p50, p95 and p99 latency, with the threshold band for p95."""
    quantiles = service_levels.compute_latency_quantiles(
        _read_metric_samples(spark, data_dir)
    )
    return quantiles.withColumn("band", service_levels.P95_BANDS.of(col("p95")))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag per consumer group and topic at each tick."""
    return service_levels.compute_consumer_lag(_read_metric_samples(spark, data_dir))


def broker_status_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return broker and partition counts at each tick, with their threshold bands."""
    status = service_levels.compute_broker_status(_read_metric_samples(spark, data_dir))
    return status.select("gauge", format_series_name(), "ts", "value", "band")


def sli_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the four SLI checks at each tick, and write the last tick's results as JSON."""
    samples = _read_metric_samples(spark, data_dir)
    checks, _ = monitoring.report_service_levels(Warehouse.scratch(spark), samples)
    return checks


def refresh_service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service dashboard data point with its threshold band and series legend stats."""
    samples = _read_metric_samples(spark, data_dir)
    points = dashboards.refresh_service_dashboard(Warehouse.scratch(spark), samples)
    return points.select(
        "panel",
        format_series_name(),
        *("ts", "value", "band", "mean_value", "max_value", "sum_value", "last_value"),
    )


def refresh_infrastructure_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the broker and database time series, and return the legend stats for each series."""
    samples = _read_metric_samples(spark, data_dir)
    legend_stats = dashboards.refresh_infrastructure_dashboard(
        Warehouse.scratch(spark), samples
    )
    return legend_stats.select(
        "metric",
        format_series_name(),
        col("points").alias("ticks"),
        *("mean_value", "max_value", "last_value"),
    )


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by job, method, endpoint, recorded status and error type."""
    classified = requests.classify(_read_request_log(spark, data_dir)).fillna(
        "", "error_type"
    )
    return classified.groupBy("job", "method", "endpoint", "status", "error_type").agg(
        count("*").alias("requests")
    )


def instrument_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counter and histogram samples derived from the request log, and read them back."""
    warehouse = Warehouse.scratch(spark)
    monitoring.instrument_requests(warehouse, _read_request_log(spark, data_dir))
    return instruments.flatten_labels(
        warehouse.samples.read(), *instruments.REQUEST_LABELS
    )


def aggregation_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly cumulative run counts and the run duration histogram for the daily job."""
    runs = read_input(spark, data_dir, "aggregation_runs")
    return instruments.flatten_labels(instruments.build_run_samples(runs))


def published_event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly cumulative counts of events that passed intake validation, by event type."""
    events = intake.accepted(
        intake.validate_payload_fields(read_input(spark, data_dir, "intake_payloads"))
    )
    return instruments.flatten_labels(
        instruments.build_published_event_samples(events, step_s=3600)
    )


def request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check throughput, failures and latency per endpoint against the load thresholds.

    The report is also written as JSON.
    """
    return monitoring.report_load(
        Warehouse.scratch(spark), _read_request_log(spark, data_dir)
    )


def slo_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each job's hourly availability and p95 latency against the SLOs."""
    return requests.evaluate_slo_compliance(_read_request_log(spark, data_dir))


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "metric_samples")


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "request_log")
