"""Compute the product, service and infrastructure dashboards, each in a single run."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from viewtide import metric_names as names
from viewtide.functions.histograms import bucket_quantile
from viewtide.functions.labels import label, label_columns, label_set
from viewtide.operators import panels, service_levels
from viewtide.operators.retention import DAY_NUMBERS
from viewtide.operators.series import (
    ALL_TIME,
    SERIES_KEY,
    SHORT_RANGE_S,
    Period,
    compute_counter_rates,
    compute_legend_stats,
    series_selector,
    sum_by,
    metric_value,
)
from viewtide.sources.warehouse import Warehouse

GAUGES = (
    names.BROKERS,
    names.TOPIC_PARTITIONS,
    names.CONSUMER_LAG,
    names.MART_CONNECTIONS,
    names.CLICKHOUSE_MEMORY,
    names.CLICKHOUSE_QUERIES,
)


def product_panels(warehouse: Warehouse) -> DataFrame:
    """Build all product dashboard panels using only the aggregate tables."""
    top_movies = panels.rank_movies_overall(warehouse.top_movies.read())
    devices = panels.compute_device_share(warehouse.devices.read())
    return _union_all(
        panels.build_metric_series(warehouse.active_users.read(), "dau"),
        panels.build_metric_series(warehouse.conversion.read(), "conversion_rate"),
        panels.build_metric_series(
            warehouse.watch_time.read().withColumnRenamed(
                "avg_seconds", "avg_watch_seconds"
            ),
            "avg_watch_seconds",
        ),
        panels.build_retention_series(warehouse.retention.read(), DAY_NUMBERS),
        panels.build_category_panel(
            top_movies, "top_movies", "movie_id", "total_views"
        ),
        panels.build_category_panel(devices, "devices", "device_type", "event_count"),
    ).select("panel", "item", "time", "value")


def refresh_service_dashboard(
    warehouse: Warehouse, samples: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Write each service panel's time series and return the points with legend statistics."""
    series = _union_all(
        *(
            period.evaluate(builder, samples)
            for builder in (_build_traffic_series, _build_health_series)
        )
    )
    points = warehouse.publish_report("service_lines", series.dropna(subset="value"))
    panel, value = col("metric"), col("value")
    band = when(panel == "producer_p95", service_levels.P95_BANDS.of(value)).when(
        panel == "producer_error_rate", service_levels.ERROR_RATE_BANDS.of(value)
    )
    legend_stats = compute_legend_stats(points, SERIES_KEY).drop("points", "last_ts")
    enriched_df = points.withColumn("band", band).join(legend_stats, SERIES_KEY)
    return enriched_df.withColumnRenamed("metric", "panel")


def refresh_infrastructure_dashboard(
    warehouse: Warehouse, samples: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Write the broker and database time series and return legend statistics per series."""
    counter_filter = series_selector(names.CLICKHOUSE_ROWS_INSERTED) | series_selector(
        names.MART_ROWS_FETCHED, names.MART_ROWS_INSERTED, datname=names.MART_DATABASE
    )

    def build_series(period_samples: DataFrame) -> DataFrame:
        rates = compute_counter_rates(
            period_samples.filter(counter_filter), SHORT_RANGE_S
        )
        return _union_all(
            service_levels.build_gauge_series(period_samples, *GAUGES), rates
        )

    points = warehouse.publish_report(
        "infrastructure_lines", period.evaluate(build_series, samples)
    )
    return compute_legend_stats(points, SERIES_KEY)


def _build_traffic_series(samples: DataFrame) -> DataFrame:
    """Build the three traffic panels over a one-minute window in one pass over their counters."""
    metric, value = col("metric"), col("value")

    def select_by_metric(requests: Column, errors: Column, published: Column) -> Column:
        case_expr = when(metric == names.REQUESTS, requests).when(
            metric == names.ERRORS, errors
        )
        return case_expr.otherwise(published)

    def select_labels(*label_names: str) -> Column:
        return label_set(**{name: label(name) for name in label_names})

    published_filter = series_selector(names.PUBLISHED, job=names.PRODUCER_JOB)
    counters = samples.filter(
        series_selector(names.REQUESTS, names.ERRORS) | published_filter
    )
    series_labels = select_by_metric(
        select_labels("job", "endpoint"),
        select_labels("job", "error_type"),
        select_labels("event_type"),
    )
    rates = compute_counter_rates(
        counters, SHORT_RANGE_S, *label_columns("job"), series_labels.alias("line")
    )
    job_request_rate = F.sum(metric_value(names.REQUESTS)).over(
        Window.partitionBy("ts", "job")
    )
    panel = select_by_metric(
        *map(lit, ("request_rate", "error_share", "published_per_minute"))
    )
    panel_value = select_by_metric(
        value, try_divide(value, job_request_rate), value * 60
    )
    point = _panel_sample(panel, col("line"), panel_value).alias("point")
    return (
        sum_by(rates, "metric", "job", "line")
        .select("ts", point)
        .select("ts", "point.*")
    )


def _build_health_series(samples: DataFrame) -> DataFrame:
    """Build the latency panel and both producer gauges over a five-minute window in one pass."""
    quantiles = service_levels.LATENCY_QUANTILES
    is_producer = col("job") == names.PRODUCER_JOB
    health_df = service_levels.job_health(samples).withColumns(
        {name: bucket_quantile(col("buckets"), q) for name, q in quantiles.items()}
    )
    return health_df.select(
        "ts",
        inline(
            array(
                *(
                    _panel_sample("latency", label_set("job", quantile=lit(q)), col(q))
                    for q in quantiles
                ),
                _panel_sample(
                    "producer_p95", label_set("job"), when(is_producer, col("p95"))
                ),
                _panel_sample(
                    "producer_error_rate",
                    label_set("job"),
                    when(is_producer, col("error_rate")),
                ),
            )
        ),
    )


def _panel_sample(panel: Column | str, labels: Column, value: Column) -> Column:
    """Build a ``(metric, labels, value)`` sample struct for one panel data point."""
    return struct(
        lit(panel).alias("metric"), labels.alias("labels"), value.alias("value")
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
