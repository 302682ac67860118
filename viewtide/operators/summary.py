"""Build a nested daily summary of all published metrics and unpivot it for the data mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from viewtide.operators.daily import fill_missing_dates

# Published names of the daily scalar metrics.
SCALAR_METRICS = (
    "dau",
    "avg_watch_seconds",
    "total_finished_views",
    "started",
    "finished",
    "conversion_rate",
    "retention_d1",
    "retention_d7",
)
# Maps each list-valued metric to the name of the date field in its entries.
LIST_METRICS = {
    "top_movies": "metric_date",
    "retention": "cohort_date",
    "device_distribution": "metric_date",
}
# Active users, watch time and conversion each store one row per day, even for days with no data.
SINGLE_ROW_TABLES = 3


def rename_totals_for_publishing(totals: DataFrame) -> DataFrame:
    """Rename the daily total columns to their published names."""
    return totals.withColumnsRenamed(
        {"avg_seconds": "avg_watch_seconds", "total_views": "total_finished_views"}
    )


def build_daily_summary(
    days: DataFrame,
    totals: DataFrame,
    top_movies: DataFrame,
    retention: DataFrame,
    devices: DataFrame,
) -> DataFrame:
    """Build one summary row per date in ``days``. Dates with no data get empty lists and zero totals."""
    summary = with_retention(
        rename_totals_for_publishing(fill_missing_dates(totals, days)), retention
    )
    summary = _with_list_column(summary, "top_movies", top_movies, col("rank"))
    summary = _with_list_column(
        summary, "device_distribution", devices, -col("event_count")
    )
    records_processed = sum(map(size, LIST_METRICS), lit(SINGLE_ROW_TABLES)).alias(
        "records_processed"
    )
    return summary.select(
        "metric_date", *SCALAR_METRICS, *LIST_METRICS, records_processed
    )


def with_retention(days: DataFrame, retention: DataFrame) -> DataFrame:
    """Add the ``retention`` list and the day-1 and day-7 retention rates for each date's cohort."""
    cohorts = retention.withColumnRenamed("cohort_date", "metric_date")
    return _with_list_column(days, "retention", cohorts, col("day_number")).withColumns(
        {f"retention_d{day}": get("retention", day)["retention_rate"] for day in (1, 7)}
    )


def metrics_long(summary: DataFrame) -> DataFrame:
    """Unpivot ``summary`` to one row per day and non-null metric, encoded as ``{"value": ...}``."""
    return unpivot_metrics_with_nulls(summary).filter(col("metric_value").isNotNull())


def unpivot_metrics_with_nulls(summary: DataFrame) -> DataFrame:
    """Like ``metrics_long``, but keep the rows whose metric value is null."""
    metric_dtypes = {
        name: dtype
        for name, dtype in summary.dtypes
        if name in (*SCALAR_METRICS, *LIST_METRICS)
    }
    wide_df = summary.select(
        "metric_date",
        *(_wrap_json_value(name, dtype) for name, dtype in metric_dtypes.items()),
    )
    return wide_df.unpivot(
        "metric_date", list(metric_dtypes), "metric_name", "metric_value"
    )


def _with_list_column(
    days: DataFrame, name: str, entries: DataFrame, sort_key: Column
) -> DataFrame:
    entry = struct(*(column for column in entries.columns if column != "metric_date"))
    sorted_entries = sort_array(
        collect_list(struct(sort_key.alias("order"), entry.alias("entry")))
    )
    daily_lists = entries.groupBy("metric_date").agg(
        sorted_entries["entry"].alias(name)
    )
    return days.join(daily_lists, "metric_date", "left").withColumn(
        name, coalesce(name, array())
    )


def _wrap_json_value(name: str, dtype: str) -> Column:
    value = col(name)
    if name in LIST_METRICS:
        metric_date = col("metric_date")
        json_value = to_json(
            transform(
                value, lambda entry: entry.withField(LIST_METRICS[name], metric_date)
            )
        )
    else:
        json_value = expr(
            f"format_number({name}, '{'0.0###' if dtype == 'double' else '0'}')"
        )
    return concat(lit('{"value":'), json_value, lit("}")).alias(name)
