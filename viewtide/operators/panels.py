"""Product dashboard panels, built from daily aggregates rather than raw events."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bround,
    col,
    concat,
    desc,
    format_string,
    lit,
    regexp_replace,
    row_number,
    timestamp_seconds,
    unix_date,
    when,
)

from viewtide.operators.daily import TOP_MOVIES_LIMIT
from viewtide.operators.retention import DAY_NUMBERS

HEATMAP_COHORTS = 30


def get_latest_days(df: DataFrame, date_col: str, num_days: int) -> DataFrame:
    """Return the latest ``num_days`` rows of a table with one row per date, newest first."""
    return df.orderBy(desc(date_col)).limit(num_days)


def build_metric_series(daily_aggregate: DataFrame, *metrics: str) -> DataFrame:
    """Unpivot the metric columns of a daily aggregate into time series, one ``panel`` each."""
    value_columns = [col(metric).cast("double").alias(metric) for metric in metrics]
    points = daily_aggregate.select(*_date_axis_columns("metric_date"), *value_columns)
    return points.unpivot(["item", "time"], list(metrics), "panel", "value")


def build_retention_series(
    retention: DataFrame, day_numbers: Collection[int] = (1, 7)
) -> DataFrame:
    """Build retention time series by cohort date, one ``panel`` per day number."""
    return retention.filter(col("day_number").isin(*day_numbers)).select(
        *_date_axis_columns("cohort_date"),
        format_string("retention_d%d", "day_number").alias("panel"),
        col("retention_rate").alias("value"),
    )


def build_retention_heatmap(
    retention: DataFrame, num_cohorts: int = HEATMAP_COHORTS
) -> DataFrame:
    """Pivot the latest cohorts into a grid of percentages such as ``100%`` and ``66.7%``."""
    percent = bround(col("retention_rate").cast("decimal(5,4)") * 100, 1).cast("string")
    cell_text = concat(regexp_replace(percent, r"\.0$", ""), lit("%"))
    day_columns = {
        f"day_{day}": F.max(when(col("day_number") == day, cell_text))
        for day in DAY_NUMBERS
    }
    pivoted = retention.groupBy("cohort_date").agg(
        *(column.alias(name) for name, column in day_columns.items())
    )
    return get_latest_days(pivoted, "cohort_date", num_cohorts).select(
        col("cohort_date").cast("string").alias("cohort"), *day_columns
    )


def compute_device_share(devices: DataFrame) -> DataFrame:
    """Compute each device type's event count across all days and its percentage of the total."""
    totals = devices.groupBy("device_type").agg(
        F.sum("event_count").alias("event_count")
    )
    grand_total = totals.agg(F.sum("event_count")).scalar()
    return totals.withColumn("percent", col("event_count") * 100.0 / grand_total)


def rank_movies_overall(
    top_movies: DataFrame, top_n: int = TOP_MOVIES_LIMIT
) -> DataFrame:
    """Rank the top movies by total views, counting only the days they appear in ``top_movies``."""
    sort_order = (desc("total_views"), asc("movie_id"))
    totals = top_movies.groupBy("movie_id").agg(
        F.sum("view_count").alias("total_views")
    )
    top_totals = totals.orderBy(*sort_order).limit(top_n)
    rank = row_number().over(Window.orderBy(*sort_order))
    return top_totals.select(rank.alias("rank"), "movie_id", "total_views")


def build_category_panel(
    df: DataFrame, panel: str, item_col: str, value_col: str
) -> DataFrame:
    """Build a bar or pie panel with the time series schema and a null ``time``."""
    return df.select(
        col(item_col).alias("item"),
        lit(None).cast("timestamp").alias("time"),
        lit(panel).alias("panel"),
        col(value_col).cast("double").alias("value"),
    )


def _date_axis_columns(date_col: str) -> list[Column]:
    midnight_utc = timestamp_seconds(unix_date(date_col).cast("long") * 86_400)
    return [col(date_col).cast("string").alias("item"), midnight_utc.alias("time")]
