"""Transformations for the metric mart (one JSON value per day and metric) and its archive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    forall,
    from_json,
    isnotnull,
    isnull,
    lit,
    parse_json,
    posexplode,
    row_number,
    size,
    struct,
    to_json,
    transform,
    trunc,
    try_divide,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

from viewtide.functions.json_values import json_integer, json_number, json_string
from viewtide.functions.times import format_utc_timestamp

MART_KEY = ["metric_date", "metric_name"]

# Maps each list metric to the (item field, value field) of its entries.
LIST_METRIC_FIELDS = {
    "top_movies": ("movie_id", "view_count"),
    "device_distribution": ("device_type", "event_count"),
    "retention": ("day_number", "retention_rate"),
}


def parse_mart_value() -> Column:
    """Parse the ``value`` field of ``metric_value`` as a variant, or null if it is missing."""
    return from_json("metric_value", "value variant")["value"]


def upsert_mart_rows(mart: DataFrame, metrics: DataFrame) -> DataFrame:
    """Upsert ``metrics`` into the mart, keyed by date and metric name.

    A metric with a null value deletes its row. Updated rows keep their ``id``, and inserted rows
    get sequential ids after the current maximum.
    """
    existing_ids = mart.select(*MART_KEY, "id")
    upserts = metrics.dropna(subset="metric_value").join(existing_ids, MART_KEY, "left")
    # The unpartitioned window is safe because only a few rows are written per day.
    insert_number = count_if(isnull("id")).over(Window.orderBy(*MART_KEY))
    new_id = zeroifnull(mart.agg(F.max("id")).scalar()) + insert_number
    unchanged = mart.join(metrics, MART_KEY, "left_anti")
    return unchanged.unionByName(upserts.withColumn("id", coalesce("id", new_id)))


def unwrap_values(mart: DataFrame) -> DataFrame:
    """Flatten mart values into typed rows.

    A list of records yields one row per entry and field. Any other value yields a single row.
    """
    value, entries = col("value"), col("entries")
    parsed = mart.withColumn("value", parse_mart_value()).withColumn(
        "entries", try_variant_get(value, "$", "array<map<string,variant>>")
    )
    all_non_empty = forall(entries, lambda entry: entry.isNotNull() & (size(entry) > 0))
    is_record_list = coalesce((size(entries) > 0) & all_non_empty, lit(False))
    single_entry = array(create_map(lit(""), value))
    entry_rows = parsed.select(
        *MART_KEY,
        is_record_list.cast("int").alias("first_no"),
        posexplode(when(is_record_list, entries).otherwise(single_entry)).alias(
            "position", "entry"
        ),
    )
    field_rows = entry_rows.select("*", explode("entry").alias("field", "value"))
    return field_rows.select(
        *MART_KEY,
        (col("first_no") + col("position")).alias("entry_no"),
        "field",
        json_number(value).alias("number"),
        json_string(value).alias("text_value"),
    )


def explode_metric_items(df: DataFrame, value: Column) -> DataFrame:
    """Explode a variant ``value`` into one numeric row per scalar metric or list entry.

    ``item`` is empty for scalar metrics.
    """
    metric_name = col("metric_name")
    entry = col("entry")
    entries = when(
        metric_name.isin(*LIST_METRIC_FIELDS),
        try_variant_get(value, "$", "array<variant>"),
    )
    item, number = lit(""), json_number(entry)
    for list_metric, (item_field, value_field) in LIST_METRIC_FIELDS.items():
        item_text = try_variant_get(entry, f"$.{item_field}", "string")
        item_value = try_variant_get(entry, f"$.{value_field}", "double")
        item = when(metric_name == list_metric, item_text).otherwise(item)
        number = when(metric_name == list_metric, item_value).otherwise(number)
    exploded = df.withColumn("entry", explode(entries.otherwise(array(value))))
    return exploded.select(*MART_KEY, item.alias("item"), number.alias("value"))


def explode_archived_items(archive: DataFrame) -> DataFrame:
    """Apply ``explode_metric_items`` to archived rows."""
    return explode_metric_items(
        archive.withColumn("metric_date", col("day")), parse_json("value")
    )


def build_wide_view(mart: DataFrame) -> DataFrame:
    """Pivot three headline metrics into one row per day, with ``recency`` 1 for the latest day."""

    def pivot_metric(name: str, typed_value: Column) -> Column:
        return F.max(when(col("metric_name") == name, typed_value)).alias(name)

    value = col("value")
    daily_metrics = (
        mart.withColumn("value", parse_mart_value())
        .groupBy("metric_date")
        .agg(
            pivot_metric("dau", json_integer(value)),
            pivot_metric("avg_watch_seconds", json_number(value)),
            pivot_metric("conversion_rate", json_number(value)),
            F.max("computed_at").alias("last_computed_at"),
        )
    )
    # The unpartitioned window is safe because there is only one row per day.
    return daily_metrics.withColumn(
        "recency", row_number().over(Window.orderBy(desc("metric_date")))
    )


def to_archive_rows(mart: DataFrame) -> DataFrame:
    """Convert mart rows to the archive's four string columns plus the ``day`` partition column."""
    # Parsing as a string preserves key order and number formatting (1.0), but unquotes strings.
    raw_value = from_json("metric_value", "value string")["value"]
    value = when(
        json_string(parse_mart_value()).isNotNull(), to_json(parse_mart_value())
    ).otherwise(raw_value)
    return mart.select(
        col("metric_date").cast("string").alias("metric_date"),
        "metric_name",
        coalesce(value, lit("null")).alias("value"),
        format_utc_timestamp("computed_at").alias("computed_at"),
        col("metric_date").alias("day"),
    )


def monthly_report(archive: DataFrame) -> DataFrame:
    """Aggregate archived rows into monthly audience, conversion, watch time and retention.

    Rates are computed from monthly sums, not by averaging daily rates. Values that are not JSON
    numbers are treated as null, and a ratio uses only the days or entries that have both a
    numerator and a denominator.
    """
    value = try_parse_json("value")

    def pivot_metric(name: str, typed_value: Column) -> Column:
        return F.max(when(col("metric_name") == name, typed_value)).alias(name)

    def parse_retention_entry(entry: Column) -> Column:
        fields = ("day_number", "returned", "cohort_size")
        return struct(
            *(
                json_number(try_variant_get(entry, f"$.{name}", "variant")).alias(name)
                for name in fields
            )
        )

    def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
        has_both = numerator.isNotNull() & denominator.isNotNull()
        return try_divide(
            F.sum(when(has_both, numerator)), F.sum(when(has_both, denominator))
        )

    def retention_rate(day: int) -> Column:
        def is_valid_for_day(entry: Column) -> Column:
            return (entry.day_number == day) & isnotnull(
                entry.returned + entry.cohort_size
            )

        def sum_field(field: str) -> Column:
            values = F.filter("retention", is_valid_for_day)[field]
            return aggregate(values, lit(0.0), lambda acc, x: acc + x)

        return ratio_of_sums(sum_field("returned"), sum_field("cohort_size")).alias(
            f"retention_d{day}"
        )

    scalar_metrics = (
        "dau",
        "started",
        "finished",
        "avg_watch_seconds",
        "total_finished_views",
    )
    retention_entries = transform(
        try_variant_get(value, "$", "array<variant>"), parse_retention_entry
    )
    daily_metrics = archive.groupBy("day").agg(
        *(pivot_metric(name, json_number(value)) for name in scalar_metrics),
        pivot_metric("retention", retention_entries),
    )
    finished_views = col("total_finished_views")
    return daily_metrics.groupBy(trunc("day", "month").alias("month_start")).agg(
        count("*").cast("int").alias("days"),
        avg("dau").alias("mean_dau"),
        F.max("dau").alias("peak_dau"),
        ratio_of_sums(col("finished"), col("started")).alias("conversion_rate"),
        ratio_of_sums(col("avg_watch_seconds") * finished_views, finished_views).alias(
            "avg_watch_seconds"
        ),
        retention_rate(1),
        retention_rate(7),
    )
