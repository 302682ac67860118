"""Helpers for label sets, which are serialised as canonical JSON so equal sets compare equal."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    get_json_object,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
)


def label(name: str) -> Column:
    """Extract a label from the ``labels`` column, defaulting to the empty string if missing."""
    return coalesce(get_json_object("labels", f"$['{name}']"), lit(""))


def label_columns(*names: str) -> list[Column]:
    """Extract each of the given labels as a column of the same name."""
    return [label(name).alias(name) for name in names]


def label_set(*columns: str, **labels: Column) -> Column:
    """Build a JSON label set from columns and named expressions, omitting null values."""
    labels.update({name: col(name) for name in columns})
    fields = [labels[name].cast("string").alias(name) for name in sorted(labels)]
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


def format_series_name() -> Column:
    """Format the ``labels`` column as comma-separated ``name=value`` pairs, sorted by name."""
    entries = sort_array(map_entries(from_json("labels", "map<string,string>")))
    pairs = transform(entries, lambda entry: concat(entry.key, lit("="), entry.value))
    return array_join(pairs, ",").alias("series")
