"""Strictly typed accessors for JSON values stored as variants.

Spark's built-in casts coerce 5 to "5" and 1.5 to 1; these functions return null instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, try_variant_get, when


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return when(_is_number(value), try_variant_get(value, "$", "double"))


def json_integer(value: Column) -> Column:
    """Return an integral JSON number (12 or 12.0) that fits in 64 bits; otherwise return null."""
    long_value = try_variant_get(value, "$", "bigint")
    is_integral = (long_value == try_variant_get(value, "$", "double")) & (
        long_value == try_variant_get(value, "$", "decimal(38,18)")
    )
    return when(_is_number(value) & is_integral, long_value)


def _is_number(value: Column) -> Column:
    return schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
