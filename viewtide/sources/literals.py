"""Conversions between DataFrames and the small driver-side values that control a job."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def periods_of(rows: DataFrame, period: Column | str) -> list:
    """Collect the sorted distinct days or hours in ``rows``. The time range bounds their count."""
    return sorted(row[0] for row in rows.select(period).distinct().collect())


def get_max_timestamp(rows: DataFrame, column: str) -> datetime | None:
    """Return the maximum timestamp in ``column`` in UTC, or None if there are no values."""
    micros = rows.agg(unix_micros(F.max(column))).first()[0]
    return None if micros is None else EPOCH + timedelta(microseconds=micros)
