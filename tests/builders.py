"""Builders for test rows and tables. All users, titles and hosts are synthetic."""

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from viewtide.schemas import INPUT_SCHEMAS, STARTED

ORIGIN = datetime(2026, 1, 1, tzinfo=UTC)
DEFAULT_BODY = {
    "user_id": "u",
    "movie_id": "m",
    "event_type": STARTED,
    "device_type": "TV",
    "session_id": "s",
}
_id_counter = itertools.count()


def day(offset: int) -> date:
    return ORIGIN.date() + timedelta(offset)


def at(seconds: float = 0, days: int = 0) -> datetime:
    return ORIGIN + timedelta(days, seconds)


def make_event(user_id="u", event_type=STARTED, on=0, second=0, **overrides) -> dict:
    """Build a stored event row for day offset ``on``, with a unique id unless one is given."""
    return {
        "event_id": f"e{next(_id_counter)}",
        "user_id": user_id,
        "movie_id": "m",
        "event_type": event_type,
        "event_ts": at(second, on),
        "event_date": day(on),
        "device_type": "TV",
        "session_id": "s",
        "progress_seconds": 0,
        "inserted_at": at(second, on),
    } | overrides


def amended(row: dict, **overrides) -> dict:
    """Return a new version of a stored event, inserted one second later."""
    return row | {"inserted_at": row["inserted_at"] + timedelta(seconds=1)} | overrides


def serialize_labels(**labels: str) -> str:
    return json.dumps(labels, sort_keys=True, separators=(",", ":"))


def sample(metric: str, second: float, value: float, **labels: str) -> dict:
    return {
        "metric": metric,
        "labels": serialize_labels(**labels),
        "ts": at(second),
        "value": value,
    }


def make_request(second: float, **overrides) -> dict:
    return {
        "ts": at(second),
        "job": "producer",
        "instance": "p0",
        "method": "POST",
        "endpoint": "/events",
        "status": 202,
        "exception": None,
        "duration_s": 0.02,
    } | overrides


def make_mart_row(on: int, metric_name: str, value) -> dict:
    return {
        "id": next(_id_counter),
        "metric_date": day(on),
        "metric_name": metric_name,
        "metric_value": json.dumps({"value": value}),
        "computed_at": at(days=on + 1),
    }


def table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``table_name``."""
    return spark.createDataFrame(table(table_name, rows), INPUT_SCHEMAS[table_name])


def deliver(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append ``rows`` as a new Parquet file to the input table ``table_name`` in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table(table_name, rows), table_dir / f"{next(_id_counter):08d}.parquet"
    )


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
