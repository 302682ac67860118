"""Bulk loads that write directly to the fact table, bypassing the stream."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from viewtide.operators.synthetic import generate_synthetic_events
from viewtide.schemas import HISTORY_EVENTS_SCHEMA
from viewtide.session import run_concurrently
from viewtide.sources.warehouse import Warehouse

HISTORY, SYNTHETIC = "history", "synthetic"
SYNTHETIC_EVENT_COUNT = 120_000


def load_history(
    warehouse: Warehouse, history: DataFrame, inserted_at: datetime
) -> None:
    """Append already normalized events, quarantining rows with a null in a required column."""
    required_columns = sorted(
        name for name in HISTORY_EVENTS_SCHEMA.names if name != "progress_seconds"
    )
    errors = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in required_columns)
    )
    valid_df = history.dropna(subset=required_columns).withColumns(
        {"inserted_at": lit(inserted_at), "source": lit(HISTORY)}
    )
    rejected_df = history.withColumn("errors", errors).filter(col("errors") != "")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.events.append(valid_df),
        lambda: warehouse.rejected_events.append(rejected_df),
    )


def load_synthetic_events(
    warehouse: Warehouse,
    reference_time: datetime,
    count: int = SYNTHETIC_EVENT_COUNT,
    seed: int = 0,
) -> None:
    """Append ``count`` uniform synthetic events, deterministic for a reference time and seed."""
    events = generate_synthetic_events(warehouse.spark, count, reference_time, seed)
    warehouse.events.append(events.withColumn("source", lit(SYNTHETIC)))
