"""Helpers for starting checkpointed micro-batch jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewtide.sources.warehouse import Warehouse


def get_stream_checkpoint_dir(warehouse: Warehouse, job_name: str) -> str:
    """Return the directory for a job's checkpoint and any state keyed by its batch IDs."""
    return f"{warehouse.root}/streams/{job_name}"


def start(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of ``stream_df``, resuming from the checkpoint.

    With a trigger ``interval`` such as ``"1 minute"`` the job runs until stopped; without one it
    processes all available data and terminates. An interrupted batch is replayed with the same
    batch ID, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation",
        f"{get_stream_checkpoint_dir(warehouse, job_name)}/progress",
    ).start()
