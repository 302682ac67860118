"""SparkSession configuration and session-level helpers shared across jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, zeroifnull

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single micro-batch uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds artifacts to a session, so streams can share generated classes with other jobs.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, small memory pages, small tasks and driver-side file listing are faster.
LOCAL_SPARK_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.buffer.pageSize": "2m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Rows a task can sort or aggregate in a few hundred MB, and the minimum worth the task overhead.
ROWS_PER_TASK = 250_000
MIN_ROWS_PER_TASK = 10_000
# Target bytes of uncompressed string data sorted per task, regardless of row count.
TEXT_BYTES_PER_TASK = 64_000_000


def build_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``cores`` local threads, or on the spark-submit master."""
    builder = SparkSession.builder.appName("viewtide").config(map=SPARK_CONF)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(map=LOCAL_SPARK_CONF)
        builder = builder.config("spark.sql.shuffle.partitions", str(cores))
    return builder.config(map=settings or {}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on first use.

    ``spark.checkpoint.dir`` is required except in local mode, which defaults to a temp directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="viewtide-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def estimate_num_tasks(
    spark: SparkSession, size: int, rows_per_task: int | None = None
) -> int:
    """Return a task count for ``size`` rows that bounds rows per task and keeps cores busy.

    Spark sizes tasks by compressed bytes, which underestimates memory use when rows repeat long
    strings, such as the labels of metric samples.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, size // MIN_ROWS_PER_TASK)
    return max(math.ceil(size / (rows_per_task or ROWS_PER_TASK)), parallelism, 1)


class SizeStats(NamedTuple):
    """The row count of a dataset and the uncompressed size of its string columns in bytes."""

    rows: int
    text_bytes: int

    def tasks(self, spark: SparkSession, rows_per_task: int | None = None) -> int:
        """Return a task count that bounds both rows and string bytes per task."""
        tasks_by_bytes = math.ceil(self.text_bytes / TEXT_BYTES_PER_TASK)
        return max(estimate_num_tasks(spark, self.rows, rows_per_task), tasks_by_bytes)


def row_text_bytes(*texts: str) -> Column:
    """Return the total byte length of the string columns ``texts`` for each row."""
    return sum(zeroifnull(octet_length(name)).cast("long") for name in texts)


def size_aggregates(*texts: str) -> list[Column]:
    """Return the aggregate expressions for ``SizeStats`` over the string columns ``texts``."""
    return [count("*"), zeroifnull(F.sum(row_text_bytes(*texts)))]


def materialize(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as Parquet to truncate lineage and give Spark accurate size statistics."""
    spark = rows.sparkSession
    path = make_temp_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, which Spark cleans up after use."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
