"""Batch and streaming readers for the input tables, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.schemas import INPUT_SCHEMAS

FILES_PER_BATCH = 1000


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read ``<input_dir>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{input_dir}/{table}.parquet"
    )


def stream_input(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table, reading at most ``files_per_batch`` new files per micro-batch."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    # The file source requires a plain path to be a directory; a glob can also match a single file.
    path = f"{input_dir}/{{{table}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
