"""Readers for events delivered as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from viewtide.operators.skew import with_chunked_row_number
from viewtide.sources.inputs import FILES_PER_BATCH

LINE_COLUMNS = (
    "value AS body",
    "_metadata.file_modification_time AS received_at",
    "_metadata.file_path AS file",
    "_metadata.file_block_start AS split",
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as one row per line, with source file metadata."""
    return spark.read.text(path).selectExpr(*LINE_COLUMNS)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines with source file metadata as new files arrive under ``path``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).selectExpr(*LINE_COLUMNS)


def lines_to_payloads(lines_df: DataFrame) -> DataFrame:
    """Convert lines to intake payloads, with the file modification time as ``received_at``.

    ``lines_df`` must still be in read order. A payload is keyed by ``file`` and line number
    (``payload_id``). The key is independent of how Spark splits the file, so re-reading a file
    yields the same payloads.
    """
    indexed_df = lines_df.withColumn("read_order", monotonically_increasing_id())
    numbered_df = with_chunked_row_number(
        indexed_df, ["file"], ["read_order"], [col("split")], "line"
    )
    return numbered_df.select(
        "file", col("line").alias("payload_id"), "received_at", "body"
    )
