"""Materialize intermediate tables in the shared checkpoint directory so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from viewtide.session import make_temp_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Some tables have multi-megabyte rows, so use small row groups to keep read batches small.
# Dictionary encoding is disabled: most values are distinct, so the dictionaries would be discarded.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet to truncate lineage and let Spark clean up its shuffle files."""
    return _write_and_reload(rows, make_temp_path(rows.sparkSession, "corpus"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``stored``, and delete the staging directory on exit."""
    spark = rows.sparkSession
    staging_dir = make_temp_path(spark, "corpus")
    try:
        yield _write_and_reload(rows, staging_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_reload(rows: DataFrame, staging_dir: str) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**PARQUET_OPTIONS).parquet(staging_dir)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(staging_dir)
