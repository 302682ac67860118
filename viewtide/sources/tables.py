"""Table abstractions backed by plain Parquet on any Hadoop-compatible file system.

Each table assumes a single writer at a time. Paths are never deleted explicitly: old data is only
replaced through Spark's dynamic overwrite of the partitions that a job recomputed.
"""

import time
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DateType, StructType

from viewtide.schemas import DATE, LONG, build_schema
from viewtide.session import SizeStats, cached, size_aggregates
from viewtide.sources.literals import create_literal_df, periods_of

SMALL_TABLE_WRITERS = 8
ROWS_PER_WRITER = 1_000_000
# An append skips the shuffle if its files average at least MAX_ROWS_WITHOUT_SHUFFLE rows and no
# task has more than UNSHUFFLED_TASK_ROWS rows.
MAX_ROWS_WITHOUT_SHUFFLE = 10_000
UNSHUFFLED_TASK_ROWS = 4_000_000
# Size of the ID range that monotonically_increasing_id() reserves for each task.
IDS_PER_TASK = 2**33
JOURNAL_SCHEMA = build_schema(load_id=LONG, day=DATE, size=LONG)


def _glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    ).globStatus(path)
    return [match.getPath().toString() for match in matches or ()]


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with an explicit schema.

    Set ``small`` if each partition always fits in one file. Otherwise partitions are rebalanced
    by their runtime size, so a very large partition is written by multiple tasks.

    Highly compressible rows can exhaust task memory while their compressed size is still small.
    For such tables, list the string columns in ``split_by``; the number of write tasks is then
    derived from the row count and the uncompressed size of those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    small: bool = False
    split_by: tuple[str, ...] = ()
    compression: str | None = None

    def partitions(self) -> list:
        """Return the existing values of the first partition column, sorted."""
        partition_field = self.schema[self.partition_by[0]]
        parse = date.fromisoformat if partition_field.dataType == DateType() else int
        paths = _glob_paths(self.spark, f"{self.path}/{partition_field.name}=*")
        return sorted(parse(path.rpartition("=")[2]) for path in paths)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        if partitions is None:
            paths = _glob_paths(self.spark, self.path)
        else:
            selected = sorted(set(partitions).intersection(self.partitions()))
            paths = [
                f"{self.path}/{self.partition_by[0]}={value}" for value in selected
            ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _writer(
        self,
        df: DataFrame,
        size: SizeStats | None = None,
        counts: Mapping[int, int] | None = None,
    ) -> DataFrameWriter:
        df = _conform_to_schema(df, self.schema)
        if not self.partition_by:
            return self._unshuffled_writer(df)
        if self.small:
            df = df.repartition(SMALL_TABLE_WRITERS, *self.partition_by)
        elif self.split_by:
            size = size or SizeStats(*df.agg(*size_aggregates(*self.split_by)).first())
            num_tasks = size.tasks(self.spark, ROWS_PER_WRITER)
            split_hash = xxhash64(*self.split_by)
            if counts:
                df = df.repartitionById(
                    num_tasks, self._writer_number(num_tasks, counts, split_hash)
                )
            else:
                df = df.repartitionByRange(num_tasks, *self.partition_by, split_hash)
        else:
            df = df.hint("rebalance", *self.partition_by)
        return self._unshuffled_writer(df)

    def _writer_number(
        self, num_tasks: int, counts: Mapping[int, int], split_hash: Column
    ) -> Column:
        """Return each row's write task ID, using equal ranges by partition, then ``split_hash``.

        This is range partitioning from known row ``counts``. ``repartitionByRange`` would compute
        the input an extra time to sample the range boundaries.
        """
        min_partition = min(counts)
        row_counts = [
            counts.get(value, 0) for value in range(min_partition, max(counts) + 1)
        ]

        def lookup_by_partition(values: Iterable[int]) -> Column:
            lookup_array = expr(f"array({', '.join(f'{value}L' for value in values)})")
            return get(
                lookup_array, (col(self.partition_by[0]) - min_partition).cast("int")
            )

        offset = lookup_by_partition(accumulate(row_counts, initial=0)) + pmod(
            split_hash, lookup_by_partition(row_counts)
        )
        return (offset * num_tasks / sum(row_counts)).cast("int")

    def _unshuffled_writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer without shuffling. ``df`` must already match the table schema."""
        if self.partition_by:
            sorted_df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            writer = sorted_df.write.partitionBy(*self.partition_by)
        else:
            writer = df.write
        return (
            writer.option("compression", self.compression)
            if self.compression
            else writer
        )


class AppendOnlyTable(Table):
    """An append-only table. Readers merge versions and deduplicate, so writes can be replayed."""

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``; fail if it already exists."""
        self._writer(df).mode("errorifexists").parquet(self.path)


@dataclass(frozen=True)
class DeduplicatedLogTable(AppendOnlyTable):
    """An append-only log that drops replayed rows on read.

    ``position`` is the deduplication key: the columns that identify a row's source position.
    It defaults to all columns.
    """

    position: tuple[str, ...] | None = None

    def read(self, partitions: Collection | None = None) -> DataFrame:
        return (
            super()
            .read(partitions)
            .dropDuplicates(list(self.position or self.schema.names))
        )

    def with_replays(self) -> DataFrame:
        """Read without deduplicating, which avoids a shuffle when duplicates are harmless."""
        return super().read()


class DerivedTable(Table):
    """A table whose partitions are recomputed and overwritten; a rerun repairs a partial write.

    Dynamic partition overwrite only replaces partitions that have new rows. A partition that
    became empty is therefore overwritten with one placeholder row, null except for the partition
    value, which ``read`` filters out.
    """

    def read(self, partitions: Collection | None = None) -> DataFrame:
        required_column = next(
            name for name in self.schema.names if name not in self.partition_by
        )
        return super().read(partitions).filter(col(required_column).isNotNull())

    def replace(
        self,
        df: DataFrame,
        partitions: Collection = (),
        size: SizeStats | None = None,
        counts: Mapping[int, int] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``partitions``.

        For tables with ``split_by``, an estimated ``size`` avoids a pass to measure ``df``, and
        row ``counts`` for every value of the first partition column avoid a sampling pass.
        """
        existing_partitions = (
            set(partitions).intersection(self.partitions()) if partitions else set()
        )
        if not existing_partitions:
            self._overwrite(df, size, counts)
            return
        partition_field = self.schema[self.partition_by[0]]
        with cached(_conform_to_schema(df, self.schema)) as cached_df:
            empty_partitions = existing_partitions.difference(
                periods_of(cached_df, partition_field.name)
            )
            placeholders_df = create_literal_df(
                self.spark, zip(empty_partitions), StructType([partition_field])
            )
            self._overwrite(
                cached_df.unionByName(placeholders_df, allowMissingColumns=True), size
            )

    def _overwrite(
        self,
        df: DataFrame,
        size: SizeStats | None,
        counts: Mapping[int, int] | None = None,
    ) -> None:
        writer = self._writer(df, size, counts).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table where each write adds a full snapshot, making updates atomic.

    Readers use the latest version that has a ``_SUCCESS`` marker.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def versions(self) -> dict[int, str]:
        """Map each committed version number to its directory."""
        markers = _glob_paths(self.spark, f"{self.path}/version=*/_SUCCESS")
        paths = (marker.removesuffix("/_SUCCESS") for marker in markers)
        return {int(path.rpartition("=")[2]): path for path in paths}

    def read(self, version_paths: list[str] | None = None) -> DataFrame:
        """Read the latest snapshot, or the given directories from ``versions``."""
        if version_paths is None:
            version_paths = sorted(self.versions().values())[-1:]
        if not version_paths:
            return create_literal_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .format(self.file_format)
            .load(version_paths)
        )

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new snapshot and read it back."""
        existing_paths = _glob_paths(self.spark, f"{self.path}/version=*")
        version = 1 + max(
            (int(path.rpartition("=")[2]) for path in existing_paths), default=0
        )
        writer = _conform_to_schema(df, self.schema).write.format(self.file_format)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(f"{self.path}/version={version:010d}")
        return self.read()


class IncrementalBatch(NamedTuple):
    """The ``rows`` appended to a table up to a journal ``position``, and the affected ``days``.

    ``sizes`` maps each day to its number of new rows, or 0 where no journal count is available.
    """

    position: int
    days: list[date]
    rows: DataFrame
    sizes: dict[date, int]


class JournaledTable(AppendOnlyTable):
    """A date-partitioned log that tags each write with a ``load_id`` and journals its row counts.

    The journal entry is written after the data, so a failed write must be retried for incremental
    readers to detect it.
    """

    def append(self, df: DataFrame) -> list[date]:
        """Append ``df`` and return the affected days.

        Rows are shuffled by day only to avoid small files or oversized tasks.
        """
        load_id = time.time_ns()
        layout_df = df.select(
            col(self.partition_by[0]).alias("day"),
            spark_partition_id().alias("task"),
            (monotonically_increasing_id() % IDS_PER_TASK).alias("place"),
        )
        day_stats = (
            layout_df.groupBy("day")
            .agg(
                count("*").alias("size"),
                count_distinct("task").alias("files"),
                F.max("place").alias("last_place"),
            )
            .collect()
        )
        non_null_day_stats = [row for row in day_stats if row.day is not None]
        num_files = sum(row.files for row in non_null_day_stats)
        files_large_enough = (
            sum(row.size for row in day_stats) >= num_files * MAX_ROWS_WITHOUT_SHUFFLE
        )
        tasks_within_limit = all(
            row.last_place < UNSHUFFLED_TASK_ROWS for row in day_stats
        )
        tagged_df = df.withColumn("load_id", lit(load_id))
        if files_large_enough and tasks_within_limit:
            self._unshuffled_writer(_conform_to_schema(tagged_df, self.schema)).parquet(
                self.path, "append"
            )
        else:
            super().append(tagged_df)
        return self._note(load_id, {row.day: row.size for row in non_null_day_stats})

    def create(self, df: DataFrame) -> None:
        load_id = time.time_ns()
        super().create(df.withColumn("load_id", lit(load_id)))
        self._note(load_id, dict.fromkeys(self.partitions()))

    def position(self) -> int:
        """Return the latest journal version, or 0 if the journal is empty."""
        return max(self._journal.versions(), default=0)

    def appended_since(self, position: int) -> IncrementalBatch:
        """Return the rows appended after ``position``. Parquet statistics prune earlier loads."""
        if position == 0:
            # Read the position before listing partitions so a concurrent write is not missed.
            position, days = self.position(), self.partitions()
            return IncrementalBatch(
                position, days, self.read(days), dict.fromkeys(days, 0)
            )
        new_versions = {
            version: path
            for version, path in self._journal.versions().items()
            if version > position
        }
        if not new_versions:
            return IncrementalBatch(position, [], self.read([]), {})
        day_stats = (
            self._journal.read(list(new_versions.values()))
            .groupBy("day")
            .agg(
                zeroifnull(F.sum("size")).alias("size"),
                F.min("load_id").alias("first_load"),
            )
            .collect()
        )
        row_counts = {row.day: row.size for row in day_stats}
        df = self.read(row_counts).filter(
            col("load_id") >= min(row.first_load for row in day_stats)
        )
        return IncrementalBatch(max(new_versions), sorted(row_counts), df, row_counts)

    @property
    def _journal(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}_journal", JOURNAL_SCHEMA)

    def _note(self, load_id: int, row_counts: dict[date, int | None]) -> list[date]:
        if row_counts:
            journal_rows = [(load_id, day, size) for day, size in row_counts.items()]
            self._journal.publish(
                create_literal_df(self.spark, journal_rows, JOURNAL_SCHEMA).coalesce(1)
            )
        return sorted(row_counts)


class JournalCheckpoint:
    """The persisted state of an incremental job: a journal position and named sets of days."""

    def __init__(self, spark: SparkSession, path: str, *sets: str):
        schema = build_schema(position=LONG, **dict.fromkeys(sets, ArrayType(DATE)))
        self.table = SnapshotTable(spark, path, schema)

    def read(self) -> tuple:
        """Return the saved journal position, followed by each set of days."""
        position, *sets = self.table.read().first() or (
            0,
            *([] for _ in self.table.schema[1:]),
        )
        return position, *map(set, sets)

    def save(self, position: int, *sets: Collection[date]) -> None:
        table = self.table
        table.publish(
            create_literal_df(
                table.spark, [(position, *map(sorted, sets))], table.schema
            )
        )
