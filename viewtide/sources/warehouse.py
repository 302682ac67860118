"""Definitions of the warehouse tables, stored under a single root directory."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType

from viewtide import schemas
from viewtide.operators.versions import current_events
from viewtide.schemas import (
    BINARY,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from viewtide.session import make_temp_path
from viewtide.sources.tables import (
    DerivedTable,
    JournaledTable,
    AppendOnlyTable,
    JournalCheckpoint,
    SnapshotTable,
    DeduplicatedLogTable,
)

# Each fact row holds the event plus its ingestion source and its position in that source.
FACTS_SCHEMA = build_schema(
    schemas.MOVIE_EVENTS_SCHEMA,
    source=STRING,
    source_partition=INT,
    source_offset=LONG,
    id_generated=BOOLEAN,
    load_id=LONG,
)
USER_DAYS_SCHEMA = build_schema(
    event_date=DATE,
    user_id=STRING,
    started=LONG,
    finished=LONG,
    total_views=LONG,
    watched=LONG,
    devices=ArrayType(build_schema(device_type=STRING, event_count=LONG)),
)
# A payload is identified by its position in the intake log, or by its file and line number.
PAYLOAD_POSITION_COLUMNS = ("payload_id", "file", "received_at")
KEYED_RECORDS_SCHEMA = build_schema(
    record_key=BINARY, record_value=BINARY, record_ts=TIMESTAMP
)


def get_archive_table(spark: SparkSession, path: str) -> DerivedTable:
    """Return the mart's long-term archive at ``path``: four string columns, partitioned by day."""
    base_schema = build_schema(
        metric_date=STRING, metric_name=STRING, value=STRING, computed_at=STRING
    )
    return DerivedTable(
        spark,
        path,
        build_schema(base_schema, day=DATE),
        ("day",),
        ("metric_name",),
        small=True,
    )


class Warehouse:
    """All tables of one deployment. Nothing is read or written until a table is used."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root = root.rstrip("/")
        event_layout = {
            "partition_by": ("event_date",),
            "sort_by": ("user_id", "event_id"),
        }

        # Fact rows are mostly random string IDs, which Spark's default codec compresses poorly.
        self.events = JournaledTable(
            spark, f"{root}/events", FACTS_SCHEMA, compression="zstd", **event_layout
        )
        self.compacted_events = DerivedTable(
            spark,
            f"{root}/compacted_events",
            build_schema(FACTS_SCHEMA, versions=LONG),
            **event_layout,
        )
        # Days that were fully compacted as of a position in the fact table's journal.
        self.compacted = JournalCheckpoint(spark, f"{root}/progress/compacted", "days")
        # Journal position of the three summary tables, and the days and cohorts left to publish.
        self.condensed = JournalCheckpoint(
            spark, f"{root}/progress/condensed", "days", "cohorts"
        )
        self.viewer_days = DerivedTable(
            spark, f"{root}/viewer_days", USER_DAYS_SCHEMA, ("event_date",)
        )
        self.viewer_titles = DerivedTable(
            spark,
            f"{root}/viewer_titles",
            build_schema(event_date=DATE, user_id=STRING, movie_id=STRING),
            partition_by=("event_date",),
        )
        self.memberships = AppendOnlyTable(
            spark,
            f"{root}/memberships",
            build_schema(
                user_id=STRING, member=BOOLEAN, position=LONG, cohort_date=DATE
            ),
            partition_by=("cohort_date",),
        )
        self.registry = AppendOnlyTable(
            spark, f"{root}/user_registry", schemas.USER_REGISTRY_SCHEMA
        )

        self.active_users = self._aggregate("active_users", "metric_date", dau=LONG)
        self.watch_time = self._aggregate(
            "watch_time", "metric_date", avg_seconds=DOUBLE, total_views=LONG
        )
        self.conversion = self._aggregate(
            "conversion",
            "metric_date",
            started=LONG,
            finished=LONG,
            conversion_rate=DOUBLE,
        )
        self.top_movies = self._aggregate(
            "top_movies", "metric_date", rank=INT, movie_id=STRING, view_count=LONG
        )
        self.devices = self._aggregate(
            "devices", "metric_date", device_type=STRING, event_count=LONG
        )
        self.retention = self._aggregate(
            "retention",
            "cohort_date",
            day_number=INT,
            cohort_size=LONG,
            returned=LONG,
            retention_rate=DOUBLE,
        )
        self.user_sketches = DerivedTable(
            spark,
            f"{root}/user_sketches",
            build_schema(metric_date=DATE, sketch=BINARY),
            partition_by=("metric_date",),
            small=True,
        )

        self.mart = SnapshotTable(spark, f"{root}/mart", schemas.METRIC_MART_SCHEMA)
        self.archive = get_archive_table(spark, f"{root}/archive")
        self.runs = AppendOnlyTable(
            spark,
            f"{root}/runs",
            build_schema(
                schemas.AGGREGATION_RUNS_SCHEMA, records_processed=INT, error=STRING
            ),
        )

        self.accepted_payloads = DeduplicatedLogTable(
            spark,
            f"{root}/accepted_payloads",
            build_schema(
                schemas.WIRE_EVENTS_SCHEMA,
                payload_id=LONG,
                file=STRING,
                received_at=TIMESTAMP,
                id_generated=BOOLEAN,
            ),
            position=PAYLOAD_POSITION_COLUMNS,
        )
        self.published = DeduplicatedLogTable(
            spark,
            f"{root}/outbox/published",
            build_schema(
                KEYED_RECORDS_SCHEMA,
                user_seq=LONG,
                payload_id=LONG,
                file=STRING,
                id_generated=BOOLEAN,
            ),
        )
        self.republished = AppendOnlyTable(
            spark,
            f"{root}/outbox/republished",
            build_schema(KEYED_RECORDS_SCHEMA, event_date=DATE, event_id=STRING),
        )

        quarantine_dir = f"{root}/quarantine"
        self.rejected_payloads = DeduplicatedLogTable(
            spark,
            f"{quarantine_dir}/payloads",
            build_schema(schemas.INTAKE_PAYLOADS_SCHEMA, file=STRING, errors=STRING),
            position=PAYLOAD_POSITION_COLUMNS,
        )
        self.rejected_records = DeduplicatedLogTable(
            spark,
            f"{quarantine_dir}/records",
            build_schema(schemas.TOPIC_RECORDS_SCHEMA, outcome=STRING),
        )
        self.rejected_events = DeduplicatedLogTable(
            spark,
            f"{quarantine_dir}/events",
            build_schema(schemas.MOVIE_EVENTS_SCHEMA, errors=STRING),
        )

        self.increments = DerivedTable(
            spark,
            f"{root}/increments",
            build_schema(
                metric=STRING,
                labels=STRING,
                tick=LONG,
                amount=DOUBLE,
                hour=LONG,
                delivery=STRING,
            ),
            partition_by=("hour", "delivery"),
            split_by=("metric", "labels"),
        )
        self.samples = DerivedTable(
            spark,
            f"{root}/samples",
            build_schema(schemas.METRIC_SAMPLES_SCHEMA, hour=LONG),
            partition_by=("hour",),
            split_by=("metric", "labels"),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse under the shared checkpoint directory."""
        return cls(spark, make_temp_path(spark, "warehouse"))

    def unique_events(
        self, *columns: str, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the fact table, deduplicated to one row per event.

        Compacted days are read as is; only the remaining days have their versions merged on read.
        """
        days = set(self.events.partitions() if days is None else days)
        compacted_days = days & self.compacted_days()
        merged_df = current_events(self.events.read(days - compacted_days), *columns)
        return merged_df.union(
            self.compacted_events.read(compacted_days).select(*merged_df.columns)
        )

    def compacted_days(self) -> set[date]:
        """Return the days that were compacted and have not been appended to since."""
        position, days = self.compacted.read()
        if days := days.intersection(self.compacted_events.partitions()):
            days.difference_update(self.events.appended_since(position).days)
        return days

    def publish_report(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write ``df`` as a new snapshot of ``reports/<name>`` and read it back."""
        table = SnapshotTable(
            self.spark, f"{self.root}/reports/{name}", df.schema, file_format
        )
        return table.publish(df)

    def _aggregate(
        self, name: str, date_column: str, **value_columns: DataType
    ) -> DerivedTable:
        schema = build_schema(
            **{date_column: DATE}, **value_columns, computed_at=TIMESTAMP
        )
        path = f"{self.root}/aggregates/{name}"
        return DerivedTable(
            self.spark, path, schema, partition_by=(date_column,), small=True
        )
