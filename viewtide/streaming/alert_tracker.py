"""Alert state that persists across batches and can be revised by late-arriving rows.

A state store cannot retract a transition once it is emitted, so the state is kept in tables
partitioned by hour. Each batch recomputes the breaches of its affected hours. Breach runs are
then merged again from the earliest affected hour, seeded with the alerts open at that point.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from viewtide.functions.numbers import inclusive_range
from viewtide.functions.times import MICROS_PER_HOUR, epoch_hour, add_seconds
from viewtide.operators import alerts
from viewtide.operators.series import STEP_S
from viewtide.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from viewtide.session import run_concurrently
from viewtide.sources.literals import create_literal_df
from viewtide.sources.tables import DerivedTable

ALERT_SCHEMA = build_schema(
    alertname=STRING, labels=STRING, severity=STRING, active_since=TIMESTAMP
)
BREACH_RUNS_SCHEMA = build_schema(
    ALERT_SCHEMA, hold_s=INT, last_breach=TIMESTAMP, hour=LONG
)
STATE_CHANGES_SCHEMA = build_schema(ALERT_SCHEMA, state=STRING, ts=TIMESTAMP, hour=LONG)
WATERMARK_SCHEMA = build_schema(latest_micros=LONG, batch_id=LONG)


class AlertTracker:
    """Maintains the state tables of one alerting job. Consumers should read ``changes``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        def make_table(
            name: str, schema: StructType, partition_col: str = "hour"
        ) -> DerivedTable:
            return DerivedTable(spark, f"{base_dir}/{name}", schema, (partition_col,))

        self.spark = spark
        self.changes = make_table("changes", STATE_CHANGES_SCHEMA)
        self.hourly_runs = make_table("hourly_runs", BREACH_RUNS_SCHEMA)
        self.open_at_hour_end = make_table("open_at_hour_end", BREACH_RUNS_SCHEMA)
        self.clock = make_table("clock", WATERMARK_SCHEMA, "batch_id")

    def update(
        self,
        batch_id: int,
        latest_micros: int,
        hours: Collection[int],
        breaches: DataFrame,
    ) -> None:
        """Update alert state for a batch whose maximum event time is ``latest_micros``.

        ``breaches`` must contain every breach in ``hours``. State changes are known only up to
        the watermark (the maximum event time seen). As it advances, alerts for series that have
        stopped reporting are resolved, even by a batch with no affected hours.
        """
        previous_watermark = self._time_before(batch_id, default=latest_micros)
        watermark = max(previous_watermark, latest_micros)
        hourly_breaches = breaches.withColumn("hour", epoch_hour("ts")).filter(
            col("hour").isin(*hours)
        )
        runs = alerts.merge_breach_intervals(hourly_breaches, "ts", "ts", "hour")
        run_concurrently(
            self.spark,
            lambda: self.hourly_runs.replace(runs, hours),
            lambda: self.clock.replace(
                create_literal_df(self.spark, [(watermark, batch_id)], WATERMARK_SCHEMA)
            ),
        )
        self._rejoin_runs(
            min([*hours, previous_watermark // MICROS_PER_HOUR]), watermark
        )

    def _time_before(self, batch_id: int, default: int) -> int:
        earlier_batch_ids = [
            stored_id for stored_id in self.clock.partitions() if stored_id < batch_id
        ]
        return (
            self.clock.read(earlier_batch_ids[-1:]).first().latest_micros
            if earlier_batch_ids
            else default
        )

    def _rejoin_runs(self, first_hour: int, watermark: int) -> None:
        def get_affected_partitions(table: DerivedTable) -> list[int]:
            return [hour for hour in table.partitions() if hour >= first_hour]

        def overwrite_partitions(table: DerivedTable, df: DataFrame) -> None:
            table.replace(
                df.filter(col("hour") >= first_hour), get_affected_partitions(table)
            )

        prior_open_runs = self.open_at_hour_end.read([first_hour - 1])
        partial_runs = prior_open_runs.unionByName(
            self.hourly_runs.read(get_affected_partitions(self.hourly_runs))
        )
        partial_runs = partial_runs.withColumnRenamed("active_since", "first_breach")
        runs = alerts.merge_breach_intervals(
            partial_runs, "first_breach", "last_breach"
        )

        changes = alerts.get_state_transitions(runs).filter(
            unix_micros("ts") <= watermark
        )
        first_open_hour = greatest(epoch_hour("active_since"), lit(first_hour))
        last_open_hour = epoch_hour(add_seconds("last_breach", STEP_S)) - 1
        open_runs = runs.withColumn(
            "hour", explode(inclusive_range(first_open_hour, last_open_hour, 1))
        )
        open_runs = open_runs.withColumn(
            "last_breach",
            add_seconds(timestamp_micros((col("hour") + 1) * MICROS_PER_HOUR), -STEP_S),
        )
        run_concurrently(
            self.spark,
            lambda: overwrite_partitions(
                self.changes, changes.withColumn("hour", epoch_hour("ts"))
            ),
            lambda: overwrite_partitions(self.open_at_hour_end, open_runs),
        )
