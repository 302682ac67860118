"""Metric names and label values used by the services and their exporters."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Histogram:
    """The bucket, count and sum metric names of a Prometheus histogram."""

    bucket: str
    count: str
    sum: str

    @classmethod
    def named(cls, name: str) -> "Histogram":
        return cls(f"{name}_bucket", f"{name}_count", f"{name}_sum")


REQUESTS = "http_requests_total"
ERRORS = "http_request_errors_total"
REQUEST_DURATION = Histogram.named("http_request_duration_seconds")
PUBLISHED = "events_published_total"
RUNS = "aggregation_runs_total"
RUN_DURATION = Histogram.named("aggregation_duration_seconds")

UP = "up"
BROKERS = "kafka_brokers"
TOPIC_PARTITIONS = "kafka_topic_partitions"
CONSUMER_LAG = "kafka_consumergroup_lag"
MART_CONNECTIONS = "pg_stat_activity_count"
MART_ROWS_FETCHED = "pg_stat_database_tup_fetched"
MART_ROWS_INSERTED = "pg_stat_database_tup_inserted"
CLICKHOUSE_MEMORY = "ClickHouseAsyncMetrics_MemoryResident"
CLICKHOUSE_QUERIES = "ClickHouseMetrics_Query"
CLICKHOUSE_ROWS_INSERTED = "ClickHouseProfileEvents_InsertedRows"

# Counters are identified by suffix, except for the Postgres and ClickHouse counters.
COUNTER_SUFFIXES = ("_total", "_bucket", "_sum", "_seconds_count")
DATABASE_COUNTERS = (MART_ROWS_FETCHED, MART_ROWS_INSERTED, CLICKHOUSE_ROWS_INSERTED)

PRODUCER_JOB = "producer"
MART_JOB = "postgres"
MART_DATABASE = "aggregates"
INGEST_CONSUMER_GROUP = "clickhouse-raw-consumer"
