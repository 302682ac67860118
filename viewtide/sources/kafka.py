"""Kafka source for the event topic. Requires the Spark Kafka connector package."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.topic import BLOCK_SIZE
from viewtide.schemas import TOPIC_RECORDS_SCHEMA

CONNECTOR_COLUMNS = ("partition", "offset", "timestamp", "key", "value")


def stream_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    records_per_batch: int = BLOCK_SIZE,
) -> DataFrame:
    """Stream ``topic`` from the earliest available offsets, in bounded micro-batches."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": records_per_batch,
        # The topic has few partitions; split them so decoding can use all cores.
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    return to_topic_records(spark.readStream.format("kafka").options(**options).load())


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Select and rename the Kafka connector's columns to match ``TOPIC_RECORDS_SCHEMA``."""
    return kafka_df.select(*CONNECTOR_COLUMNS).toDF(*TOPIC_RECORDS_SCHEMA.names)
