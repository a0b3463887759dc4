"""Raw topic records: batch and stream readers, and record identity.

A record is one (topic, partition, offset). The same record can be captured
twice; copies are equal in every column, so one is kept. A payload sent again
under a new offset (a producer retry) is a different record and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "partition", "offset"]
RAW_SCHEMA = "topic string, partition int, offset bigint, broker_ts timestamp, value binary"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw topic records (Parquet) with the record columns."""
    return spark.read.parquet(path).select(
        F.col("topic").cast("string"),
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        F.col("broker_ts").cast("timestamp"),
        F.col("value").cast("binary"),
    )


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), dropping captured copies."""
    return raw.dropDuplicates(RECORD_KEY)


def kafka_options(
    bootstrap_servers: str,
    topics: list[str],
    max_offsets_per_trigger: int | None = 10_000,
    starting_offsets: str = "earliest",
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` that read the feed topics.

    A new query starts at the earliest offset; later it resumes from its
    checkpoint. ``maxOffsetsPerTrigger`` caps a micro-batch as the loader
    caps a run.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str], **kw) -> DataFrame:
    """Read topics from a Kafka cluster as raw records (needs the Kafka connector)."""
    opts = kafka_options(bootstrap_servers, topics, **kw)
    return (
        spark.readStream.format("kafka")
        .options(**opts)
        .load()
        .select(
            F.col("topic"),
            F.col("partition").cast("int"),
            F.col("offset").cast("bigint"),
            F.col("timestamp").alias("broker_ts"),
            F.col("value"),
        )
    )
