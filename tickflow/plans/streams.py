"""Streaming queries: each starts its stream over the input tables, runs
once over everything available (``availableNow``), and returns what the
stream wrote. In production pass ``trigger="2 minutes"`` and leave the query
running; a restart with the same ``out`` folder resumes from its checkpoint.

A feed without records, or without valid ones, gives an empty table. With
``servers`` (Kafka bootstrap servers) a job reads the two broker topics instead
of the files of their records; this needs Spark's Kafka connector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.constants import ANALYTICS_TABLE, PRICE_TABLE, PRICE_TOPIC, VOLUME_TABLE, VOLUME_TOPIC
from tickflow.functions.times import period_start
from tickflow.plans import inputs as I
from tickflow.schemas import table_schema
from tickflow.session import job_dir
from tickflow.sinks.tables import compact, file_layout, path_exists, read_table
from tickflow.sources.feeds import RAW_SCHEMA, RECORD_KEY, stream_kafka
from tickflow.streaming import jobs as J
from tickflow.streaming import alerts, live
from tickflow.streaming.sources import stream_records, stream_ticks

PRICE_COLUMNS = ["id", "symbol", "price", "open_price", "high_price", "low_price", "timestamp", "processed_at", "price_moving_avg"]
VOLUME_COLUMNS = ["id", "symbol", "volume", "trading_volume_moving_avg", "timestamp", "processed_at"]
PAIR_SCHEMA = """price_partition int, price_offset bigint, symbol string, timestamp timestamp_ntz, price double,
    price_broker_ts timestamp, volume_partition int, volume_offset bigint, volume double, volume_broker_ts timestamp,
    price_volume_ratio double"""
PAIR_COLUMNS = [
    "price_partition", "price_offset", "symbol", "timestamp", "price", "price_broker_ts",
    "volume_partition", "volume_offset", "volume", "volume_broker_ts", "price_volume_ratio",
]
AVERAGE_SCHEMA = """partition int, offset bigint, symbol string, timestamp timestamp_ntz, price double,
    price_moving_avg double, batch_id bigint"""
SUMMARY_SCHEMA = """symbol string, last struct<ts: timestamp_ntz, tick_id: bigint, price: double>, high_price double,
    low_price double, ticks bigint, batch_id bigint"""

FEEDS = {PRICE_TOPIC: I.PRICE_FEED, VOLUME_TOPIC: I.VOLUME_FEED}


def _run(query) -> None:
    query.awaitTermination()


def _written(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a stream wrote; without a valid record it may have written nothing."""
    return read_table(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _records(spark: SparkSession, data_dir: str, topic: str, servers: str | None) -> DataFrame:
    if servers:
        return stream_kafka(spark, servers, [topic])
    return stream_records(spark, I.table_path(data_dir, FEEDS[topic]))


def _both(spark: SparkSession, data_dir: str, servers: str | None = None) -> DataFrame:
    return _records(spark, data_dir, PRICE_TOPIC, servers).unionByName(_records(spark, data_dir, VOLUME_TOPIC, servers))


def stream_land_raw(spark: SparkSession, data_dir: str, out: str | None = None, trigger: str | None = None,
                    servers: str | None = None) -> DataFrame:
    """Land both topics into a raw table of records as received."""
    out = out or job_dir(spark, "raw_landing")
    _run(J.land_raw(_both(spark, data_dir, servers), out, f"{out}/_checkpoint", trigger))
    return _written(spark, f"{out}/raw", RAW_SCHEMA).select(*RECORD_KEY, "broker_ts", "value")


def stream_load_prices(spark: SparkSession, data_dir: str, out: str | None = None, trigger: str | None = None,
                       hook=None, servers: str | None = None) -> DataFrame:
    """Run the price load as a stream; returns the price table."""
    out = out or job_dir(spark, "stream_prices")
    _run(J.load_prices(_records(spark, data_dir, PRICE_TOPIC, servers), out, f"{out}/_checkpoint", trigger, hook))
    return _written(spark, f"{out}/{PRICE_TABLE}", table_schema(PRICE_TABLE)).select(*PRICE_COLUMNS)


def stream_load_volumes(spark: SparkSession, data_dir: str, out: str | None = None, trigger: str | None = None,
                        hook=None, servers: str | None = None) -> DataFrame:
    """Run the volume load as a stream; returns the volume table."""
    out = out or job_dir(spark, "stream_volumes")
    _run(J.load_volumes(_records(spark, data_dir, VOLUME_TOPIC, servers), out, f"{out}/_checkpoint", trigger, hook))
    return _written(spark, f"{out}/{VOLUME_TABLE}", table_schema(VOLUME_TABLE)).select(*VOLUME_COLUMNS)


def stream_load_analytics(spark: SparkSession, data_dir: str, out: str | None = None, trigger: str | None = None,
                          servers: str | None = None) -> DataFrame:
    """Join and append the pairs of each micro-batch of both topics; returns
    the rows appended."""
    out = out or job_dir(spark, "stream_analytics")
    stored = I.table_path(data_dir, I.STORED_ANALYTICS)
    prices, volumes = (_records(spark, data_dir, topic, servers) for topic in FEEDS)
    _run(J.load_analytics(prices, volumes, stored, out, f"{out}/_checkpoint", trigger))
    return _written(spark, f"{out}/{ANALYTICS_TABLE}", table_schema(ANALYTICS_TABLE)).select(*J.ANALYTICS_COLUMNS)


def live_analytics(spark: SparkSession, data_dir: str, out: str | None = None, trigger: str | None = None,
                   servers: str | None = None) -> DataFrame:
    """Keep the analytics table right while both topics stream in, whatever the
    order of arrival: one row per key, from its latest price and volume records,
    with averages over all records so far. Returns the table."""
    out = out or job_dir(spark, "live_analytics")
    prices, volumes = (_records(spark, data_dir, topic, servers) for topic in FEEDS)
    _run(live.keep_analytics(prices, volumes, out, f"{out}/_checkpoint", trigger))
    return live.current_analytics(spark, out)


def stream_price_alerts(spark: SparkSession, data_dir: str, out: str | None = None, trigger: str | None = None,
                        servers: str | None = None) -> DataFrame:
    """Watch the price topic for symbols whose price moves by more than 2 percent
    within an hour. Returns the alerts raised so far, one per tick."""
    out = out or job_dir(spark, "price_alerts")
    _run(alerts.watch_prices(_records(spark, data_dir, PRICE_TOPIC, servers), out, f"{out}/_checkpoint", trigger))
    return alerts.current_alerts(spark, out)


def run_compaction(spark: SparkSession, data_dir: str, out: str | None = None, target_bytes: int = 128 << 20) -> DataFrame:
    """Load what is new of the price topic into the price table in ``out``, then
    rewrite each hour whose rows fit in fewer files of ``target_bytes``. Returns
    the files and rows of every hour."""
    out = out or job_dir(spark, "compaction")
    stream_load_prices(spark, data_dir, out)
    path, label = f"{out}/{PRICE_TABLE}", "partition_label"
    if _written(spark, path, table_schema(PRICE_TABLE)).isEmpty():
        return spark.createDataFrame([], "label string, hour_start timestamp_ntz, rows bigint, files_before bigint, files_after bigint")
    before = compact(spark, path, label, target_bytes).select(label, F.col("files").alias("files_before"))
    starts = read_table(spark, path).groupBy(label).agg(F.min(period_start(F.col("timestamp"), "hour")).alias("hour_start"))
    after = file_layout(spark, path, label).join(before, label).join(starts, label)
    return after.select(F.col(label).alias("label"), "hour_start", "rows", "files_before", F.col("files").alias("files_after"))


def stream_join_watermarked(spark: SparkSession, data_dir: str, out: str | None = None, lateness: str = "10 minutes",
                            trigger: str | None = None, servers: str | None = None) -> DataFrame:
    """Continuous price-volume join bounded by broker-time lateness."""
    out = out or job_dir(spark, "stream_join")
    prices, volumes = (_records(spark, data_dir, topic, servers) for topic in FEEDS)
    _run(J.join_watermarked(prices, volumes, f"{out}/pairs", f"{out}/_checkpoint", lateness, trigger))
    return _written(spark, f"{out}/pairs", PAIR_SCHEMA).select(*PAIR_COLUMNS)


def continuous_moving_avg(spark: SparkSession, data_dir: str, out: str | None = None, trigger: str | None = None,
                          servers: str | None = None) -> DataFrame:
    """Price averages that carry over between micro-batches."""
    out = out or job_dir(spark, "continuous_avg")
    records = _records(spark, data_dir, PRICE_TOPIC, servers)
    _run(J.continuous_average(records, out, f"{out}/_checkpoint", trigger=trigger))
    return _written(spark, f"{out}/averages", AVERAGE_SCHEMA)


def stream_high_low(spark: SparkSession, data_dir: str, out: str | None = None, trigger: str | None = None) -> DataFrame:
    """Per-symbol last, high and low price kept across micro-batches."""
    out = out or job_dir(spark, "stream_high_low")
    ticks = stream_ticks(spark, I.table_path(data_dir, I.TICKS))
    _run(J.high_low(ticks, out, f"{out}/_checkpoint", trigger))
    t = _written(spark, f"{out}/summary", SUMMARY_SCHEMA)
    newest = t.agg(F.max("batch_id")).first()[0]
    return t.where(F.col("batch_id") == newest).select(
        "symbol", F.col("last.ts").alias("last_ts"), F.col("last.price").alias("last_price"), "high_price", "low_price", "ticks"
    )
