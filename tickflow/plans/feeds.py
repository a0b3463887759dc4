"""Queries over the raw topic records: decoding, quarantine, identity,
progress and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.constants import PRICE_TABLE, PRICE_TOPIC, VOLUME_TOPIC
from tickflow.functions.payloads import object_fields, payload_text
from tickflow.functions.times import hour_start, instant_micros, partition_label, period_end, day_start, utc_micros
from tickflow.operators import decode as D
from tickflow.plans import inputs as I
from tickflow.session import job_dir
from tickflow.sinks.tables import read_table, write_parquet
from tickflow.sources.feeds import RAW_SCHEMA, RECORD_KEY, distinct_records


def decode_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid price records as typed rows, one per distinct record."""
    return I.prices(spark, data_dir).select(
        "partition", "offset", "symbol", "price", "open_price", "high_price", "low_price", "timestamp"
    )


def decode_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid volume records as typed rows, one per distinct record."""
    return I.volumes(spark, data_dir).select("partition", "offset", "symbol", "volume", "timestamp")


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time text and its parsed value for every JSON-object record."""
    return D.event_times(I.raw_both(spark, data_dir))


def rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.rejected_records(I.raw_prices(spark, data_dir), D.PRICE_MEASURES).unionByName(
        D.rejected_records(I.raw_volumes(spark, data_dir), D.VOLUME_MEASURES)
    )


def reject_bad_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine invalid records of both topics, with the check they failed.

    The rejects are written to their own table, partitioned by topic, and
    the table is returned.
    """
    out = out or job_dir(spark, "rejects")
    write_parquet(rejected(spark, data_dir), out, ["topic"])
    schema = "topic string, partition int, offset bigint, value binary, reason string"
    return read_table(spark, out, schema).select("topic", "partition", "offset", "value", "reason")


def dedupe_captured_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Both feeds with records captured twice kept once, written as a table."""
    out = out or job_dir(spark, "records")
    write_parquet(distinct_records(I.raw_both(spark, data_dir)), out, ["topic"])
    return read_table(spark, out, RAW_SCHEMA).select(*RECORD_KEY, "broker_ts", "value")


def repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads held by two or more distinct records of a topic (retries)."""
    recs = distinct_records(I.raw_both(spark, data_dir)).filter(F.col("value").isNotNull())
    agg = recs.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
    )
    return agg.filter(F.col("copies") >= 2)


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: first offset, next offset to read, record count."""
    recs = I.raw_both(spark, data_dir).select(*RECORD_KEY)
    return recs.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count_distinct("offset").alias("records"),
    )


def _valid_both(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = [*RECORD_KEY, "symbol", "timestamp", "broker_ts"]
    return I.prices(spark, data_dir).select(*cols).unionByName(I.volumes(spark, data_dir).select(*cols))


def late_rows(spark: SparkSession, data_dir: str, threshold_us: int = 3_600_000_000) -> DataFrame:
    """Valid ticks that reached the broker more than ``threshold_us`` after
    their event time (read as UTC)."""
    rows = _valid_both(spark, data_dir).withColumn(
        "lateness_us", instant_micros(F.col("broker_ts")) - utc_micros(F.col("timestamp"))
    )
    return rows.filter(F.col("lateness_us") > threshold_us).select(
        *RECORD_KEY, "symbol", "timestamp", "broker_ts", "lateness_us"
    )


# Lags are counted in classes whose bounds grow by this factor.
LAG_GROWTH = 1.015


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th-percentile broker lag in seconds per topic and event day.

    Lags are counted in logarithmic classes, negative ones apart, and the
    quantile is the middle of the class that the running count reaches it in.
    Its relative error is below half a class (0.75%) however many rows a day
    has, and a day has a few thousand classes at most.
    """
    lag = instant_micros(F.col("broker_ts")) - utc_micros(F.col("timestamp"))
    size = F.floor(F.log(F.abs(lag)) / F.log(F.lit(LAG_GROWTH)))
    rows = _valid_both(spark, data_dir).select(
        "topic", day_start(F.col("timestamp")).alias("day"), F.signum(lag).alias("sign"),
        F.when(lag != 0, size).otherwise(0).alias("size"),
    )
    value = F.col("sign") * F.pow(F.lit(LAG_GROWTH), F.col("size") + 0.5) / 1e6
    counts = rows.groupBy("topic", "day", "sign", "size").agg(F.count(F.lit(1)).alias("n")).withColumn("lag_s", value)
    day = Window.partitionBy("topic", "day")
    reached = counts.withColumn("upto", F.sum("n").over(day.orderBy("lag_s"))).withColumn("all", F.sum("n").over(day))
    return reached.groupBy("topic", "day").agg(*[
        F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("lag_s"))).alias(name)
        for q, name in ((0.5, "p50_lag_s"), (0.99, "p99_lag_s"))
    ])


def approx_symbols_per_hour(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols per event hour of the price feed (HyperLogLog++)."""
    rows = I.prices(spark, data_dir).select(hour_start(F.col("timestamp")).alias("hour_start"), "symbol")
    return rows.groupBy("hour_start").agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_estimate")
    )


def hour_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly partitions of the price table, with bounds and row counts."""
    rows = I.prices(spark, data_dir).select(hour_start(F.col("timestamp")).alias("hour_start"))
    agg = rows.groupBy("hour_start").agg(F.count(F.lit(1)).alias("rows"))
    return agg.select(
        partition_label(PRICE_TABLE, F.col("hour_start"), "hour").alias("label"),
        "hour_start",
        period_end(F.col("hour_start"), "hour").alias("hour_end"),
        "rows",
    )


def _checked(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Each record of a topic once, with the checks it meets and a digest of its
    payload, so that payloads stay where they are read."""
    if topic == PRICE_TOPIC:
        decoded = D.decode_feed(I.raw_prices(spark, data_dir), D.PRICE_MEASURES)
        measure, odd = F.col("price"), (F.col("price") < F.col("low_price")) | (F.col("price") > F.col("high_price"))
    else:
        decoded = D.decode_feed(I.raw_volumes(spark, data_dir), D.VOLUME_MEASURES)
        measure, odd = F.col("volume"), F.col("volume") < 0
    valid = F.col("reason").isNull()
    return decoded.select(
        *RECORD_KEY, "broker_ts", valid.alias("valid"), (valid & measure.isNull()).alias("no_measure"),
        (valid & F.coalesce(odd, F.lit(False))).alias("contradictory"), F.when(valid, F.unhex(F.sha2("value", 256))).alias("digest"),
    ).groupBy(*RECORD_KEY).agg(
        F.count("*").alias("stored"), *[F.any_value(c).alias(c) for c in ("broker_ts", "valid", "no_measure", "contradictory", "digest")]
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC day of arrival: records, copies of them, and how many are
    invalid, resent, without their measure, or contradict themselves.

    A record is resent when the topic had its payload before, on any day. Every
    payload has one first record, so a day's resent ones are its valid records
    less the payloads that first came that day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("broker_ts") / 86_400_000_000).cast("int")).alias("day")
    records = _checked(spark, data_dir, PRICE_TOPIC).unionByName(_checked(spark, data_dir, VOLUME_TOPIC))
    first = records.where("valid").groupBy("topic", "digest").agg(
        F.min(F.struct("broker_ts", "partition", "offset")).alias("r")
    ).select("topic", F.col("r.broker_ts").alias("broker_ts"))

    def number(flag: str) -> Column:
        return F.count_if(F.col(flag))

    counted = records.groupBy("topic", day).agg(
        F.count("*").alias("records"), (F.sum("stored") - F.count("*")).alias("copies"), number("valid").alias("valid"),
        number("no_measure").alias("no_measure"), number("contradictory").alias("contradictory"),
    )
    firsts = first.groupBy("topic", day).agg(F.count("*").alias("firsts"))
    return counted.join(firsts, ["topic", "day"], "left").select(
        "topic", "day", "records", "copies", (F.col("records") - F.col("valid")).alias("invalid"),
        (F.col("valid") - F.coalesce("firsts", F.lit(0))).alias("resent"), "no_measure", "contradictory",
    )


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that the messages of each topic carry, with their JSON types, how
    many records have them and since when, so that a change of the senders shows.

    Records that a load would reject count too, provided they hold one object.
    """
    raw = I.raw_both(spark, data_dir)
    carried = raw.select(*RECORD_KEY, "broker_ts", object_fields(payload_text(F.col("value"))).alias("fields"))
    each = carried.where("size(fields) > 0").dropDuplicates(RECORD_KEY).select("topic", "broker_ts", F.inline("fields"))
    measures = F.when(F.col("topic") == PRICE_TOPIC, F.array(*map(F.lit, D.PRICE_MEASURES))).otherwise(
        F.array(*map(F.lit, D.VOLUME_MEASURES)))
    return each.groupBy("topic", "field", "type").agg(
        F.count("*").alias("records"), F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen")
    ).withColumn("expected", F.col("field").isin("symbol", "timestamp") | F.array_contains(measures, F.col("field")))


def symbol_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of each symbol and their share of the topic: what per-symbol
    work has to be spread over tasks."""
    counts = _valid_both(spark, data_dir).groupBy("topic", "symbol").agg(F.count("*").alias("rows"))
    totals = counts.groupBy("topic").agg(F.sum("rows").alias("all"))
    return counts.join(totals, "topic").select("topic", "symbol", "rows", (F.col("rows") / F.col("all")).alias("share"))


def hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close of each symbol and event hour, with the volume
    traded and the volume-weighted average price.

    Of several records of one tick, the last to arrive counts. Both feeds meet in
    one grouping by tick; ticks then combine before they are shuffled by hour, so
    a hot symbol's bars are made in many tasks.
    """
    arrived = F.struct("broker_ts", "partition", "offset")
    prices = I.prices(spark, data_dir).where("price is not null").select("symbol", "timestamp", arrived.alias("p"), "price")
    volumes = I.volumes(spark, data_dir).where("volume is not null").select("symbol", "timestamp", arrived.alias("v"), "volume")
    ticks = prices.unionByName(volumes, allowMissingColumns=True).groupBy("symbol", "timestamp").agg(
        F.max_by("price", "p").alias("price"), F.max_by("volume", "v").alias("volume")
    )
    paired = F.when(F.col("price").isNotNull(), F.col("volume"))
    priced = F.when(F.col("price").isNotNull(), F.col("timestamp"))
    bars = ticks.groupBy("symbol", hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.min_by("price", priced).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", priced).alias("close"), F.count("price").alias("ticks"), F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("_turnover"), F.sum(paired).alias("_paired"),
    )
    vwap = F.when(F.col("_paired") != 0, F.col("_turnover") / F.col("_paired")).alias("vwap")
    return bars.where("ticks > 0").select("symbol", "hour_start", "open", "high", "low", "close", "ticks", "volume", vwap)


# Reference SQL (DuckDB, tables as views by name) for the record-level
# queries.
_RECORDS = """
WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", broker_ts, value
  FROM (SELECT * FROM price_feed UNION ALL SELECT * FROM volume_feed))
"""

DISTINCT_RECORDS_SQL = _RECORDS + """
SELECT topic, "partition", "offset", broker_ts, value FROM records
"""

REPEATED_PAYLOADS_SQL = _RECORDS + """
SELECT topic, value, count(*) AS copies, min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM records WHERE value IS NOT NULL
GROUP BY topic, value HAVING count(*) >= 2
"""

INGEST_PROGRESS_SQL = _RECORDS + """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       count(*) AS records
FROM records GROUP BY topic, "partition"
"""
