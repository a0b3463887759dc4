"""An analytics table that stays right while both topics stream in.

A tick changes more than its own row: it may replace an earlier record of its
key, complete a pair whose other half came days ago, and enter the averages of
the symbol's next four rows. Each micro-batch finds exactly these rows.

Kept per topic, by event day and micro-batch:

- ``history``: every valid record, which the averages run over;
- ``latest``: the latest record of each key with its average, in versions;
- ``days``: how many records a symbol has on each day. It tells on which days the
  four rows before and after a new one lie, however rarely the symbol trades, so
  no other day is read.

``analytics`` gets a new version of each pair that changed. The last version of
a key counts. A micro-batch reads only what earlier ones wrote and overwrites its
own parts, so it may be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.constants import MOVING_AVG_ROWS, PRICE_TOPIC, RUN_INTERVAL, VOLUME_TOPIC
from tickflow.operators import analytics as A
from tickflow.operators.keys import assign_ids
from tickflow.operators.windows import framed
from tickflow.schemas import STOCK_ANALYTICS_DATA
from tickflow.session import saved
from tickflow.sinks.tables import path_exists, read_table, values_of, write_parquet
from tickflow.streaming.jobs import ID_SHIFT, MEASURES, decoded_topics, each_once

AVERAGES = {PRICE_TOPIC: ("price", "price_moving_avg"), VOLUME_TOPIC: ("volume", "trading_volume_moving_avg")}
ORDER = ["timestamp", "partition", "offset"]
BACK = MOVING_AVG_ROWS - 1


def _earlier(spark: SparkSession, path: str, batch_id: int, like: DataFrame, days: list[dt.date]) -> DataFrame:
    """What earlier micro-batches stored on the given days, with ``batch_id``."""
    schema = like.withColumn("batch_id", F.lit(0).cast("bigint")).schema
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_table(spark, path, schema).where(F.col("event_day").isin(days) & (F.col("batch_id") < batch_id))


def _write(rows: DataFrame, path: str, batch_id: int, spread: bool = True) -> None:
    write_parquet(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, ["event_day", "batch_id"], spread=spread)


def _newest(versions: DataFrame) -> DataFrame:
    """The last version of each key."""
    rest = [c for c in versions.columns if c not in A.ANALYTICS_KEY]
    return versions.groupBy(*A.ANALYTICS_KEY).agg(F.max_by(F.struct(*rest), "batch_id").alias("v")).select(*A.ANALYTICS_KEY, "v.*")


def days_in_reach(days: DataFrame) -> DataFrame:
    """``symbol, event_day`` of the days that may hold one of the ``BACK`` rows
    before or after a new one, from ``symbol, event_day, rows, new``."""
    upto = F.sum("rows").over(Window.partitionBy("symbol").orderBy("event_day").rowsBetween(Window.unboundedPreceding, 0))
    counted = days.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("rows"))
    past = Window.partitionBy("symbol").orderBy("event_day").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("symbol").orderBy("event_day").rowsBetween(0, Window.unboundedFollowing)
    since = F.col("before") - F.last(F.when(F.col("new"), F.col("upto")), True).over(past)
    until = F.first(F.when(F.col("new"), F.col("before")), True).over(ahead) - F.col("upto")
    return counted.withColumn("since", since).withColumn("until", until).where(
        F.col("new") | (F.col("since") < BACK) | (F.col("until") < BACK)
    ).select("symbol", "event_day")


def _revised(spark: SparkSession, topic: str, new: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Stores a topic's new rows; the latest records of keys whose values or
    average they change."""
    root, (value, average) = f"{out}/{topic}", AVERAGES[topic]
    counts = new.groupBy("symbol", "event_day").agg(F.count("*").alias("rows")).withColumn("new", F.lit(True))
    if batch_id:
        known = read_table(spark, f"{root}/days/turn={(batch_id - 1) % 2}").withColumn("new", F.lit(False))
        counts = counts.unionByName(known)
    days = saved(counts.groupBy("symbol", "event_day").agg(F.sum("rows").alias("rows"), F.max("new").alias("new")))
    # Two versions take turns, so the earlier one is there if this batch repeats.
    days.select("symbol", "event_day", "rows").write.mode("overwrite").parquet(f"{root}/days/turn={batch_id % 2}")

    reach = saved(days_in_reach(days.join(new.select("symbol").distinct(), "symbol", "left_semi")))
    history = _earlier(spark, f"{root}/history", batch_id, new, values_of(reach, "event_day")).drop("batch_id")
    near = history.join(reach, ["symbol", "event_day"], "left_semi")
    rows = new.withColumn("_new", F.lit(True)).unionByName(near.withColumn("_new", F.lit(False)))
    # A row is revised if it is new or has a new one among those it averages.
    rows = framed(rows, ["symbol"], ORDER, BACK, "_w", lambda w: F.struct(
        F.avg(value).over(w.rowsBetween(-BACK, 0)).alias("avg"), F.max("_new").over(w.rowsBetween(-BACK, 0)).alias("revised")
    ))
    rows = rows.select(*new.columns, F.col("_w.avg").alias(average), F.col("_w.revised").alias("_revised"))
    rest = [c for c in rows.columns if c not in A.ANALYTICS_KEY]
    latest = rows.groupBy(*A.ANALYTICS_KEY).agg(
        F.max_by(F.struct(*rest), F.struct("broker_ts", "partition", "offset")).alias("r")
    ).where("r._revised").select(*A.ANALYTICS_KEY, "r.*").select("symbol", "timestamp", *MEASURES[topic], average, "event_day")
    latest = saved(latest)
    _write(latest, f"{root}/latest", batch_id)
    _write(new, f"{root}/history", batch_id)
    return latest


def _update(batch: DataFrame, batch_id: int, out: str) -> None:
    spark, changed = batch.sparkSession, {}
    bad = batch.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value", "reason")
    write_parquet(bad.withColumn("batch_id", F.lit(batch_id)), f"{out}/rejects", ["topic", "batch_id"])
    for topic, measures in MEASURES.items():
        valid = batch.where((F.col("topic") == topic) & F.col("reason").isNull()).select(
            "partition", "offset", "broker_ts", "symbol", *measures, "timestamp", F.col("timestamp").cast("date").alias("event_day")
        )
        changed[topic] = _revised(spark, topic, valid, batch_id, out)

    keys = saved(changed[PRICE_TOPIC].select(*A.ANALYTICS_KEY, "event_day").union(
        changed[VOLUME_TOPIC].select(*A.ANALYTICS_KEY, "event_day")).distinct())
    days, sides = values_of(keys, "event_day"), []
    for topic, rows in changed.items():
        held = _earlier(spark, f"{out}/{topic}/latest", batch_id, rows, days).join(keys, A.ANALYTICS_KEY, "left_semi")
        sides.append(_newest(held.unionByName(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")))).drop("batch_id"))
    pairs = A.with_ratio(sides[0].join(sides[1].drop("event_day"), A.ANALYTICS_KEY)).withColumn("processed_at", F.localtimestamp())
    rows = assign_ids(pairs, [], ["timestamp", "symbol"], (batch_id + 1) << ID_SHIFT)
    # Numbering has dealt the rows evenly by time, so a task holds few days.
    _write(rows.select(*STOCK_ANALYTICS_DATA.fieldNames(), "event_day"), f"{out}/analytics", batch_id, spread=False)


def keep_analytics(prices: DataFrame, volumes: DataFrame, out: str, checkpoint: str, trigger: str | None = RUN_INTERVAL):
    """Start the stream that maintains the analytics table in ``out`` from the
    records of both topics. Returns the started query."""
    records = decoded_topics(prices, volumes)
    return each_once(records, lambda batch, batch_id: _update(batch, batch_id, out), out, checkpoint, trigger)


def current_analytics(spark: SparkSession, out: str) -> DataFrame:
    """The analytics table as the last micro-batch left it."""
    names = STOCK_ANALYTICS_DATA.fieldNames()
    if not path_exists(spark, f"{out}/analytics"):
        return spark.createDataFrame([], STOCK_ANALYTICS_DATA)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STOCK_ANALYTICS_DATA) + ", event_day date, batch_id bigint"
    return _newest(read_table(spark, f"{out}/analytics", schema)).select(*names)
