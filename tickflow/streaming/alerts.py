"""Alerts on prices that moved far within an hour, kept right under late ticks.

A tick is judged by the lowest and highest price of its symbol in the hour up to
it. A late tick may therefore raise alerts for ticks up to an hour after it, and
widen the range of those already raised. It never takes one back, so an alert's
versions combine by their lowest and highest price.

Kept by event day and micro-batch: ``ticks``, each once, and ``alerts``. A
micro-batch reads the stored ticks of the hours around its own, writes the alerts
that its ticks raise or change, and overwrites its own parts if it is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.constants import RUN_INTERVAL
from tickflow.functions.times import utc_micros
from tickflow.operators import decode as D
from tickflow.operators.windows import trailing
from tickflow.session import saved
from tickflow.sinks.tables import path_exists, read_table, values_of, write_parquet
from tickflow.streaming.jobs import each_once

MOVE = 0.02
HOUR = 3_600_000_000  # microseconds
TICK = ["symbol", "timestamp", "price"]
TICKS = "symbol string, timestamp timestamp_ntz, price double, at bigint, hour bigint, event_day date, batch_id bigint"
ALERTS = "symbol string, timestamp timestamp_ntz, price double, low double, high double, event_day date, batch_id bigint"


def _around(ticks: DataFrame) -> DataFrame:
    """``symbol, hour, event_day`` of the hours that hold a tick, come just before
    one that does, or just after."""
    hour = F.explode(F.array(*[F.col("hour") + i for i in (-1, 0, 1)])).alias("hour")
    return ticks.select("symbol", "hour").distinct().select("symbol", hour).distinct().withColumn(
        "event_day", F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    )


def _raise_alerts(batch: DataFrame, batch_id: int, out: str, move: float) -> None:
    spark = batch.sparkSession
    found = D.decode_prices(batch, dedupe=False).where("price > 0").select(*TICK).distinct()
    found = found.withColumn("at", utc_micros(F.col("timestamp"))).withColumn("hour", F.floor(F.col("at") / HOUR))
    new = saved(found.withColumn("event_day", F.col("timestamp").cast("date")))
    stored = spark.createDataFrame([], TICKS)
    if path_exists(spark, f"{out}/ticks"):
        near = saved(_around(new))
        stored = read_table(spark, f"{out}/ticks", TICKS).where(
            F.col("event_day").isin(values_of(near, "event_day")) & (F.col("batch_id") < batch_id)
        ).join(near, ["symbol", "hour", "event_day"], "left_semi")
    stored = stored.select(*new.columns)
    fresh = saved(new.join(stored, TICK, "left_anti"))
    rows = fresh.withColumn("_new", F.lit(True)).unionByName(stored.withColumn("_new", F.lit(False)))
    judged = trailing(rows, ["symbol"], "at", HOUR, {
        "low": (F.min, F.least, "price"), "high": (F.max, F.greatest, "price"), "_revised": (F.max, F.greatest, "_new"),
    })
    far = (F.col("price") > (1 + move) * F.col("low")) | (F.col("price") < (1 - move) * F.col("high"))
    for part, name in ((judged.where("_revised").where(far).select(*TICK, "low", "high", "event_day"), "alerts"), (fresh, "ticks")):
        write_parquet(part.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{out}/{name}", ["event_day", "batch_id"])


def watch_prices(records: DataFrame, out: str, checkpoint: str, trigger: str | None = RUN_INTERVAL, move: float = MOVE):
    """Start the stream that raises alerts from the records of the price topic.
    Returns the started query."""
    return each_once(records, lambda batch, batch_id: _raise_alerts(batch, batch_id, out, move), out, checkpoint, trigger)


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts as the last micro-batch left them."""
    if not path_exists(spark, f"{out}/alerts"):
        return spark.createDataFrame([], ALERTS).drop("event_day", "batch_id")
    return read_table(spark, f"{out}/alerts", ALERTS).groupBy(*TICK).agg(F.min("low").alias("low"), F.max("high").alias("high"))
