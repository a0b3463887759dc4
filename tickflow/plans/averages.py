"""Moving averages and tick order over the decoded feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.constants import MOVING_AVG_ROWS
from tickflow.operators import windows as W
from tickflow.plans import inputs as I

TICK_ORDER = ["timestamp", "partition", "offset"]


def with_price_avg(rows: DataFrame, keys=("symbol",), **kw) -> DataFrame:
    return W.moving_average(rows, list(keys), TICK_ORDER, "price", "price_moving_avg", MOVING_AVG_ROWS, **kw)


def with_volume_avg(rows: DataFrame, keys=("symbol",), **kw) -> DataFrame:
    return W.moving_average(
        rows, list(keys), TICK_ORDER, "volume", "trading_volume_moving_avg", MOVING_AVG_ROWS, **kw
    )


def price_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-row moving average of price per symbol over the whole price feed."""
    rows = with_price_avg(I.prices(spark, data_dir))
    return rows.select("partition", "offset", "symbol", "timestamp", "price", "price_moving_avg")


def volume_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-row moving average of volume per symbol over the whole volume feed."""
    rows = with_volume_avg(I.volumes(spark, data_dir))
    return rows.select("partition", "offset", "symbol", "timestamp", "volume", "trading_volume_moving_avg")


def run_scoped_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid price rows with their run and the average restarted in every run."""
    return with_price_avg(I.prices_with_runs(spark, data_dir), keys=("run_id", "symbol"))


def run_scoped_volume_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_volume_avg(I.volumes_with_runs(spark, data_dir), keys=("run_id", "symbol"))


def run_scoped_price_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-row price average per symbol, restarted in every load run."""
    return run_scoped_price_rows(spark, data_dir).select(
        "partition", "offset", "run_id", "symbol", "timestamp", "price", "price_moving_avg"
    )


def run_scoped_volume_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-row volume average per symbol, restarted in every load run."""
    return run_scoped_volume_rows(spark, data_dir).select(
        "partition", "offset", "run_id", "symbol", "timestamp", "volume", "trading_volume_moving_avg"
    )


def batch_scope_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, how many price averages differ from the whole-feed average."""
    scoped = run_scoped_price_avg(spark, data_dir).select(
        "partition", "offset", "run_id", F.col("price_moving_avg").alias("_run_avg")
    )
    whole = price_moving_avg(spark, data_dir).select(
        "partition", "offset", F.col("price_moving_avg").alias("_all_avg")
    )
    j = scoped.join(whole, ["partition", "offset"])
    a, b = F.col("_run_avg"), F.col("_all_avg")
    changed = (a.isNull() != b.isNull()) | (
        a.isNotNull() & b.isNotNull() & (F.abs(a - b) > F.lit(1e-9) * F.abs(b))
    )
    return j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(changed, 1)).alias("changed")
    )


def tick_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's valid price ticks numbered in event-time order."""
    rows = W.positions(I.prices(spark, data_dir), ["symbol"], TICK_ORDER, "position")
    return rows.select("partition", "offset", "symbol", "timestamp", "position")


def latest_quote_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest valid price tick, its moving average and tick count."""
    rows = price_moving_avg(spark, data_dir)
    latest = F.max_by(
        F.struct("timestamp", "price", "price_moving_avg"), F.struct(*TICK_ORDER)
    )
    agg = rows.groupBy("symbol").agg(latest.alias("_l"), F.count(F.lit(1)).alias("ticks"))
    return agg.select("symbol", "_l.timestamp", "_l.price", "_l.price_moving_avg", "ticks")
