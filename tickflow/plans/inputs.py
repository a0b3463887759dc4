"""Reading the input tables of a data folder, and the derived feeds every
job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import decode as D
from tickflow.operators.runs import assign_runs
from tickflow.sources.feeds import read_feed

PRICE_FEED = "price_feed"
VOLUME_FEED = "volume_feed"
COMMITS = "offset_commits"
TICKS = "ticks"
STORED_ANALYTICS = "stored_analytics"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, PRICE_FEED))


def raw_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, VOLUME_FEED))


def raw_both(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_prices(spark, data_dir).unionByName(raw_volumes(spark, data_dir))


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, COMMITS).select(
        "group_id", "topic", F.col("partition").cast("int"), F.col("next_offset").cast("bigint"),
        F.col("committed_at").cast("timestamp"), "run_id",
    )


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid price rows of the whole feed, one per distinct record."""
    return D.decode_prices(raw_prices(spark, data_dir))


def volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid volume rows of the whole feed, one per distinct record."""
    return D.decode_volumes(raw_volumes(spark, data_dir))


def prices_with_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid price rows with the load run that consumed each."""
    return assign_runs(D.decode_prices(raw_prices(spark, data_dir), dedupe=False), commits(spark, data_dir), copies=True)


def volumes_with_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid volume rows with the load run that consumed each."""
    return assign_runs(D.decode_volumes(raw_volumes(spark, data_dir), dedupe=False), commits(spark, data_dir), copies=True)


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulated ticks, each tick_id once, ticks without a price left out."""
    t = table(spark, data_dir, TICKS).select(
        F.col("tick_id").cast("bigint"), "symbol", F.col("ts").cast("timestamp_ntz"),
        F.col("price").cast("double"), F.col("base_volume").cast("bigint"),
    )
    return t.filter(F.col("price").isNotNull()).dropDuplicates(["tick_id"])


def stored_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, STORED_ANALYTICS)
