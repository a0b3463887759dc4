"""Queries that pair price and volume ticks, and audit analytics keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import analytics as A
from tickflow.operators.keys import assign_ids, max_id
from tickflow.operators.windows import running_extremes
from tickflow.plans import averages as AV
from tickflow.plans import inputs as I
from tickflow.session import job_dir, persisted
from tickflow.sinks.tables import read_table, write_parquet

PRICES = ["price", "open_price", "high_price", "low_price"]
ANALYTICS_COLUMNS = [
    "id", "symbol", "price", "open_price", "high_price", "low_price", "timestamp",
    "price_moving_avg", "volume", "trading_volume_moving_avg", "price_volume_ratio", "processed_at",
]


def whole_feed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid price row paired with every valid volume row of its exact
    (symbol, timestamp), with both whole-feed moving averages and the ratio."""
    p = AV.with_price_avg(I.prices(spark, data_dir)).select(
        "partition", "offset", "symbol", "timestamp", *PRICES, "price_moving_avg"
    )
    v = AV.with_volume_avg(I.volumes(spark, data_dir)).select(
        "partition", "offset", "symbol", "timestamp", "volume", "trading_volume_moving_avg"
    )
    return A.with_ratio(A.join_feeds(p, v))


def join_price_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-feed price-volume pairs with averages and price_volume_ratio."""
    return whole_feed_pairs(spark, data_dir).select(
        *A.PAIR_KEY, "symbol", "timestamp", *PRICES, "price_moving_avg",
        "volume", "trading_volume_moving_avg", "price_volume_ratio",
    )


def price_traded_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every traded volume with its symbol's latest price at that moment.

    Of several records of one tick, the last to arrive counts. Both feeds meet in
    one grouping by tick, and the latest price is the running maximum of (time,
    price), so a hot symbol's ticks are spread over many tasks. Volumes before
    their symbol's first price have none.
    """
    arrived = F.struct("broker_ts", "partition", "offset")
    p = I.prices(spark, data_dir).where("price is not null").select("symbol", "timestamp", arrived.alias("p"), "price")
    v = I.volumes(spark, data_dir).where("volume is not null").select("symbol", "timestamp", arrived.alias("v"), "volume")
    ticks = p.unionByName(v, allowMissingColumns=True).groupBy("symbol", "timestamp").agg(
        F.max_by("price", "p").alias("_price"), F.max_by("volume", "v").alias("volume")
    )
    quote = F.when(F.col("_price").isNotNull(), F.struct("timestamp", F.col("_price").alias("price")))
    quoted = running_extremes(ticks.withColumn("_quote", quote), ["symbol"], ["timestamp"], "_quote", "_last", "_first")
    return quoted.where("volume is not null").select(
        "symbol", "timestamp", "volume", "_last.price", F.col("_last.timestamp").alias("price_timestamp"),
        (F.col("_last.price") * F.col("volume")).alias("turnover"),
    )


def pairs_of_runs(prices: DataFrame, volumes: DataFrame, run: str = "run_id") -> DataFrame:
    """Pairs whose two halves were consumed in the same run (or both after
    the last commit), from rows with their run and run-scoped average. ``run``
    names the column that tells the run."""
    p = prices.select("partition", "offset", run, "symbol", "timestamp", *PRICES, "price_moving_avg")
    v = volumes.select(
        "partition", "offset", F.col(run).alias("_vrun"), "symbol", "timestamp",
        "volume", "trading_volume_moving_avg",
    )
    return A.with_ratio(A.join_feeds(p, v, [F.col(run).eqNullSafe(F.col("_vrun"))]).drop("_vrun"))


def run_scoped_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-scoped pairs of the whole feeds."""
    return pairs_of_runs(AV.run_scoped_price_rows(spark, data_dir), AV.run_scoped_volume_rows(spark, data_dir))


def run_scoped_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-volume pairs consumed in the same load run, as the loader joins them."""
    return run_scoped_pairs(spark, data_dir).select(
        *A.PAIR_KEY, "run_id", "symbol", "timestamp", "price", "price_moving_avg",
        "volume", "trading_volume_moving_avg", "price_volume_ratio",
    )


def split_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-feed pairs whose price and volume halves were read in different runs."""
    p = I.prices_with_runs(spark, data_dir).select(
        "partition", "offset", "symbol", "timestamp", "price", F.col("run_id").alias("price_run_id")
    )
    v = I.volumes_with_runs(spark, data_dir).select(
        "partition", "offset", "symbol", "timestamp", "volume", F.col("run_id").alias("volume_run_id")
    )
    pairs = A.with_ratio(A.join_feeds(p, v)).filter(~F.col("price_run_id").eqNullSafe(F.col("volume_run_id")))
    return pairs.select(
        *A.PAIR_KEY, "symbol", "timestamp", "price_run_id", "volume_run_id", "price", "volume", "price_volume_ratio"
    )


def unpaired_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks of either feed with no exact partner in the other feed."""
    cols = ["topic", "partition", "offset", "symbol", "timestamp"]
    p = I.prices(spark, data_dir).select(*cols)
    v = I.volumes(spark, data_dir).select(*cols)
    return A.unpaired(p, v).unionByName(A.unpaired(v, p)).select(*cols)


def near_miss_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and volume ticks of one symbol 1 to 1,000 microseconds apart."""
    return A.near_misses(I.prices(spark, data_dir), I.volumes(spark, data_dir), 1000)


def zero_volume_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined ticks with volume 0 and the ratio stored for them."""
    p = I.prices(spark, data_dir).select("partition", "offset", "symbol", "timestamp", "price")
    v = I.volumes(spark, data_dir).filter(F.col("volume") == 0).select(
        "partition", "offset", "symbol", "timestamp", "volume"
    )
    pairs = A.with_ratio(A.join_feeds(p, v))
    return pairs.select(*A.PAIR_KEY, "symbol", "timestamp", "price", "price_volume_ratio")


def _pair_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined pairs reduced to their analytics key and record keys; no averages."""
    p = I.prices(spark, data_dir).select("partition", "offset", "symbol", "timestamp", "price")
    v = I.volumes(spark, data_dir).select("partition", "offset", "symbol", "timestamp", "volume")
    return A.with_ratio(A.join_feeds(p, v))


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The analytics key and measure of every valid price and volume row."""
    return (I.prices(spark, data_dir).select(*A.ANALYTICS_KEY, "price"),
            I.volumes(spark, data_dir).select(*A.ANALYTICS_KEY, "volume"))


def new_analytics_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined (symbol, timestamp) keys the stored analytics table lacks."""
    counts = A.pair_counts(*_sides(spark, data_dir)).select(*A.ANALYTICS_KEY, "pairs")
    stored = I.stored_analytics(spark, data_dir).select(*A.ANALYTICS_KEY)
    return counts.join(stored, A.ANALYTICS_KEY, "left_anti")


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics keys the whole-feed join produces more than once."""
    return A.key_conflicts(*_sides(spark, data_dir))


def stored_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the stored analytics table held by more than one row."""
    s = I.stored_analytics(spark, data_dir)
    agg = s.groupBy(*A.ANALYTICS_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )
    return agg.filter(F.col("rows") >= 2)


def replayed_key_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored analytics rows next to re-arrived pairs of the same key."""
    s = I.stored_analytics(spark, data_dir).select(
        "id", "symbol", "timestamp", F.col("price").alias("stored_price"), F.col("volume").alias("stored_volume")
    )
    pairs = _pair_keys(spark, data_dir).select(
        *A.PAIR_KEY, "symbol", "timestamp", F.col("price").alias("new_price"), F.col("volume").alias("new_volume")
    )
    j = s.join(pairs, A.ANALYTICS_KEY)
    same = F.col("stored_price").eqNullSafe(F.col("new_price")) & F.col("stored_volume").eqNullSafe(
        F.col("new_volume")
    )
    return j.select(
        "id", *A.PAIR_KEY, "symbol", "timestamp", "stored_price", "new_price", "stored_volume", "new_volume",
        same.alias("same"),
    )


def merge_analytics(spark: SparkSession, data_dir: str, out: str | None = None, stored_path: str | None = None) -> DataFrame:
    """Merge whole-feed pairs into the stored analytics table.

    Stored rows stay as they are. Each key the table lacks gets its first
    pair (smallest price record, then volume record), with a new id above
    every stored id and one shared processed_at. Other pairs go to a rejects
    table beside the merged table. Merging the result again adds nothing.
    ``stored_path`` names the analytics table to merge into (default: the
    data folder's stored table).
    """
    out = out or job_dir(spark, "analytics_merge")
    source = spark.read.parquet(stored_path) if stored_path else I.stored_analytics(spark, data_dir)
    stored = source.select(*ANALYTICS_COLUMNS)
    with persisted(whole_feed_pairs(spark, data_dir)) as (pairs,):
        _write_merge(pairs, stored, out)
    return read_table(spark, f"{out}/analytics").select(*ANALYTICS_COLUMNS)


def _write_merge(pairs: DataFrame, stored: DataFrame, out: str) -> None:
    """Write the merged table and the pairs it has no place for."""
    first, rest = A.first_pair_per_key(pairs, A.PAIR_KEY)
    fresh = first.join(stored.select(*A.ANALYTICS_KEY), A.ANALYTICS_KEY, "left_anti")
    stamped = fresh.withColumn("processed_at", F.localtimestamp())
    new_rows = assign_ids(stamped, ["symbol"], ["timestamp"], max_id(stored)).select(*ANALYTICS_COLUMNS)
    merged = stored.unionByName(new_rows)
    write_parquet(merged, f"{out}/analytics")
    stored_keys = stored.select(*A.ANALYTICS_KEY).withColumn("_stored", F.lit(True))
    rejects = (
        rest.withColumn("reason", F.lit("repeated key"))
        .unionByName(
            first.join(stored_keys, A.ANALYTICS_KEY, "left_semi").withColumn("reason", F.lit("already stored"))
        )
    )
    write_parquet(rejects, f"{out}/rejects")


# Reference SQL (DuckDB, tables as views by name).
STORED_KEY_CONFLICTS_SQL = """
SELECT symbol, "timestamp", count(*) AS "rows", min(id) AS min_id, max(id) AS max_id
FROM stored_analytics GROUP BY symbol, "timestamp" HAVING count(*) >= 2
"""
