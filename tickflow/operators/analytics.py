"""Joining the price and volume feeds, and the analytics key rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import utc_micros

PAIR_KEY = ["price_partition", "price_offset", "volume_partition", "volume_offset"]
ANALYTICS_KEY = ["symbol", "timestamp"]


def price_volume_ratio(price: Column, volume: Column) -> Column:
    """price / volume; null if either is null.

    A zero volume gives +infinity, -infinity or NaN as the price is positive,
    negative or zero, the values the analytics table stores.
    """
    by_zero = (
        F.when(price > 0, F.lit(float("inf")))
        .when(price < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )
    return (
        F.when(price.isNull() | volume.isNull(), F.lit(None).cast("double"))
        .when(volume == 0, by_zero)
        .otherwise(price / volume)
    )


def join_feeds(prices: DataFrame, volumes: DataFrame, extra_keys: list[Column] | None = None) -> DataFrame:
    """Inner join of price and volume rows on exact symbol and timestamp.

    Unmatched rows drop; m price rows and n volume rows of one key give m x n
    pairs. ``prices`` and ``volumes`` need partition, offset, symbol and
    timestamp. Other columns are kept; a name on both sides is prefixed with
    ``price_`` and ``volume_`` (as partition and offset always are).
    """
    keys = {"symbol", "timestamp"}
    clash = (set(prices.columns) & set(volumes.columns)) - keys
    p = prices.withColumnsRenamed({c: f"price_{c}" for c in clash})
    v = volumes.withColumnsRenamed(
        {**{c: f"volume_{c}" for c in clash}, "symbol": "_vs", "timestamp": "_vt"}
    )
    cond = (p["symbol"] == v["_vs"]) & (p["timestamp"] == v["_vt"])
    for c in extra_keys or []:
        cond = cond & c
    return p.join(v, cond, "inner").drop("_vs", "_vt")


def with_ratio(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("price_volume_ratio", price_volume_ratio(F.col("price"), F.col("volume")))


def unpaired(mine: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of ``mine`` with no row of ``other`` on exact (symbol, timestamp)."""
    return mine.join(other.select(*ANALYTICS_KEY), ANALYTICS_KEY, "left_anti")


def near_misses(prices: DataFrame, volumes: DataFrame, max_gap_us: int = 1000) -> DataFrame:
    """Price and volume rows of one symbol 1 to ``max_gap_us`` microseconds apart.

    A band join run as an equi-join: rows are bucketed by ``max_gap_us`` and
    each volume row is offered to its own and both neighbouring buckets, so
    every pair within the band meets exactly once.
    """
    def bucket(micros: Column) -> Column:
        """Start of the bucket, in whole numbers: doubles lose microseconds."""
        return micros - F.pmod(micros, F.lit(max_gap_us))

    p = prices.select(
        F.col("partition").alias("price_partition"),
        F.col("offset").alias("price_offset"),
        "symbol",
        F.col("timestamp").alias("price_timestamp"),
        utc_micros(F.col("timestamp")).alias("_pus"),
    ).withColumn("_bk", bucket(F.col("_pus")))
    v = volumes.select(
        F.col("partition").alias("volume_partition"),
        F.col("offset").alias("volume_offset"),
        F.col("symbol").alias("_vs"),
        F.col("timestamp").alias("volume_timestamp"),
        utc_micros(F.col("timestamp")).alias("_vus"),
    )
    v = v.withColumn(
        "_vbk", F.explode(F.array(*[bucket(F.col("_vus")) + shift for shift in (-max_gap_us, 0, max_gap_us)]))
    )
    gap = F.col("_vus") - F.col("_pus")
    pairs = p.join(v, (p["symbol"] == v["_vs"]) & (p["_bk"] == v["_vbk"]), "inner")
    pairs = pairs.filter((F.abs(gap) >= 1) & (F.abs(gap) <= max_gap_us))
    return pairs.select(*PAIR_KEY, "symbol", "price_timestamp", "volume_timestamp", gap.cast("long").alias("gap_us"))


def pair_counts(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Per analytics key, the rows on each side and the pairs they make,
    without making them: m price rows and n volume rows give m x n pairs."""
    count = F.count(F.lit(1))
    p = prices.groupBy(*ANALYTICS_KEY).agg(count.alias("price_rows"))
    v = volumes.groupBy(*ANALYTICS_KEY).agg(count.alias("volume_rows"))
    return p.join(v, ANALYTICS_KEY).withColumn("pairs", F.col("price_rows") * F.col("volume_rows"))


def key_conflicts(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Analytics keys that the join produces two or more times.

    Ratios depend on values only, so each side is reduced to its distinct
    values before they meet.
    """
    keys = pair_counts(prices, volumes).where("pairs >= 2")
    values = prices.join(keys, ANALYTICS_KEY, "left_semi").distinct().join(volumes.distinct(), ANALYTICS_KEY)
    ratios = with_ratio(values).groupBy(*ANALYTICS_KEY).agg(
        F.count_distinct("price_volume_ratio").alias("distinct_ratios")
    )
    return keys.join(ratios, ANALYTICS_KEY).select(
        *ANALYTICS_KEY, "pairs", "price_rows", "volume_rows", "distinct_ratios"
    )


def with_first(pairs: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_first``: whether a pair is the first of its analytics key by
    ``order``, which is unique and has no nulls.

    The least place of each key is an aggregate over the columns of ``order``
    alone, so a key's pairs are never sorted in one task.
    """
    least = pairs.groupBy(*ANALYTICS_KEY).agg(F.min(F.struct(*order)).alias("_least"))
    return pairs.join(least, ANALYTICS_KEY).withColumn("_first", F.struct(*order) == F.col("_least")).drop("_least")


def first_pair_per_key(pairs: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split pairs into the first per analytics key (by ``order``) and the rest.

    The first pair is chosen with an aggregate, so a key's pairs are never
    sorted in one task; the rest are found by an anti join on the pair key.
    """
    cols = pairs.columns
    first = pairs.groupBy(*ANALYTICS_KEY).agg(
        F.min_by(F.struct(*cols), F.struct(*order)).alias("_f")
    ).select("_f.*")
    rest = pairs.join(first.select(*PAIR_KEY), PAIR_KEY, "left_anti")
    return first, rest
