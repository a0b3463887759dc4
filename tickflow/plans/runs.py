"""Queries over load runs: which run read each record, restart points, lag,
outages, per-run counts and batch cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.constants import BATCH_MAX_MESSAGES, BATCH_MAX_SECONDS
from tickflow.operators import decode as D
from tickflow.operators import runs as R
from tickflow.operators.batches import cut
from tickflow.plans import averages as AV
from tickflow.plans import inputs as I
from tickflow.session import saved
from tickflow.sources.feeds import RECORD_KEY, distinct_records


def assign_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded load run that consumed each record of both feeds."""
    recs = distinct_records(I.raw_both(spark, data_dir).select(*RECORD_KEY))
    return R.assign_runs(recs, I.commits(spark, data_dir)).select(*RECORD_KEY, "run_id", "run_at")


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records at or past each partition's last committed position."""
    pending = R.pending_records(I.raw_both(spark, data_dir), I.commits(spark, data_dir))
    return distinct_records(pending).select(*RECORD_KEY, "broker_ts", "value")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each loader's committed position trails each partition's end."""
    recs = I.raw_both(spark, data_dir).select(*RECORD_KEY)
    rp = R.restart_points(I.commits(spark, data_dir)).select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), "committed_offset"
    )
    j = recs.join(rp, (recs["topic"] == rp["_t"]) & (recs["partition"] == rp["_p"]), "left")
    behind = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    agg = j.groupBy("topic", "partition").agg(
        F.max("committed_offset").alias("committed_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count_distinct(F.when(behind, F.col("offset"))).alias("pending"),
    )
    return agg.select(
        R.loader_group(F.col("topic")).alias("group_id"), "topic", "partition", "committed_offset", "end_offset", "pending"
    )


def consumer_outages(spark: SparkSession, data_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Stops of each loader group (gaps between consecutive runs longer than
    ``gap_minutes``) and the backlog the first run after each stop consumed."""
    runs = R.run_times(I.commits(spark, data_dir))
    w = Window.partitionBy("group_id").orderBy("run_at", "run_id")
    stops = (
        runs.withColumn("stopped_at", F.lag("run_at").over(w))
        .filter(F.col("stopped_at").isNotNull())
        .filter(F.col("run_at") - F.col("stopped_at") > F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"))
    )
    recs = R.assign_runs(
        distinct_records(I.raw_both(spark, data_dir).select(*RECORD_KEY)), I.commits(spark, data_dir)
    )
    backlog = recs.filter(F.col("run_id").isNotNull()).groupBy("topic", "run_id").agg(
        F.count(F.lit(1)).alias("backlog")
    )
    out = stops.join(backlog, ["topic", "run_id"], "left")
    return out.select(
        "group_id",
        "stopped_at",
        F.col("run_at").alias("resumed_at"),
        F.col("run_id").alias("resume_run_id"),
        F.coalesce("backlog", F.lit(0)).cast("long").alias("backlog"),
    )


def run_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load run: records read, valid rows and joined pairs, per feed.

    Each feed is decoded and its records are assigned to runs once.
    """
    from tickflow.plans.pairs import pairs_of_runs

    commits = I.commits(spark, data_dir)

    def in_runs(raw: DataFrame, measures: list[str]) -> DataFrame:
        decoded = D.decode_feed(raw, measures).select(*RECORD_KEY, "symbol", "timestamp", *measures, F.col("reason").isNull().alias("valid"))
        return saved(R.assign_runs(decoded, commits, copies=True).drop("topic", "run_at"))

    prices, volumes = in_runs(I.raw_prices(spark, data_dir), D.PRICE_MEASURES), in_runs(I.raw_volumes(spark, data_dir), D.VOLUME_MEASURES)
    valid_prices, valid_volumes = prices.where("valid").drop("valid"), volumes.where("valid").drop("valid")
    in_run = {"keys": ("run_id", "symbol")}
    pairs = pairs_of_runs(AV.with_price_avg(valid_prices, **in_run), AV.with_volume_avg(valid_volumes, **in_run))

    def tally(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).select("run_id", F.lit(name).alias("stage"), "n")

    parts = [
        tally(prices, "price_records"),
        tally(volumes, "volume_records"),
        tally(valid_prices, "price_valid"),
        tally(valid_volumes, "volume_valid"),
        tally(pairs, "joined"),
        commits.select("run_id").distinct().select("run_id", F.lit("run").alias("stage"), F.lit(0).cast("long").alias("n")),
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    stages = ["price_records", "volume_records", "price_valid", "volume_valid", "joined"]
    return long.groupBy("run_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("n"))), F.lit(0)).cast("long").alias(s) for s in stages]
    )


def bounded_batches(spark: SparkSession, data_dir: str, max_messages: int = BATCH_MAX_MESSAGES,
                    max_seconds: float = BATCH_MAX_SECONDS) -> DataFrame:
    """The batches in which each run takes a topic's messages as they arrive.

    A batch ends at ``max_messages`` decodable messages, or when messages have
    come for ``max_seconds``. Undecodable records are read without counting.
    """
    messages = D.decode_feed(I.raw_both(spark, data_dir), []).where("is_object").select(*RECORD_KEY, "broker_ts")
    counted = R.assign_runs(messages, I.commits(spark, data_dir), copies=True)
    batches = cut(counted, ["topic", "run_id"], ["broker_ts", "partition", "offset"], max_messages, max_seconds)
    span = F.unix_micros("last_broker_ts") - F.unix_micros("first_broker_ts")
    return batches.select(
        "topic", "run_id", "batch", "messages", "first_broker_ts", "last_broker_ts", (span / 1e6).alias("span_s")
    )


# Reference SQL (DuckDB, tables as views by name) for the run queries.
_LOADER_COMMITS = """
loader AS (
  SELECT * FROM offset_commits
  WHERE (topic = 'stock_prices' AND group_id = 'price-loader')
     OR (topic = 'stock_volumes' AND group_id = 'volume-loader')),
restart AS (
  SELECT group_id, topic, "partition",
         arg_max(next_offset, (committed_at, next_offset)) AS committed_offset
  FROM loader GROUP BY group_id, topic, "partition")
"""

RECORD_RUNS_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset"
  FROM (SELECT topic, "partition", "offset" FROM price_feed
        UNION ALL SELECT topic, "partition", "offset" FROM volume_feed)),
""" + _LOADER_COMMITS + """,
cands AS (
  SELECT r.topic, r."partition", r."offset", c.run_id, c.committed_at AS run_at,
         row_number() OVER (PARTITION BY r.topic, r."partition", r."offset"
                            ORDER BY c.committed_at, c.next_offset) AS rn
  FROM records r JOIN loader c
    ON c.topic = r.topic AND c."partition" = r."partition" AND c.next_offset > r."offset")
SELECT r.topic, r."partition", r."offset", c.run_id, c.run_at
FROM records r LEFT JOIN (SELECT * FROM cands WHERE rn = 1) c
  ON c.topic = r.topic AND c."partition" = r."partition" AND c."offset" = r."offset"
"""

RESUME_POINTS_SQL = """
WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", broker_ts, value
  FROM (SELECT * FROM price_feed UNION ALL SELECT * FROM volume_feed)),
""" + _LOADER_COMMITS + """
SELECT r.topic, r."partition", r."offset", r.broker_ts, r.value
FROM records r LEFT JOIN restart s ON s.topic = r.topic AND s."partition" = r."partition"
WHERE s.committed_offset IS NULL OR r."offset" >= s.committed_offset
"""

CONSUMER_LAG_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset"
  FROM (SELECT topic, "partition", "offset" FROM price_feed
        UNION ALL SELECT topic, "partition", "offset" FROM volume_feed)),
""" + _LOADER_COMMITS + """
SELECT CASE r.topic WHEN 'stock_prices' THEN 'price-loader' WHEN 'stock_volumes' THEN 'volume-loader' END AS group_id,
       r.topic, r."partition", max(s.committed_offset) AS committed_offset,
       max(r."offset") + 1 AS end_offset,
       count(*) FILTER (WHERE s.committed_offset IS NULL OR r."offset" >= s.committed_offset) AS pending
FROM records r LEFT JOIN restart s ON s.topic = r.topic AND s."partition" = r."partition"
GROUP BY r.topic, r."partition"
"""
