"""Structured Streaming jobs over the raw feeds and the ticks.

Every job keeps its read positions in a checkpoint folder, so a stopped or
failed query resumes where it left off. Jobs write each micro-batch under its
own ``batch_id``, so a replayed micro-batch replaces its own output.

Records captured twice are dropped however late the copy comes, without
streaming state: the keys of records seen are a table by day, and a
micro-batch is compared with the days it holds. Copies of a record share its
time, so they fall on the same day. The watermarked join knows copies only within
its lateness bound.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.constants import ANALYTICS_TABLE, MOVING_AVG_ROWS, PRICE_TABLE, PRICE_TOPIC, RUN_INTERVAL, VOLUME_TOPIC
from tickflow.functions.times import day_start
from tickflow.operators import analytics as A
from tickflow.operators import decode as D
from tickflow.operators import windows as W
from tickflow.operators.keys import assign_ids
from tickflow.schemas import conform
from tickflow.session import saved
from tickflow.sinks.tables import path_exists, read_table, store_rows, values_of, with_time_partition, write_parquet
from tickflow.sources.feeds import RECORD_KEY
from tickflow.streaming.sources import start

TICK_ORDER = ["timestamp", "partition", "offset"]
# Ids of a micro-batch's rows start at batch_id << ID_SHIFT.
ID_SHIFT = 40

BatchHook = Callable[[int], None]
BatchWork = Callable[[DataFrame, int], None]


def _day(time: Column) -> Column:
    """The day of an instant in UTC, whatever the session zone, or of a wall
    time; 1970-01-01 when null."""
    return F.coalesce(F.date_from_unix_date(F.floor(time / 86_400_000_000).cast("int")), F.lit("1970-01-01").cast("date"))


def unseen(batch: DataFrame, batch_id: int, out: str, spark: SparkSession, key: Sequence[str], micros: Column) -> DataFrame:
    """The micro-batch's rows that no earlier one held, each once.

    They are stored in a staging folder and read back in the job's own
    session. This cuts the lineage to the stream, so that several writes do
    not read the source again, and runs them with the session's full settings
    (a streaming query's own session has adaptive execution turned off). A
    replayed micro-batch overwrites its staging folder and its list of keys.
    """
    staged = f"{out}/_staging/batch_id={batch_id}"
    batch.dropDuplicates(list(key)).withColumn("_day", _day(micros)).write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    keys = rows.select(*key, "_day").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    seen = f"{out}/_seen"
    if path_exists(spark, seen):
        earlier = read_table(spark, seen, keys.schema).where(
            F.col("_day").isin(values_of(rows, "_day")) & (F.col("batch_id") < batch_id)
        )
        rows = rows.join(earlier, _same(rows, earlier, [*key, "_day"]), "left_anti")
    write_parquet(keys, seen, ["_day", "batch_id"])
    return rows.drop("_day")


def _same(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    return reduce(Column.__and__, [left[n].eqNullSafe(right[n]) for n in names])


def drop_staging(spark: SparkSession, out: str, batch_id: int) -> None:
    """Remove the staging folder this micro-batch wrote, once its writes succeeded."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{out}/_staging/batch_id={batch_id}")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def each_once(rows: DataFrame, work: BatchWork, out: str, checkpoint: str, trigger: str | None,
               key: Sequence[str] = RECORD_KEY, micros: Column | None = None):
    """Start a stream that hands ``work`` the new rows of each micro-batch."""
    spark = rows.sparkSession
    micros = F.unix_micros("broker_ts") if micros is None else micros

    def run(batch: DataFrame, batch_id: int) -> None:
        work(unseen(batch, batch_id, out, spark, key, micros), batch_id)
        drop_staging(spark, out, batch_id)

    return start(rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), trigger)


def land_raw(records: DataFrame, out: str, checkpoint: str, trigger: str | None = None):
    """Land raw records once each, as received, in the table ``raw``
    partitioned by topic and broker day. Returns the started query."""
    def land(rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn("broker_day", _day(F.unix_micros("broker_ts"))).withColumn("batch_id", F.lit(batch_id))
        write_parquet(rows, f"{out}/raw", ["topic", "broker_day", "batch_id"])

    return each_once(records, land, out, checkpoint, trigger)


def _price_batch(batch: DataFrame, batch_id: int, out: str, hook: BatchHook | None) -> None:
    decoded = D.decode_feed(batch, D.PRICE_MEASURES).persist()
    try:
        rejects = decoded.filter(F.col("reason").isNotNull()).select(*RECORD_KEY, "value", "reason")
        write_parquet(rejects.withColumn("batch_id", F.lit(batch_id)), f"{out}/rejects", ["batch_id"])
        rows = D.valid_rows(decoded, D.PRICE_MEASURES, dedupe=False)
        rows = W.moving_average(rows, ["symbol"], TICK_ORDER, "price", "price_moving_avg", MOVING_AVG_ROWS)
        rows = assign_ids(rows.withColumn("processed_at", F.localtimestamp()), [], TICK_ORDER, batch_id << ID_SHIFT)
        rows = with_time_partition(rows, PRICE_TABLE, "hour").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if hook:
            hook(batch_id)
        rows = conform(rows, PRICE_TABLE, ("partition", "offset", "batch_id", "partition_label"))
        store_rows(rows, f"{out}/{PRICE_TABLE}", "partition_label", F.col("batch_id") == batch_id)
    finally:
        decoded.unpersist()


def load_prices(records: DataFrame, out: str, checkpoint: str, trigger: str | None = RUN_INTERVAL,
                hook: BatchHook | None = None):
    """Decode, reject, average per micro-batch and write the hourly price table."""
    return each_once(records, lambda b, i: _price_batch(b, i, out, hook), out, checkpoint, trigger)


def _volume_batch(batch: DataFrame, batch_id: int, out: str, hook: BatchHook | None) -> None:
    decoded = D.decode_feed(batch, D.VOLUME_MEASURES).persist()
    try:
        rejects = decoded.filter(F.col("reason").isNotNull()).select(*RECORD_KEY, "value", "reason")
        write_parquet(rejects.withColumn("batch_id", F.lit(batch_id)), f"{out}/rejects", ["batch_id"])
        rows = D.valid_rows(decoded, D.VOLUME_MEASURES, dedupe=False)
        rows = W.moving_average(rows, ["symbol"], TICK_ORDER, "volume", "trading_volume_moving_avg", MOVING_AVG_ROWS)
        rows = assign_ids(rows.withColumn("processed_at", F.localtimestamp()), [], TICK_ORDER, batch_id << ID_SHIFT)
        if hook:
            hook(batch_id)
        cols = ["id", "symbol", "volume", "trading_volume_moving_avg", "timestamp", "processed_at"]
        write_parquet(rows.select(*cols).withColumn("batch_id", F.lit(batch_id)), f"{out}/stock_volumes", ["batch_id"])
    finally:
        decoded.unpersist()


def load_volumes(records: DataFrame, out: str, checkpoint: str, trigger: str | None = RUN_INTERVAL,
                 hook: BatchHook | None = None):
    """Decode, reject, average per micro-batch and append the volume table."""
    return each_once(records, lambda b, i: _volume_batch(b, i, out, hook), out, checkpoint, trigger)


MEASURES = {PRICE_TOPIC: D.PRICE_MEASURES, VOLUME_TOPIC: D.VOLUME_MEASURES}
ANALYTICS_COLUMNS = [
    "id", "symbol", "price", "open_price", "high_price", "low_price", "timestamp",
    "price_moving_avg", "volume", "trading_volume_moving_avg", "price_volume_ratio", "processed_at",
]


def _analytics_batch(batch: DataFrame, batch_id: int, stored_path: str, out: str, stored_top: int) -> None:
    spark = batch.sparkSession
    p, v = (batch.where(F.col("topic") == t).select("partition", "offset", *A.ANALYTICS_KEY, *m) for t, m in MEASURES.items())
    p = W.moving_average(p, ["symbol"], TICK_ORDER, "price", "price_moving_avg", MOVING_AVG_ROWS)
    v = W.moving_average(v, ["symbol"], TICK_ORDER, "volume", "trading_volume_moving_avg", MOVING_AVG_ROWS)
    p = p.select("partition", "offset", "symbol", "timestamp", "price", "open_price", "high_price", "low_price", "price_moving_avg")
    v = v.select("partition", "offset", "symbol", "timestamp", "volume", "trading_volume_moving_avg")
    pairs = A.with_ratio(A.join_feeds(p, v))
    first = A.first_pair_per_key(pairs, A.PAIR_KEY)[0].persist()
    try:
        # Only stored keys inside this micro-batch's event-time range can
        # clash; the range filter reaches the Parquet scans.
        lo, hi = first.agg(F.min("timestamp"), F.max("timestamp")).first()
        if lo is None:
            return
        in_range = (F.col("timestamp") >= F.lit(str(lo)).cast("timestamp_ntz")) & (
            F.col("timestamp") <= F.lit(str(hi)).cast("timestamp_ntz")
        )
        held = spark.read.parquet(stored_path).filter(in_range).select(*A.ANALYTICS_KEY)
        table = f"{out}/{ANALYTICS_TABLE}"
        if path_exists(spark, table):
            earlier = spark.read.parquet(table).filter((F.col("batch_id") < batch_id) & in_range)
            held = held.unionByName(earlier.select(*A.ANALYTICS_KEY))
        fresh = first.join(held, A.ANALYTICS_KEY, "left_anti")
        fresh = fresh.withColumn("processed_at", F.localtimestamp())
        # Each micro-batch numbers its rows in its own block above every stored id.
        base = stored_top + ((batch_id + 1) << ID_SHIFT)
        rows = assign_ids(fresh, [], ["timestamp", *A.PAIR_KEY], base)
        rows = rows.select(*ANALYTICS_COLUMNS).withColumn("batch_id", F.lit(batch_id))
        write_parquet(rows, table, ["batch_id"], spread=False)  # numbering has dealt them evenly
    finally:
        first.unpersist()


def decoded_topics(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """The records of both topics as one stream of decoded rows, with ``reason``
    where one is invalid. Only those keep their payload, so that valid rows are
    decoded once and later steps move less."""
    sides = [
        D.decode_feed(records, measures).select(
            *RECORD_KEY, "broker_ts", *A.ANALYTICS_KEY, *measures, "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
        ) for records, measures in ((prices, D.PRICE_MEASURES), (volumes, D.VOLUME_MEASURES))
    ]
    return sides[0].unionByName(sides[1], allowMissingColumns=True)


def load_analytics(prices: DataFrame, volumes: DataFrame, stored_path: str, out: str, checkpoint: str,
                   trigger: str | None = RUN_INTERVAL):
    """Join the prices and volumes of each micro-batch and append new keys to
    the analytics table; keys already held (stored or appended earlier) are
    skipped."""
    spark = prices.sparkSession
    records = decoded_topics(prices, volumes).where("reason is null").drop("reason", "value")
    stored_top = spark.read.parquet(stored_path).agg(F.max("id")).first()[0] or 0
    return each_once(records, lambda b, i: _analytics_batch(b, i, stored_path, out, stored_top), out, checkpoint, trigger)


def _watermark(rows: DataFrame, lateness: str) -> int | None:
    """``lateness`` before the newest broker time of the topic that is behind, in
    microseconds; none until both topics have rows."""
    newest = rows.groupBy("topic").agg(F.max("broker_ts").alias("newest"))
    topics, mark = newest.agg(F.count("*"), F.unix_micros(F.min("newest") - F.expr(f"INTERVAL {lateness}"))).first()
    return mark if topics == 2 else None


def _half(rows: DataFrame, topic: str, side: str, value: str) -> DataFrame:
    """A topic's records, each once. They are dealt by the key that halves meet
    on, so that finding copies and joining take one move."""
    mine = rows.where(F.col("topic") == topic).repartition("symbol", "timestamp")
    once = mine.groupBy("symbol", "timestamp", "partition", "offset").agg(
        F.first("value").alias(value), F.first("broker_ts").alias("broker_ts"), F.bool_and("new").alias("new")
    )
    return once.withColumnsRenamed({c: f"{side}_{c}" for c in ("partition", "offset", "broker_ts", "new")})


def _join_batch(batch: DataFrame, batch_id: int, out: str, lateness: str, spark: SparkSession) -> None:
    """Write the pairs with a new half, and keep the rows that later ones may join.

    Two versions of the kept rows take turns, so the earlier one is there if this
    micro-batch repeats.
    """
    staged, bound = f"{out}/_staging/batch_id={batch_id}", F.expr(f"INTERVAL {lateness}")
    batch.write.mode("overwrite").parquet(staged)
    rows = spark.read.schema(batch.schema).parquet(staged).withColumn("new", F.lit(True))
    if batch_id:
        kept = read_table(spark, f"{out}/_kept/turn={(batch_id - 1) % 2}", batch.schema)
        mark = _watermark(kept, lateness)
        if mark is not None:
            rows = rows.where(F.col("broker_ts") >= F.timestamp_micros(F.lit(mark)))
        rows = rows.unionByName(kept.withColumn("new", F.lit(False)))

    p, v = _half(rows, PRICE_TOPIC, "price", "price"), _half(rows, VOLUME_TOPIC, "volume", "volume")
    pairs = p.join(v, A.ANALYTICS_KEY).where(
        (F.col("price_new") | F.col("volume_new"))
        & F.col("price_broker_ts").between(F.col("volume_broker_ts") - bound, F.col("volume_broker_ts") + bound)
    ).drop("price_new", "volume_new")
    pairs = A.with_ratio(pairs).withColumn("event_day", day_start(F.col("timestamp")).cast("date"))
    write_parquet(pairs.withColumn("batch_id", F.lit(batch_id).cast("bigint")), out, ["event_day", "batch_id"])

    mark = _watermark(rows, lateness)
    if mark is not None:
        rows = rows.where(F.col("broker_ts") + bound >= F.timestamp_micros(F.lit(mark)))
    rows.drop("new").distinct().write.mode("overwrite").parquet(f"{out}/_kept/turn={batch_id % 2}")


def join_watermarked(prices: DataFrame, volumes: DataFrame, out: str, checkpoint: str,
                     lateness: str = "10 minutes", trigger: str | None = None):
    """Join of two streams of records on exact symbol and timestamp, across
    micro-batches. The two halves of a pair must reach the broker within
    ``lateness`` of each other. Event times may be of any age.

    The watermark follows the broker time of the topic that is behind, at a
    distance of ``lateness``. Records older than that when they arrive are
    dropped, so only rows less than ``lateness`` older than the watermark are
    kept for later halves and to know copies by.
    """
    spark = prices.sparkSession
    columns = [*RECORD_KEY, "broker_ts", "symbol", "timestamp"]
    rows = D.decode_prices(prices, dedupe=False).select(*columns, F.col("price").alias("value")).union(
        D.decode_volumes(volumes, dedupe=False).select(*columns, F.col("volume").alias("value"))
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        _join_batch(batch, batch_id, out, lateness, spark)
        drop_staging(spark, out, batch_id)

    return start(rows.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), trigger)


def _carry_batch(batch: DataFrame, batch_id: int, out: str, rows_n: int) -> None:
    """Averages over this micro-batch's prices, with each symbol's last rows
    of earlier micro-batches as context; then store the new last rows.

    Context rows are ordered before the batch's own rows.
    """
    spark = batch.sparkSession
    # Kept, since averages and last rows are both made from them.
    rows = saved(D.valid_rows(D.decode_feed(batch, D.PRICE_MEASURES), D.PRICE_MEASURES, dedupe=False).select(
        "partition", "offset", "symbol", "timestamp", "price"
    ))
    tails_root = f"{out}/_tails"
    ctx = None
    if batch_id > 0 and path_exists(spark, f"{tails_root}/batch_id={batch_id - 1}"):
        ctx = spark.read.parquet(f"{tails_root}/batch_id={batch_id - 1}").select(rows.columns)
    if rows.isEmpty():
        if ctx is not None:
            ctx.write.mode("overwrite").parquet(f"{tails_root}/batch_id={batch_id}")
        return
    marked = rows.withColumn("_k", F.lit(1))
    if ctx is not None:
        marked = marked.unionByName(ctx.withColumn("_k", F.lit(0)))
    order = ["_k", *TICK_ORDER]
    averaged = W.moving_average(marked, ["symbol"], order, "price", "price_moving_avg", rows_n)
    write_parquet(
        averaged.filter(F.col("_k") == 1).drop("_k").withColumn("batch_id", F.lit(batch_id)),
        f"{out}/averages", ["batch_id"],
    )
    placed = W.positions(marked, ["symbol"], order, "_pos")
    counts = marked.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    tails = placed.join(counts, "symbol").filter(F.col("_pos") > F.col("_n") - (rows_n - 1))
    tails.select(*rows.columns).write.mode("overwrite").parquet(f"{tails_root}/batch_id={batch_id}")


def continuous_average(records: DataFrame, out: str, checkpoint: str, rows_n: int = MOVING_AVG_ROWS,
                       trigger: str | None = RUN_INTERVAL):
    """Five-row price averages that carry over between micro-batches.

    Each micro-batch's rows are ordered by event time within the batch and
    follow the symbol's last ``rows_n - 1`` rows of earlier micro-batches,
    kept as a small per-batch table (at most ``rows_n - 1`` rows per symbol).
    A replayed micro-batch reads the same earlier table and rewrites its own
    output.
    """
    return each_once(records, lambda b, i: _carry_batch(b, i, out, rows_n), out, checkpoint, trigger)


# Keeps streaming state on the executors' disks, so that it need not fit in memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def high_low(ticks: DataFrame, out: str, checkpoint: str, trigger: str | None = None):
    """Last, highest and lowest price and tick count per symbol, for the life of
    the stream. Each tick_id counts once.

    The figures and the ids seen are Spark's streaming state, in the checkpoint.
    Each micro-batch writes all symbols' figures over those of the one before
    the last, so a reader finds a whole table and disk use does not grow.
    """
    spark = ticks.sparkSession
    once = ticks.where(F.col("price").isNotNull()).dropDuplicates(["tick_id"])
    figures = once.groupBy("symbol").agg(
        F.max(F.struct("ts", "tick_id", "price")).alias("last"), F.max("price").alias("high_price"),
        F.min("price").alias("low_price"), F.count("*").alias("ticks"),
    )

    def publish(rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/summary/turn={batch_id % 2}")

    writer = figures.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKSDB)
    try:
        return start(writer, trigger)
    finally:
        spark.conf.set(setting, before)
