"""Loading the price, volume and analytics tables, as the scheduled loader
does, plus replay, backfill and time-range reads.

A load starts where the last one into the same folder stopped and reads only
what came since. It appends; rows stored earlier stay as they are. Its last step
records its number and the new positions, and only then do its rows count (see
``tickflow.sinks.positions``). A load that was cut off runs again under its
number and replaces what it left.

The price table is partitioned by event hour
(``partition_label=stock_prices_YYYY_MM_DD_HH``), so an hour can be rebuilt on
its own; the analytics table by event day, so a load looks for its keys on the
days it holds. Stored rows also name their run, load and source record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.constants import ANALYTICS_TABLE, PRICE_TABLE, PRICE_TOPIC, VOLUME_TABLE, VOLUME_TOPIC
from tickflow.functions.times import period_end, period_start
from tickflow.operators import analytics as A
from tickflow.operators import decode as D
from tickflow.operators import runs as R
from tickflow.operators.keys import assign_ids, max_id
from tickflow.plans import averages as AV
from tickflow.plans import inputs as I
from tickflow.plans.pairs import ANALYTICS_COLUMNS, PRICES, pairs_of_runs
from tickflow.schemas import conform, table_schema
from tickflow.session import job_dir, persisted
from tickflow.sinks.positions import Progress, any_of, next_positions, progress, record, unread
from tickflow.sinks.tables import (
    finish_replacing, jdbc_append, path_exists, read_table, store_rows, values_of, with_time_partition, write_parquet, write_with_retry,
)

PRICE_COLUMNS = ["id", "symbol", *PRICES, "timestamp", "processed_at", "price_moving_avg"]
VOLUME_COLUMNS = ["id", "symbol", "volume", "trading_volume_moving_avg", "timestamp", "processed_at"]
COLUMNS = {PRICE_TABLE: PRICE_COLUMNS, VOLUME_TABLE: VOLUME_COLUMNS, ANALYTICS_TABLE: ANALYTICS_COLUMNS}
TIME_ORDER = ["timestamp", "partition", "offset"]

SOURCE = ["partition", "offset"]
ORIGIN = {"run_id": T.StringType(), "load_id": T.LongType(), "partition": T.IntegerType(), "offset": T.LongType()}
REJECTS = "topic string, partition int, offset bigint, value binary, reason string, load_id bigint"

# Ids of a load's rows start at load_id << ID_SHIFT, so none have to be looked up.
ID_SHIFT = 40


def wall_time(t: dt.datetime) -> Column:
    """A wall-time literal, independent of the session and process zones."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


@contextmanager
def loading(spark: SparkSession, out: str, feeds: dict[str, tuple[DataFrame, list[str]]],
            start: dict[tuple[str, int], int] | None = None, copies: bool = False) -> Iterator[tuple[dict[str, DataFrame], Progress]]:
    """One load of the topics in ``feeds`` (raw records and measures): their new
    valid rows, and the load as it will be recorded.

    With ``copies``, rows of records captured twice come twice, for ``in_runs``.
    ``start`` has the positions of the first load into ``out``. Each new record
    is decoded once. Invalid ones go to the load's part of the rejects table; the
    load is recorded when the body has succeeded.
    """
    last = progress(spark, out)
    now = Progress(last.load_id + 1, dict(last.positions if last.load_id else start or {}), last.top_id)
    new = {topic: D.decode_feed(unread(raw, now.positions), measures) for topic, (raw, measures) in feeds.items()}
    with persisted(*new.values()):
        for topic, decoded in new.items():
            bad = decoded.where(F.col("reason").isNotNull()).select("topic", *SOURCE, "value", "reason")
            write_parquet(_of_load(bad.dropDuplicates(["topic", *SOURCE]), now), f"{out}/rejects/{topic}", ["load_id"])
        yield {topic: D.valid_rows(decoded, feeds[topic][1], dedupe=not copies) for topic, decoded in new.items()}, now
        for decoded in new.values():
            now.positions |= next_positions(decoded)
        record(spark, out, now)


def _of_load(rows: DataFrame, load: Progress) -> DataFrame:
    return rows.withColumn("load_id", F.lit(load.load_id).cast("bigint"))


def in_runs(valid: DataFrame, commits: DataFrame, averaged: Callable[..., DataFrame]) -> DataFrame:
    """Valid rows, each record once, with their run, run-scoped average and the
    run's place in time; records past the last commit come last."""
    rows = R.assign_runs(valid.drop("broker_ts"), commits, ranked=True, copies=True)
    rows = rows.withColumn("_run_rank", F.coalesce("run_rank", F.lit(1 << 40))).drop("topic", "run_at", "run_rank")
    return averaged(rows, keys=("run_id", "symbol")).withColumn("processed_at", F.localtimestamp())


def as_one_run(valid: DataFrame, averaged: Callable[..., DataFrame]) -> DataFrame:
    """As ``in_runs``, with all rows in one run that has no id yet."""
    rows = averaged(valid.withColumn("run_id", F.lit(None).cast("string")))
    return rows.withColumn("_run_rank", F.lit(0)).withColumn("processed_at", F.localtimestamp())


def stored_schema(table: str) -> T.StructType:
    """The declared columns of a stored table, then where its rows came from."""
    if table == ANALYTICS_TABLE:
        more = {"load_id": T.LongType(), "event_day": T.DateType()}
    else:
        more = ORIGIN | ({"partition_label": T.StringType()} if table == PRICE_TABLE else {})
    return T.StructType([*table_schema(table).fields, *[T.StructField(name, kind) for name, kind in more.items()]])


def loaded(spark: SparkSession, out: str, table: str, load_id: int | None = None) -> DataFrame:
    """The rows that recorded loads into ``out`` have stored, or one load's."""
    path, last = f"{out}/{table}", progress(spark, out).load_id
    if not path_exists(spark, path):
        return spark.createDataFrame([], stored_schema(table))
    rows = read_table(spark, path, stored_schema(table)).where(F.col("load_id") <= last)
    return rows if load_id is None else rows.where(F.col("load_id") == load_id)


def store_prices(rows: DataFrame, load: Progress, out: str, grain: str = "hour", own: Column | None = None) -> None:
    """Append price rows to their partitions; a repeated load, or what ``own``
    names, replaces its own rows."""
    numbered = assign_ids(rows, ["_run_rank"], TIME_ORDER, load.load_id << ID_SHIFT)
    labelled = with_time_partition(_of_load(numbered, load), PRICE_TABLE, grain)
    own = F.col("load_id") == load.load_id if own is None else own
    store_rows(conform(labelled, PRICE_TABLE, (*ORIGIN, "partition_label")), f"{out}/{PRICE_TABLE}", "partition_label", own)


def store_volumes(rows: DataFrame, load: Progress, out: str) -> None:
    numbered = _of_load(assign_ids(rows, ["_run_rank"], TIME_ORDER, load.load_id << ID_SHIFT), load)
    rows = conform(numbered, VOLUME_TABLE, tuple(ORIGIN))
    write_with_retry(lambda: write_parquet(rows, f"{out}/{VOLUME_TABLE}", ["load_id"], spread=False), what="write volumes")


def on_days(days: list[dt.date]) -> Column:
    """Event times on these days, as ranges that a scan can test."""
    def midnight(day: dt.date) -> dt.datetime:
        return dt.datetime(day.year, day.month, day.day)

    ranges: list[list[dt.datetime]] = []
    for day in sorted(days):
        if ranges and ranges[-1][1] == midnight(day):
            ranges[-1][1] += dt.timedelta(days=1)
        else:
            ranges.append([midnight(day), midnight(day) + dt.timedelta(days=1)])
    return any_of([(F.col("timestamp") >= wall_time(a)) & (F.col("timestamp") < wall_time(b)) for a, b in ranges])


def held_keys(stored: DataFrame, out: str, days: list[dt.date], load_id: int) -> DataFrame:
    """Analytics keys stored before this load, among those on the given days."""
    keys, path = stored.where(on_days(days)).select(*A.ANALYTICS_KEY), f"{out}/{ANALYTICS_TABLE}"
    if not path_exists(stored.sparkSession, path):
        return keys
    table = read_table(stored.sparkSession, path, stored_schema(ANALYTICS_TABLE))
    earlier = table.where(F.col("event_day").isin(days) & (F.col("load_id") < load_id))
    return keys.unionByName(earlier.select(*A.ANALYTICS_KEY))


def store_analytics(prices: DataFrame, volumes: DataFrame, commits: DataFrame, stored: DataFrame, load: Progress, out: str) -> None:
    """Append the pairs of each run, one row per key that neither ``stored`` nor
    the table holds.

    Per key the first pair counts (earliest run, then price record, then
    volume record); the others go to the rejects with a reason.
    """
    if load.top_id is None:
        load.top_id = max_id(stored)
    # Runs are told by their rank, and what can be derived is added last: pairs move several times.
    pairs = pairs_of_runs(prices, volumes, "_run_rank").drop("price_volume_ratio")
    with persisted(pairs) as (pairs,):
        days = values_of(pairs.select(F.col("timestamp").cast("date").alias("event_day")), "event_day")
        held = held_keys(stored, out, days, load.load_id).distinct().withColumn("_held", F.lit(True))
        marked = A.with_first(pairs, ["_run_rank", *A.PAIR_KEY]).join(held, A.ANALYTICS_KEY, "left")
        with persisted(marked) as (marked,):
            _store_marked(marked, commits, load, out)


def _store_marked(pairs: DataFrame, commits: DataFrame, load: Progress, out: str) -> None:
    """Store pairs that are the first of a key not held yet, and reject the rest."""
    reason = F.when(~F.col("_first"), "repeated key").when(F.col("_held"), "already stored")
    judged = pairs.withColumn("reason", reason).drop("_first", "_held")
    runs = R.run_order(commits).select("run_id", F.col("run_rank").alias("_run_rank"))
    dropped = A.with_ratio(judged.where(F.col("reason").isNotNull()).join(runs, "_run_rank", "left")).drop("_run_rank")
    write_parquet(_of_load(dropped, load), f"{out}/rejects/{ANALYTICS_TABLE}", ["load_id"])
    fresh = judged.where(F.col("reason").isNull()).drop("reason")
    above = load.top_id + (load.load_id << ID_SHIFT)
    numbered = _of_load(assign_ids(fresh, ["_run_rank"], ["timestamp", *A.PAIR_KEY], above), load)
    rows = A.with_ratio(numbered).withColumn("processed_at", F.localtimestamp()).withColumn("event_day", F.col("timestamp").cast("date"))
    rows = conform(rows, ANALYTICS_TABLE, ("load_id", "event_day"))
    write_with_retry(
        lambda: write_parquet(rows, f"{out}/{ANALYTICS_TABLE}", ["event_day", "load_id"]), what="write analytics"
    )


def _to_database(spark: SparkSession, jdbc: dict | None, out: str, table: str, load: Progress) -> None:
    if jdbc:
        rows = read_table(spark, f"{out}/{table}", stored_schema(table)).where(F.col("load_id") == load.load_id)
        jdbc_append(rows.select(*COLUMNS[table]), jdbc["url"], table, {k: v for k, v in jdbc.items() if k != "url"})


def price_feed(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, list[str]]]:
    return {PRICE_TOPIC: (I.raw_prices(spark, data_dir), D.PRICE_MEASURES)}


def volume_feed(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, list[str]]]:
    return {VOLUME_TOPIC: (I.raw_volumes(spark, data_dir), D.VOLUME_MEASURES)}


def load_prices(spark: SparkSession, data_dir: str, out: str | None = None, jdbc: dict | None = None,
                grain: str = "hour") -> DataFrame:
    """Load the new records of the price topic into the price table, run by run.

    Invalid records go to a rejects table with their reason; read positions
    are written only after the table write succeeded. With ``jdbc`` (``url``
    plus connection properties) the new rows are also appended to the database
    table ``stock_prices``. Returns the whole table.
    """
    out = out or job_dir(spark, "prices")
    with loading(spark, out, price_feed(spark, data_dir), copies=True) as (valid, load):
        store_prices(in_runs(valid[PRICE_TOPIC], I.commits(spark, data_dir), AV.with_price_avg), load, out, grain)
        _to_database(spark, jdbc, out, PRICE_TABLE, load)
    return loaded(spark, out, PRICE_TABLE).select(*PRICE_COLUMNS)


def load_volumes(spark: SparkSession, data_dir: str, out: str | None = None, jdbc: dict | None = None) -> DataFrame:
    """Load the new records of the volume topic into the volume table, run by
    run; otherwise as ``load_prices``. The table has a part for each load."""
    out = out or job_dir(spark, "volumes")
    with loading(spark, out, volume_feed(spark, data_dir), copies=True) as (valid, load):
        store_volumes(in_runs(valid[VOLUME_TOPIC], I.commits(spark, data_dir), AV.with_volume_avg), load, out)
        _to_database(spark, jdbc, out, VOLUME_TABLE, load)
    return loaded(spark, out, VOLUME_TABLE).select(*VOLUME_COLUMNS)


def load_analytics(spark: SparkSession, data_dir: str, out: str | None = None, jdbc: dict | None = None) -> DataFrame:
    """Append the joined pairs of new runs to the analytics table, one row per
    key. With ``jdbc`` the database table ``stock_analytics_data`` gets the new
    rows too. Returns the rows that loads into ``out`` have added."""
    out, commits = out or job_dir(spark, "analytics"), I.commits(spark, data_dir)
    with loading(spark, out, price_feed(spark, data_dir) | volume_feed(spark, data_dir), copies=True) as (valid, load):
        prices, volumes = (in_runs(valid[PRICE_TOPIC], commits, AV.with_price_avg),
                           in_runs(valid[VOLUME_TOPIC], commits, AV.with_volume_avg))
        store_analytics(prices, volumes, commits, I.stored_analytics(spark, data_dir), load, out)
        _to_database(spark, jdbc, out, ANALYTICS_TABLE, load)
    return loaded(spark, out, ANALYTICS_TABLE).select(*ANALYTICS_COLUMNS)


def load_all_tables(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One run that fills the price, volume and analytics tables together,
    from one read of each topic. Returns each table's row count."""
    out, commits = out or job_dir(spark, "load_all"), I.commits(spark, data_dir)
    with (
        loading(spark, out, price_feed(spark, data_dir) | volume_feed(spark, data_dir), copies=True) as (valid, load),
        persisted(in_runs(valid[PRICE_TOPIC], commits, AV.with_price_avg),
                  in_runs(valid[VOLUME_TOPIC], commits, AV.with_volume_avg)) as (prices, volumes),
    ):
        store_prices(prices, load, out)
        store_volumes(volumes, load, out)
        store_analytics(prices, volumes, commits, I.stored_analytics(spark, data_dir), load, out)
    counts = [
        loaded(spark, out, table).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows")
        for table in COLUMNS
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def load_new_records(spark: SparkSession, data_dir: str, out: str | None = None,
                     hook: Callable[[str], None] = lambda written: None) -> DataFrame:
    """Load what came since the last load as one run, into all three tables.

    The first load into ``out`` starts at the positions that the loaders
    committed, or at a partition's first record. The rows of all tables and the
    new positions become visible together; a load that was cut off anywhere
    stores no row twice when it runs again. ``hook`` is called with each table's
    name after its write. Returns the analytics rows that this load added.
    """
    out = out or job_dir(spark, "new_records")
    commits = I.commits(spark, data_dir)
    committed = R.restart_points(commits).collect()  # one row a topic partition
    start = {(r.topic, r.partition): r.committed_offset for r in committed}
    feeds = price_feed(spark, data_dir) | volume_feed(spark, data_dir)
    with (
        loading(spark, out, feeds, start) as (valid, load),
        persisted(as_one_run(valid[PRICE_TOPIC], AV.with_price_avg),
                  as_one_run(valid[VOLUME_TOPIC], AV.with_volume_avg)) as (prices, volumes),
    ):
        store_prices(prices, load, out)
        hook(PRICE_TABLE)
        store_volumes(volumes, load, out)
        hook(VOLUME_TABLE)
        store_analytics(prices, volumes, commits.where("false"), I.stored_analytics(spark, data_dir), load, out)
        hook(ANALYTICS_TABLE)
    return loaded(spark, out, ANALYTICS_TABLE, load.load_id).select(*ANALYTICS_COLUMNS)


RECOVERED = """topic string, partition int, offset bigint, symbol string, timestamp timestamp_ntz, price double,
    open_price double, high_price double, low_price double, volume double, load_id bigint"""


def open_rejects(spark: SparkSession, out: str, topic: str) -> DataFrame:
    """Rejected records of a topic that no load into ``out`` has recovered."""
    last, path, done = progress(spark, out).load_id, f"{out}/rejects/{topic}", f"{out}/recovered"
    if not path_exists(spark, path):
        return spark.createDataFrame([], REJECTS)
    rejects = read_table(spark, path, REJECTS).where(F.col("load_id") <= last)
    if not path_exists(spark, done):
        return rejects
    recovered = read_table(spark, done, RECOVERED).where(F.col("load_id") <= last)
    return rejects.join(recovered, ["topic", *SOURCE], "left_anti")


def recover_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load rejected records that can be repaired without guessing (see
    ``decode_feed``) into the price and volume tables in ``out``.

    Where nothing was loaded into ``out`` yet, the invalid records of both topics
    are set aside there first. Recovered records are one load, with averages of
    their own, and no longer count as rejects, so another run adds none twice.
    Returns all records recovered so far, as decoded.
    """
    out = out or job_dir(spark, "recovery")
    last = progress(spark, out)
    if not last.load_id:
        last.load_id = 1
        for topic, (raw, measures) in (price_feed(spark, data_dir) | volume_feed(spark, data_dir)).items():
            write_parquet(_of_load(D.rejected_records(raw, measures), last), f"{out}/rejects/{topic}", ["load_id"])
        record(spark, out, last)
    load = Progress(last.load_id + 1, last.positions, last.top_id)

    def mended(topic: str, measures: list[str]) -> DataFrame:
        raw = open_rejects(spark, out, topic).withColumn("broker_ts", F.lit(None).cast("timestamp"))
        return D.valid_rows(D.decode_feed(raw, measures, repair=True), measures)

    with persisted(mended(PRICE_TOPIC, D.PRICE_MEASURES), mended(VOLUME_TOPIC, D.VOLUME_MEASURES)) as (prices, volumes):
        store_prices(as_one_run(prices, AV.with_price_avg), load, out)
        store_volumes(as_one_run(volumes, AV.with_volume_avg), load, out)
        both = _of_load(prices.unionByName(volumes, allowMissingColumns=True).drop("broker_ts"), load)
        write_parquet(both, f"{out}/recovered", ["load_id"])
    record(spark, out, load)
    if not path_exists(spark, f"{out}/recovered"):
        return spark.createDataFrame([], RECOVERED).drop("load_id")
    return read_table(spark, f"{out}/recovered", RECOVERED).where(F.col("load_id") <= load.load_id).drop("load_id")


def busiest_run(spark: SparkSession, data_dir: str) -> str:
    """The run that consumed the most price records (ties: smaller run_id)."""
    recs = R.assign_runs(I.raw_prices(spark, data_dir).select("topic", "partition", "offset").distinct(),
                         I.commits(spark, data_dir))
    top = (
        recs.filter(F.col("run_id").isNotNull())
        .groupBy("run_id").count()
        .orderBy(F.col("count").desc(), F.col("run_id"))
        .first()
    )
    return top["run_id"]


def replay_failed_run(spark: SparkSession, data_dir: str, run_id: str | None = None, out: str | None = None) -> DataFrame:
    """Write one run's price rows, then again as after a failed write.

    Works on the price table in ``out``. Only the offsets that the run read are
    scanned. What the table holds of the run is replaced, whatever became of it,
    and keeps its ids; rows of other runs stay. Returns the run's rows.
    """
    out, run_id = out or job_dir(spark, "replay"), run_id or busiest_run(spark, data_dir)
    commits = I.commits(spark, data_dir)
    spans = R.run_intervals(commits).where((F.col("topic") == PRICE_TOPIC) & (F.col("run_id") == run_id)).collect()
    raw = I.raw_prices(spark, data_dir).where(any_of([
        (F.col("partition") == s.partition) & F.col("offset").between(s.lo, s.hi - 1) for s in spans
    ]))
    last = progress(spark, out)
    load = Progress(last.load_id + 1, last.positions, last.top_id)
    with persisted(in_runs(D.decode_prices(raw, dedupe=False), commits, AV.with_price_avg)) as (rows,):
        for _ in range(2):
            store_prices(rows, load, out, own=F.col("run_id") == run_id)
    record(spark, out, load)
    return loaded(spark, out, PRICE_TABLE).where(F.col("run_id") == run_id).select(*PRICE_COLUMNS, "run_id")


# Hour range rebuilt by default: the day of the loaders' stop.
BACKFILL_FROM = dt.datetime(2026, 3, 5, 0, 0)
BACKFILL_TO = dt.datetime(2026, 3, 6, 0, 0)


def backfill_hours(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = BACKFILL_FROM,
    end: dt.datetime = BACKFILL_TO,
    out: str | None = None,
) -> DataFrame:
    """Rebuild the price table's hours in ``[start, end)`` from the raw feed.

    Works on the price table in ``out`` and overwrites exactly the hour
    partitions of the range, under ids above every stored one. In-range rows
    are averaged as one batch. Returns the rebuilt rows.
    """
    out = out or job_dir(spark, "backfill")
    last = progress(spark, out)
    load = Progress(last.load_id + 1, last.positions, last.top_id)
    within = (F.col("timestamp") >= wall_time(start)) & (F.col("timestamp") < wall_time(end))
    rows = AV.with_price_avg(I.prices(spark, data_dir).where(within)).withColumn("processed_at", F.localtimestamp())
    rows = _of_load(R.assign_runs(rows, I.commits(spark, data_dir)), load)
    hour = period_start(F.col("timestamp"), "hour")
    numbered = assign_ids(rows.withColumn("_hour", hour), ["_hour"], TIME_ORDER, load.load_id << ID_SHIFT)
    labelled = conform(with_time_partition(numbered, PRICE_TABLE, "hour"), PRICE_TABLE, (*ORIGIN, "partition_label"))
    path = f"{out}/{PRICE_TABLE}"
    finish_replacing(spark, path, "partition_label")
    write_with_retry(lambda: write_parquet(labelled, path, ["partition_label"]), what=f"rebuild hours of {path}")
    record(spark, out, load)
    return loaded(spark, out, PRICE_TABLE).where(within).select(*PRICE_COLUMNS)


def write_prices_by(spark: SparkSession, data_dir: str, grain: str, out: str | None = None) -> DataFrame:
    """Load the price rows partitioned by event ``grain`` and list the
    partitions the table holds."""
    out = out or job_dir(spark, f"prices_{grain}")
    load_prices(spark, data_dir, out, grain=grain)
    table = loaded(spark, out, PRICE_TABLE)
    start = period_start(F.col("timestamp"), grain)
    agg = table.groupBy("partition_label").agg(F.min(start).alias("_s"), F.count(F.lit(1)).alias("rows"))
    name = {"day": "day", "month": "month", "hour": "hour"}[grain]
    return agg.select(
        F.col("partition_label").alias("label"),
        F.col("_s").alias(f"{name}_start"),
        period_end(F.col("_s"), grain).alias(f"{name}_end"),
        "rows",
    )


def write_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price table partitioned by event day; its partitions and row counts."""
    return write_prices_by(spark, data_dir, "day")


def write_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price table partitioned by event month; its partitions and row counts."""
    return write_prices_by(spark, data_dir, "month")


def store_analytics_by_day(df: DataFrame, path: str) -> None:
    """Store analytics rows partitioned by event date."""
    write_parquet(df.withColumn("event_date", F.to_date("timestamp")), path, ["event_date"])


def read_analytics_range(spark: SparkSession, path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Analytics rows with ``start <= timestamp < end``; of a table stored by
    event date, only the dates that overlap the range are read."""
    pruned = read_table(spark, path)
    if "event_date" in pruned.columns:
        last_day = (end - dt.timedelta(microseconds=1)).date()
        pruned = pruned.filter(F.col("event_date").between(F.lit(start.date()), F.lit(last_day)))
    lo, hi = wall_time(start), wall_time(end)
    return pruned.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi)).select(*ANALYTICS_COLUMNS)


# Range read by default: two days of stored analytics.
READ_FROM = dt.datetime(2026, 2, 24, 0, 0)
READ_TO = dt.datetime(2026, 2, 26, 0, 0)


def read_time_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = READ_FROM,
    end: dt.datetime = READ_TO,
) -> DataFrame:
    """Stored analytics rows in ``[start, end)``.

    The range is tested in the scan, which skips files and row groups whose
    times lie outside; a table stored by event date is pruned by date first.
    """
    return read_analytics_range(spark, I.table_path(data_dir, I.STORED_ANALYTICS), start, end)


# Reference SQL (DuckDB, tables as views by name) for the default range read.
READ_TIME_RANGE_SQL = f"""
SELECT id, symbol, price, open_price, high_price, low_price, "timestamp", price_moving_avg, volume,
       trading_volume_moving_avg, price_volume_ratio, processed_at
FROM stored_analytics
WHERE "timestamp" >= TIMESTAMP '{READ_FROM:%Y-%m-%d %H:%M:%S}' AND "timestamp" < TIMESTAMP '{READ_TO:%Y-%m-%d %H:%M:%S}'
"""
