"""How often rows move between tasks, and what they carry."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from tickflow.operators import analytics as A
from tickflow.operators import batches as B
from tickflow.operators import runs as R
from tickflow.operators import windows as W
from tickflow.plans import runs as RP

ORDER = ["timestamp", "partition", "offset"]
T0 = dt.datetime(2024, 3, 26)


def _plan(df, extended=False):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain(extended)
    return text.getvalue()


def _ticks(spark, n=50):
    return spark.range(n).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.concat(F.lit("S"), F.col("id") % 3).alias("symbol"),
        F.col("id").cast("double").alias("price"), F.lit(T0).cast("timestamp_ntz").alias("timestamp"),
    )


def test_rows_of_small_keys_move_once(spark):
    averaged = W.moving_average(_ticks(spark), ["symbol"], ORDER, "price", "avg")
    assert _plan(averaged).count("Exchange hashpartitioning") == 1


def test_numbered_rows_stay_where_they_are(spark):
    placed = W.positions(_ticks(spark), [], ["symbol", *ORDER], "place")
    assert "Exchange hashpartitioning(_slice" not in _plan(placed).split("BroadcastExchange")[0]
    rows = placed.orderBy("symbol", *ORDER).collect()
    assert [r.place for r in rows] == list(range(1, 51))


def test_copies_of_records_are_dropped_where_their_run_is_found(spark):
    commits = spark.createDataFrame(
        [("price-loader", "stock_prices", 0, at, T0 + dt.timedelta(minutes=i), f"r{i}") for i, at in enumerate([1_000_000_003, 1_000_000_006])],
        "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp, run_id string",
    )
    records = spark.range(8).select(F.lit("stock_prices").alias("topic"), F.lit(0).alias("partition"), (F.col("id") + 1_000_000_000).alias("offset"))
    found = R.assign_runs(records.union(records), commits, ranked=True, copies=True)
    got = [(r.offset - 1_000_000_000, r.run_id, r.run_rank) for r in found.orderBy("offset").collect()]
    assert got == [(i, "r0", 1) for i in range(3)] + [(i, "r1", 2) for i in range(3, 6)] + [(6, None, None), (7, None, None)]


def test_first_pair_is_found_without_moving_the_others_values(spark):
    pairs = spark.createDataFrame(
        [("A", T0, 0, i, 0, 9 - i, float(i)) for i in (3, 1, 2)] + [("B", T0, 0, 7, 0, 7, 0.5)],
        "symbol string, timestamp timestamp_ntz, price_partition int, price_offset bigint, volume_partition int, volume_offset bigint, price double",
    )
    marked = A.with_first(pairs, A.PAIR_KEY)
    assert sorted((r.symbol, r.price_offset) for r in marked.where("_first").collect()) == [("A", 1), ("B", 7)]
    assert marked.count() == 4


def test_payloads_are_decoded_once_for_all_counts(spark, sf0001):
    assert "from_json" not in _plan(RP.run_stage_counts(spark, sf0001), True)


def test_steps_between_batches_are_numbers_only(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(B, "saved", lambda df: kept.append(df) or df.checkpoint())
    # Ten messages a second in two runs.
    messages = spark.range(200).select(
        F.when(F.col("id") >= 100, "r").alias("run_id"), F.timestamp_millis(F.col("id") * 100).alias("broker_ts"), F.col("id").alias("offset")
    )
    got = B.cut(messages, ["run_id"], ["broker_ts", "offset"], 30, 5).orderBy("run_id", "batch").collect()
    assert [(r.run_id, r.batch, r.messages) for r in got] == [(run, i, n) for run in (None, "r") for i, n in enumerate([30, 30, 30, 10])]
    assert kept and all("run_id" not in df.columns for df in kept)
