"""Streams whose result must not depend on how their records arrive."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickflow.operators.windows import trailing
from tickflow.plans import inputs as I
from tickflow.plans import pairs, streams
from tickflow.streaming.jobs import decoded_topics

VALUES = ["price", "open_price", "high_price", "low_price", "price_moving_avg", "volume", "trading_volume_moving_avg", "price_volume_ratio"]


def _want(spark, data_dir):
    """Per key, the pair of the latest price and volume records over the whole feeds."""
    joined = pairs.join_price_volume(spark, data_dir)
    for side, raw in (("price", I.raw_prices), ("volume", I.raw_volumes)):
        times = raw(spark, data_dir).select(
            F.col("partition").alias(f"{side}_partition"), F.col("offset").alias(f"{side}_offset"), F.col("broker_ts").alias(f"{side}_ts")
        ).distinct()
        joined = joined.join(times, [f"{side}_partition", f"{side}_offset"])
    latest = [f"{side}_{c}" for side in ("price", "volume") for c in ("ts", "partition", "offset")]
    return joined.groupBy("symbol", "timestamp").agg(F.max_by(F.struct(*VALUES), F.struct(*latest)).alias("v")).select("symbol", "timestamp", "v.*")


def _rows(df):
    return sorted(
        (r.symbol, r.timestamp, *[None if r[c] is None else str(float(f"{r[c]:.9g}")) for c in VALUES]) for r in df.collect()
    )


def test_live_analytics_in_any_order(spark, sf0001, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "out")
    # Records in three deliveries that have nothing to do with their time, and
    # some of them twice.
    for part in range(3):
        for name in ("price_feed", "volume_feed"):
            feed = I.table(spark, sf0001, name)
            nth = F.pmod(F.xxhash64("offset", F.lit(name)), F.lit(3))
            mine = feed.where((nth == part) | (F.col("offset") % 50 == 0))
            mine.coalesce(1).write.parquet(f"{data}/{name}.parquet/part={part}")
        got = streams.live_analytics(spark, str(data), out)
    assert _rows(got) == _rows(_want(spark, sf0001))
    assert got.select("id").distinct().count() == got.count() > 0


def test_only_invalid_records_keep_their_payload(spark):
    # Made up for the test.
    texts = ['{"symbol": "A", "timestamp": "2024-01-01T00:00:00", "price": 1.5, "volume": 2}', "no json"]
    made = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "partition int, offset bigint, value string")
    prices, volumes = (
        made.select(F.lit(topic).alias("topic"), "partition", "offset", F.timestamp_seconds("offset").alias("broker_ts"), F.col("value").cast("binary"))
        for topic in ("stock_prices", "stock_volumes")
    )
    rows = decoded_topics(prices, volumes).orderBy("topic", "offset").collect()
    assert [(r.price, r.volume, r.value and bytes(r.value)) for r in rows] == [
        (1.5, None, None), (None, None, b"no json"), (None, 2.0, None), (None, None, b"no json")
    ]


def _alerts(spark, data_dir):
    """From every tick, by looking at all ticks of the hour before it."""
    ticks, want = defaultdict(set), set()
    for r in I.prices(spark, data_dir).where("price > 0").collect():
        ticks[r.symbol].add((r.timestamp, r.price))
    for symbol, found in ticks.items():
        for t, price in found:
            near = [p for s, p in found if dt.timedelta(0) <= t - s <= dt.timedelta(hours=1)]
            if price > 1.02 * min(near) or price < 0.98 * max(near):
                want.add((symbol, t, price, min(near), max(near)))
    return want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_price_alerts_in_any_order(spark, data_root, tmp_path, folder):
    data, out, sizes = tmp_path / "data", str(tmp_path / "out"), []
    feed = I.table(spark, f"{data_root}/{folder}", "price_feed")
    for part in range(3):
        mine = feed.where((F.pmod(F.xxhash64("offset"), F.lit(3)) == part) | (F.col("offset") % 50 == 0))
        mine.coalesce(1).write.parquet(f"{data}/price_feed.parquet/part={part}")
        got = streams.stream_price_alerts(spark, str(data), out).collect()
        sizes.append(len(got))
    want = _alerts(spark, f"{data_root}/{folder}")
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert 0 < sizes[0] < sizes[-1]


def test_trailing_ranges(spark):
    times = [0, 0, 9, 10, 11, 20, 20, 21, 35, 45, 46]
    rows = [(key, t, (t * 7 + i * 5) % 13 if i != 4 else None) for key in "ab" for i, t in enumerate(times)]
    table = spark.createDataFrame(rows, "key string, t bigint, v int")
    got = trailing(table, ["key"], "t", 10, {"low": (F.min, F.least, "v"), "high": (F.max, F.greatest, "v")}).collect()
    want = []
    for key, t, v in rows:
        near = [x for k, s, x in rows if k == key and t - 10 <= s <= t and x is not None]
        want.append((key, t, v, min(near), max(near)))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_compaction_keeps_rows_and_runs_once(spark, sf0001, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "out")
    feed = I.table(spark, sf0001, "price_feed")
    for part in range(2):
        feed.where(F.col("offset") % 2 == part).coalesce(1).write.parquet(f"{data}/price_feed.parquet/part={part}")
        before = sorted(map(str, streams.stream_load_prices(spark, str(data), out).collect()))
    first = streams.run_compaction(spark, str(data), out).collect()
    assert any(r.files_before > 1 for r in first) and all(r.files_after == 1 for r in first)
    assert sorted(map(str, streams.stream_load_prices(spark, str(data), out).collect())) == before
    again = streams.run_compaction(spark, str(data), out).collect()
    assert {(r.label, r.rows, 1, 1) for r in first} == {(r.label, r.rows, r.files_before, r.files_after) for r in again}
    assert sum(r.rows for r in first) == len(before)


STREAMS = [
    streams.stream_land_raw, streams.stream_load_prices, streams.stream_load_volumes, streams.stream_load_analytics,
    streams.stream_join_watermarked, streams.continuous_moving_avg, streams.live_analytics, streams.run_compaction,
    streams.stream_high_low, streams.stream_price_alerts,
]


@pytest.mark.parametrize("records", ["none", "invalid"])
def test_streams_without_valid_records(spark, sf0001, tmp_path, records):
    for name in ("price_feed", "volume_feed"):
        feed = I.table(spark, sf0001, name).limit(3 if records == "invalid" else 0)
        feed.withColumn("value", F.lit("no json").cast("binary")).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    I.table(spark, sf0001, "ticks").limit(0).write.parquet(f"{tmp_path}/ticks.parquet")
    I.stored_analytics(spark, sf0001).write.parquet(f"{tmp_path}/stored_analytics.parquet")
    for run in STREAMS:
        got = run(spark, str(tmp_path))
        landed = 6 if run is streams.stream_land_raw and records == "invalid" else 0
        assert got.columns and got.count() == landed, run.__name__
