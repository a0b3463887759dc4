"""Edge cases on small rows built here (all made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from tickflow.functions.times import hour_start, partition_label
from tickflow.operators import analytics as A
from tickflow.operators import decode as D
from tickflow.operators import windows as W

RAW = "topic string, partition int, offset bigint, broker_ts timestamp, value binary"


def _raw(spark, payloads, topic="stock_prices"):
    rows = [(topic, 0, i, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RAW)


def test_empty_batch_gives_empty_results(spark):
    raw = spark.createDataFrame([], RAW)
    prices = D.decode_prices(raw)
    volumes = D.decode_volumes(raw)
    avg = W.moving_average(prices, ["symbol"], ["timestamp", "partition", "offset"], "price", "a")
    assert avg.count() == 0
    assert A.join_feeds(prices, volumes).count() == 0


def test_feed_without_the_measure_keeps_rows_with_null_average(spark):
    raw = _raw(spark, [
        b'{"symbol": "AAPL", "timestamp": "2024-03-26T10:00:00"}',
        b'{"symbol": "AAPL", "timestamp": "2024-03-26T10:01:00"}',
    ])
    prices = D.decode_prices(raw)
    avg = W.moving_average(prices, ["symbol"], ["timestamp", "partition", "offset"], "price", "a").collect()
    assert len(avg) == 2 and all(r["a"] is None and r["price"] is None for r in avg)
    volumes = D.decode_volumes(_raw(spark, [b'{"symbol": "AAPL", "volume": 5, "timestamp": "2024-03-26T10:00:00"}'], "stock_volumes"))
    pairs = A.with_ratio(A.join_feeds(prices, volumes)).collect()
    assert len(pairs) == 1 and pairs[0]["price_volume_ratio"] is None


def test_hour_edges(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 59, 59, 999999),), (dt.datetime(2024, 1, 1, 11, 0, 0),)], "t timestamp_ntz"
    )
    got = df.select(partition_label("stock_prices", hour_start(F.col("t")), "hour").alias("l")).collect()
    assert [r["l"] for r in got] == ["stock_prices_2024_01_01_10", "stock_prices_2024_01_01_11"]


def test_repeated_key_keeps_one_pair(spark):
    ts = "2024-03-26T10:00:00"
    prices = D.decode_prices(_raw(spark, [
        f'{{"symbol": "AAPL", "price": 1.0, "timestamp": "{ts}"}}'.encode(),
        f'{{"symbol": "AAPL", "price": 2.0, "timestamp": "{ts}"}}'.encode(),
    ]))
    volumes = D.decode_volumes(_raw(spark, [
        f'{{"symbol": "AAPL", "volume": 10, "timestamp": "{ts}"}}'.encode(),
        f'{{"symbol": "AAPL", "volume": 20, "timestamp": "{ts}"}}'.encode(),
    ], "stock_volumes"))
    pairs = A.with_ratio(A.join_feeds(prices, volumes))
    assert pairs.count() == 4
    first, rest = A.first_pair_per_key(pairs, A.PAIR_KEY)
    one = first.collect()
    assert len(one) == 1 and one[0]["price_offset"] == 0 and one[0]["volume_offset"] == 0
    assert rest.count() == 3


def test_near_miss_is_not_a_pair(spark):
    prices = D.decode_prices(_raw(spark, [b'{"symbol": "AAPL", "price": 1.0, "timestamp": "2024-03-26T10:00:00.000001"}']))
    volumes = D.decode_volumes(_raw(spark, [b'{"symbol": "AAPL", "volume": 1, "timestamp": "2024-03-26T10:00:00"}'], "stock_volumes"))
    assert A.join_feeds(prices, volumes).count() == 0
    near = A.near_misses(prices, volumes).collect()
    assert len(near) == 1 and near[0]["gap_us"] == -1
