"""Priced volumes, tick histories and message fields against plain Python, on
the odd tables too."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickflow.functions.payloads import object_fields
from tickflow.plans import feeds, pairs, versions
from tickflow.plans import inputs as I
from tests.brute import decode, distinct_records, load_object

PRICES = ["price", "open_price", "high_price", "low_price"]
FEEDS = {"stock_prices": ("price_feed", PRICES), "stock_volumes": ("volume_feed", ["volume"])}


def _records(spark, data_dir, topic):
    """Distinct records in order of arrival, with exact broker times."""
    feed = I.table(spark, data_dir, FEEDS[topic][0]).withColumn("broker_ts", F.unix_micros("broker_ts"))
    found = distinct_records(feed.toPandas()).itertuples(index=False)
    return sorted(found, key=lambda r: (r.broker_ts, r.partition, r.offset))


def _latest(spark, data_dir, topic):
    """The measure of each tick that has one, by symbol and time."""
    latest = {}
    for r in _records(spark, data_dir, topic):
        row = decode(r.value, FEEDS[topic][1])
        if row and row[FEEDS[topic][1][0]] is not None:
            latest[row["symbol"], row["timestamp"]] = row[FEEDS[topic][1][0]]
    return latest


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_price_traded_volumes(spark, data_root, folder):
    data_dir, quotes, want = f"{data_root}/{folder}", defaultdict(list), {}
    for (symbol, t), price in _latest(spark, data_dir, "stock_prices").items():
        quotes[symbol].append((t, price))
    for (symbol, t), volume in _latest(spark, data_dir, "stock_volumes").items():
        at, price = max((q for q in quotes[symbol] if q[0] <= t), default=(None, None))
        want[symbol, t] = (volume, price, at, None if at is None else price * volume)
    got = pairs.price_traded_volumes(spark, data_dir).collect()
    assert {(r.symbol, r.timestamp): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def _versions(spark, data_dir):
    want = {}
    for topic, (_, measures) in FEEDS.items():
        ticks = defaultdict(list)
        for r in _records(spark, data_dir, topic):
            row = decode(r.value, measures)
            if row:
                values, known = tuple(row.get(m) for m in [*PRICES, "volume"]), ticks[topic, row["symbol"], row["timestamp"]]
                if not known or known[-1][0] != values:
                    known.append((values, r.broker_ts))
        for tick, known in ticks.items():
            for i, (values, since) in enumerate(known):
                want[*tick, i + 1] = (*values, since, known[i + 1][1] if i + 1 < len(known) else None)
    return want


def _rows(history):
    exact = history.withColumns({c: F.unix_micros(c) for c in ("known_from", "known_to")}).collect()
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in exact}
    assert len(rows) == len(exact)
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tick_versions(spark, data_root, folder):
    assert _rows(versions.tick_versions(spark, f"{data_root}/{folder}")) == _versions(spark, f"{data_root}/{folder}")


def test_tick_history_grows_with_its_records(spark, odd, tmp_path):
    """Corrections and late records close or split versions stored earlier."""
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    start = I.table(spark, odd, "price_feed").agg(F.min("broker_ts")).first()[0]

    def deliver(partition, offset, minute, price):
        # A tick made up for this test.
        value = json.dumps({"symbol": "MADEUP", "price": price, "timestamp": "2026-03-03T10:00:00"}).encode()
        row = ("stock_prices", partition, offset, start + dt.timedelta(minutes=minute), value)
        schema = "topic string, partition int, offset bigint, broker_ts timestamp, value binary"
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{data}/price_feed.parquet")

    def prices():
        rows = versions.tick_versions(spark, data, out).where("symbol = 'MADEUP'").orderBy("version").collect()
        assert all(a.known_to == b.known_from for a, b in zip(rows, rows[1:])) and rows[-1].known_to is None
        return [r.price for r in rows]

    for name in ("price_feed", "volume_feed"):
        I.table(spark, odd, name).write.parquet(f"{data}/{name}.parquet")
    before = _rows(versions.tick_versions(spark, data, out))
    assert _rows(versions.tick_versions(spark, data, out)) == before
    deliver(900, 0, 10, 5.0)
    deliver(900, 1, 30, 5.0)
    assert prices() == [5.0]
    deliver(901, 0, 20, 6.0)
    assert prices() == [5.0, 6.0, 5.0]
    history = versions.history(spark, out)
    assert _rows(history) == _versions(spark, data)
    for minute, price in ((9, None), (10, 5.0), (25, 6.0), (99, 5.0)):
        now = versions.known_at(history, F.lit(start + dt.timedelta(minutes=minute))).where("symbol = 'MADEUP'")
        assert [r.price for r in now.collect()] == ([] if price is None else [price])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_message_fields(spark, data_root, folder):
    data_dir, want = f"{data_root}/{folder}", {}
    kinds = {type(None): "null", bool: "boolean", int: "number", float: "number", str: "string", dict: "object", list: "array"}
    for topic, (_, measures) in FEEDS.items():
        for r in _records(spark, data_dir, topic):
            for name, value in (load_object(r.value) or {}).items():
                key = (topic, name, kinds[type(value)])
                n, first, _ = want.get(key, (0, r.broker_ts, 0))
                want[key] = (n + 1, first, r.broker_ts)
    got = feeds.message_fields(spark, data_dir).withColumns({c: F.unix_micros(c) for c in ("first_seen", "last_seen")}).collect()
    assert {tuple(r)[:3]: tuple(r)[3:6] for r in got} == want
    assert all(r.expected == (r.field in ["symbol", "timestamp", *FEEDS[r.topic][1]]) for r in got)


@pytest.mark.parametrize("text, want", [
    ('{"a": 1, "b": "x", "a": "2"} more', {"a": "string", "b": "string"}), ('{"n": {"x": 1, "x": 2}, "b": null}', {"n": "object", "b": "null"}),
    ('{"a": NaN, "b": -Infinity, "c": 1e400, "d": [1]}', {"a": "number", "b": "number", "c": "number", "d": "array"}),
    (' {"\\u0061": true, "": 1.5}', {"a": "boolean", "": "number"}), ("{}", {}), ("[1]", None), ('{"a": 1', None), ("", None), (None, None),
])
def test_object_fields(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(object_fields(F.col("t")).alias("f")).first().f
    assert (None if got is None else {f.field: f.type for f in got}) == want
