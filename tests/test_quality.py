"""Repairs, quality counts and bars against plain Python, on the odd tables too."""

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickflow.functions.times import utc_event_time
from tickflow.plans import feeds
from tickflow.plans import inputs as I
from tickflow.plans import loads as L
from tests.brute import decode, distinct_records

FEEDS = {"stock_prices": ("price_feed", ["price", "open_price", "high_price", "low_price"]), "stock_volumes": ("volume_feed", ["volume"])}
EPOCH = dt.datetime(1970, 1, 1)


def _records(spark, data_dir, topic):
    """Distinct records with exact broker times, and copies per record."""
    feed = I.table(spark, data_dir, FEEDS[topic][0]).withColumn("broker_ts", F.unix_micros("broker_ts"))
    stored = feed.toPandas()
    copies = stored.groupby(["partition", "offset"]).size().to_dict()
    return list(distinct_records(stored).itertuples(index=False)), copies


def _mended(value):
    """A payload with both repairs made in its text."""
    try:
        found = json.JSONDecoder().raw_decode(bytes(value).decode().lstrip(" \t\r\n"))[0]
    except (TypeError, ValueError):
        return value
    if not isinstance(found, dict):
        return value
    for name, v in list(found.items()):
        if name == "timestamp" and isinstance(v, str):
            m = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))", v, re.ASCII)
            if m and int(m[4] or 0) < 60 and int(m[3] or 0) * 60 + int(m[4] or 0) <= 840:
                try:
                    shift = dt.timedelta(hours=int(m[3] or 0), minutes=int(m[4] or 0))
                    time = dt.datetime.fromisoformat(m[1]) - (-shift if m[2] == "-" else shift)
                    found[name] = time.isoformat()
                except (ValueError, OverflowError):
                    pass
        elif isinstance(v, str) and name != "symbol" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
            found[name] = float(v)
    return json.dumps(found).encode()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_recovered_rejects(spark, data_root, tmp_path, folder):
    data_dir, out, want = f"{data_root}/{folder}", str(tmp_path / "out"), []
    for topic, (_, measures) in FEEDS.items():
        for r in _records(spark, data_dir, topic)[0]:
            row = None if decode(r.value, measures) else decode(_mended(r.value), measures)
            if row:
                want.append((topic, r.partition, r.offset, row["symbol"], row["timestamp"], *[row.get(m) for m in L.PRICES], row.get("volume")))
    for _ in range(2):
        got = L.recover_rejects(spark, data_dir, out)
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
        stored = [L.loaded(spark, out, table).count() for table in ("stock_prices", "stock_volumes")]
        assert stored == [sum(w[0] == topic for w in want) for topic in FEEDS]
    left = sum(L.open_rejects(spark, out, topic).count() for topic in FEEDS)
    assert left == feeds.rejected(spark, data_dir).count() - len(want)


@pytest.mark.parametrize("text, want", [
    ("2026-03-02T10:00:00+02:00", "2026-03-02 08:00:00"), ("2026-03-02T23:30:00.5-00:30", "2026-03-03 00:00:00.5"),
    ("2026-03-29T02:30:00Z", "2026-03-29 02:30:00"), ("2026-03-02T10:00:00+14:00", "2026-03-01 20:00:00"),
    ("2026-03-02T10:00:00+14:01", None), ("2026-03-02T10:00:00+01:60", None), ("2026-03-02T10:00:00+0100", None),
    ("2026-03-02T10:00:00z", None), ("2026-02-30T10:00:00Z", None), ("0001-01-01T00:00:00+01:00", None),
    ("9999-12-31T23:00:00-02:00", None), ("2026-03-02T10:00:00Z\n", None), ("2026-03-02T10:00:00", "2026-03-02 10:00:00"),
])
def test_times_with_a_zone(spark, text, want):
    row = spark.createDataFrame([(text,)], "t string").select(utc_event_time(F.col("t")).cast("string").alias("t")).first()
    assert row.t == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quality_report(spark, data_root, folder):
    data_dir, want = f"{data_root}/{folder}", defaultdict(lambda: [0] * 6)
    for topic, (_, measures) in FEEDS.items():
        records, copies = _records(spark, data_dir, topic)
        seen = set()
        for r in sorted(records, key=lambda r: (r.broker_ts, r.partition, r.offset)):
            n = want[topic, (EPOCH + dt.timedelta(microseconds=r.broker_ts)).date()]
            row = decode(r.value, measures)
            n[0] += 1
            n[1] += copies[r.partition, r.offset] - 1
            n[2] += row is None
            if row:
                n[3] += bytes(r.value) in seen
                seen.add(bytes(r.value))
                value, low, high = row[measures[0]], row.get("low_price"), row.get("high_price")
                n[4] += value is None
                if topic == "stock_prices":
                    n[5] += value is not None and (low is not None and value < low or high is not None and value > high)
                else:
                    n[5] += value is not None and value < 0
    got = {(r.topic, r.day): list(r)[2:] for r in feeds.quality_report(spark, data_dir).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_hourly_bars(spark, data_root, folder):
    data_dir, latest = f"{data_root}/{folder}", {}
    for topic, (_, measures) in FEEDS.items():
        for r in _records(spark, data_dir, topic)[0]:
            row = decode(r.value, measures)
            if row and row[measures[0]] is not None:
                key, arrived = (topic, row["symbol"], row["timestamp"]), (r.broker_ts, r.partition, r.offset)
                latest[key] = max(latest.get(key, ((-1,), None)), (arrived, row[measures[0]]), key=lambda x: x[0])
    hours = defaultdict(lambda: ([], []))
    for (topic, symbol, t), (_, value) in latest.items():
        hours[symbol, t.replace(minute=0, second=0, microsecond=0)][topic == "stock_volumes"].append((t, value))
    want = {}
    for key, (prices, volumes) in hours.items():
        if prices:
            prices.sort()
            values, at = [p for _, p in prices], dict(volumes)
            paired = [(p, at[t]) for t, p in prices if t in at]
            total = sum(v for _, v in paired)
            want[key] = (values[0], max(values), min(values), values[-1], len(values), sum(at.values()) if at else None,
                         sum(p * v for p, v in paired) / total if total else None)
    got = {(r.symbol, r.hour_start): tuple(r)[2:] for r in feeds.hourly_bars(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, bar in want.items():
        assert all((a is None) == (b is None) and (a is None or math.isclose(a, b)) for a, b in zip(got[key], bar)), key


def test_symbol_shares(spark, odd):
    got = feeds.symbol_skew_report(spark, odd).toPandas()
    assert got.rows.sum() == I.prices(spark, odd).count() + I.volumes(spark, odd).count()
    assert got.groupby("topic").share.sum().round(9).eq(1).all() and not got.duplicated(["topic", "symbol"]).any()
