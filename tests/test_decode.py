import math

import pytest

from tests import brute
from tickflow.operators import decode as D
from tickflow.sources.feeds import read_feed


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and a == b


@pytest.mark.parametrize("table,measures", [("price_feed", D.PRICE_MEASURES), ("volume_feed", D.VOLUME_MEASURES)])
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_decode_matches_python_decoder(spark, data_root, table, measures, where):
    path = f"{data_root}/{where}/{table}.parquet"
    raw = read_feed(spark, path)
    got = D.valid_rows(D.decode_feed(raw, measures), measures).toPandas()
    want = brute.decode_table(raw.toPandas(), measures)
    assert len(got) == len(want)
    g = got.set_index(["partition", "offset"]).sort_index()
    w = want.set_index(["partition", "offset"]).sort_index()
    assert list(g.index) == list(w.index)
    assert (g["symbol"] == w["symbol"]).all()
    assert (g["timestamp"].values == w["timestamp"].values).all()
    for m in measures:
        for a, b in zip(g[m].tolist(), w[m].tolist()):
            assert _close(a, b), (m, a, b)


@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_rejects_and_valid_rows_partition_the_records(spark, data_root, where):
    for table, measures in [("price_feed", D.PRICE_MEASURES), ("volume_feed", D.VOLUME_MEASURES)]:
        raw = read_feed(spark, f"{data_root}/{where}/{table}.parquet")
        rejected = D.rejected_records(raw, measures)
        valid = D.valid_rows(D.decode_feed(raw, measures), measures)
        distinct = raw.dropDuplicates(["topic", "partition", "offset"]).count()
        assert rejected.count() + valid.count() == distinct
        assert rejected.filter("reason is null").count() == 0
        assert rejected.join(valid, ["topic", "partition", "offset"]).count() == 0


def test_bad_payloads_each_rejected_alone(spark):
    # Payloads made up for the test: one valid message among broken ones.
    payloads = [
        b'{"symbol": "AAPL", "price": 150.0, "timestamp": "2024-03-26T10:00:00"}',
        b'{"symbol": "AAPL", "price": 150.0, "timestamp": "2024-03-26T10:00:0',
        b"",
        None,
        b"\xff\xfe{}",
        b"5",
        b"[1]",
        b'{"symbol": "AAPL", "price": "n/a", "timestamp": "2024-03-26T10:00:00"}',
        b"{'symbol': 'AAPL', 'price': 1.0, 'timestamp': '2024-03-26T10:00:00'}",
        b'{"symbol": "TOOLONG", "price": 1.0, "timestamp": "2024-03-26T10:00:00"}',
        b'{"symbol": "AAPL", "price": 1.0, "timestamp": "2024-03-26T10:00:00+02:00"}',
        b'{"symbol": "AAPL", "price": 1.0, "timestamp": "2024-02-30T10:00:00"}',
        b'{"symbol": "AAPL", "price": NaN, "timestamp": "2024-03-26T10:00:00.5", "venue": "X"} tail',
    ]
    rows = [("stock_prices", 0, i, None, p) for i, p in enumerate(payloads)]
    raw = spark.createDataFrame(rows, "topic string, partition int, offset bigint, broker_ts timestamp, value binary")
    dec = {r["offset"]: r for r in D.decode_feed(raw, D.PRICE_MEASURES).collect()}
    assert dec[0]["reason"] is None and dec[0]["price"] == 150.0
    assert dec[12]["reason"] is None and dec[12]["price"] is None
    assert str(dec[12]["timestamp"]) == "2024-03-26 10:00:00.500000"
    for i in range(1, 12):
        assert dec[i]["reason"] is not None, i
    assert dec[10]["reason"] == "timestamp has a zone"
