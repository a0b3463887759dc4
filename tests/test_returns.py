"""Correlated symbols against plain Python."""

import math
from collections import defaultdict

import pytest

from tickflow.operators.correlation import closest
from tickflow.plans import inputs as I
from tickflow.plans import returns


def _pearson(a, b):
    if len(set(a)) < 2 or len(set(b)) < 2:
        return None
    x, y = ([v - math.fsum(s) / len(s) for v in s] for s in (a, b))
    return math.fsum(p * q for p, q in zip(x, y)) / math.sqrt(math.fsum(p * p for p in x) * math.fsum(q * q for q in y))


def _partners(series, top, shortest):
    """From returns by key, None up to a series' first."""
    want = {}
    for name, a in series.items():
        found = []
        for other, b in series.items():
            both = [(x, y) for x, y in zip(a, b) if x is not None and y is not None]
            r = _pearson(*zip(*both)) if other != name and len(both) >= shortest else None
            if r is not None:
                found.append((-round(r, 6), other, len(both)))
        want[name] = sorted(found)[:top]
    return want


def _check(got, want):
    """Partners whose correlations agree to within rounding may change places."""
    rows = defaultdict(list)
    for r in sorted(got.collect(), key=lambda r: r["rank"]):
        rows[r[0]].append(r)
    assert rows.keys() == {name for name, found in want.items() if found}
    for name, found in rows.items():
        assert [r["rank"] for r in found] == list(range(1, len(want[name]) + 1))
        for r, (minus, other, days) in zip(found, want[name]):
            assert abs(r.correlation + minus) < 1e-6
            assert (r.other, r.days) == (other, days) or any(o == r.other and abs(m - minus) < 2e-6 for m, o, _ in want[name])


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_correlated_symbols(spark, data_root, folder):
    last = {}
    for r in I.prices(spark, f"{data_root}/{folder}").where("price > 0").collect():
        key, at = (r.symbol, r.timestamp.date()), (r.timestamp, r.broker_ts, r.partition, r.offset)
        last[key] = max(last.get(key, (at, r.price)), (at, r.price))
    days, series = sorted({day for _, day in last}), {}
    for symbol in {symbol for symbol, _ in last}:
        before, series[symbol] = None, []
        for day in days:
            close = last[symbol, day][1] if (symbol, day) in last else before
            series[symbol].append(None if before is None else close / before - 1)
            before = close
    _check(returns.correlated_symbols(spark, f"{data_root}/{folder}"), _partners(series, 10, 10))


def test_blocks_ties_and_flat_series(spark):
    series = {f"s{i:02}": [((i * 7 + d * d * (i % 4 + 1)) % 11) / 8 for d in range(12)] for i in range(20)}
    series |= {"copy": series["s03"], "flat": [0.5] * 12, "late": [None] * 3 + series["s05"][3:], "short": [None] * 5 + series["s05"][5:]}
    table = spark.createDataFrame(list(series.items()), "key string, v array<double>")
    for block in (1000, 6):
        got = closest(table, "key", "v", 4, 8, block)
        _check(got, _partners(series, 4, 8))
        assert got.where("key = 's03' and rank = 1").first().other == "copy"
