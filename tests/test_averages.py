import math

import pandas as pd
import pytest

from tests import brute
from tickflow.plans import averages as AV
from tickflow.plans import inputs as I
from tickflow.plans import loads as L
from tickflow.plans import runs as RP


def _check(got: pd.DataFrame, want: pd.DataFrame, col: str):
    g = got.set_index(["partition", "offset"])[col]
    w = want.set_index(["partition", "offset"])["avg"]
    assert len(g) == len(w)
    for k, a in g.items():
        b = w.loc[k]
        if a is None or (isinstance(a, float) and math.isnan(a)):
            assert b is None or (isinstance(b, float) and math.isnan(b))
        else:
            assert abs(a - b) <= 1e-9 * max(1.0, abs(b)), (k, a, b)


@pytest.mark.parametrize("where", ["odd", "sf0.001"])
def test_whole_feed_average_matches_brute_force(spark, data_root, where):
    d = f"{data_root}/{where}"
    got = AV.price_moving_avg(spark, d).toPandas()
    rows = I.prices(spark, d).select("partition", "offset", "symbol", "timestamp", "price").toPandas()
    rows["price"] = rows["price"].astype(object).where(rows["price"].notna(), None)
    _check(got, brute.rolling_mean(rows, ["symbol"], "price"), "price_moving_avg")


@pytest.mark.parametrize("where", ["odd", "sf0.001"])
def test_run_scoped_average_matches_brute_force(spark, data_root, where):
    d = f"{data_root}/{where}"
    got = AV.run_scoped_volume_avg(spark, d).toPandas()
    rows = I.volumes(spark, d).select("topic", "partition", "offset", "symbol", "timestamp", "volume").toPandas()
    runs = RP.assign_runs(spark, d).toPandas()
    rows = rows.merge(runs[["topic", "partition", "offset", "run_id"]], on=["topic", "partition", "offset"])
    rows["run_id"] = rows["run_id"].fillna("<final>")
    rows["volume"] = rows["volume"].astype(object).where(rows["volume"].notna(), None)
    _check(got, brute.rolling_mean(rows, ["run_id", "symbol"], "volume"), "trading_volume_moving_avg")


def test_tick_order_and_latest_quote(spark, sf0001):
    order = AV.tick_order(spark, sf0001).toPandas().sort_values(["symbol", "timestamp", "partition", "offset"])
    order["want"] = order.groupby("symbol").cumcount() + 1
    assert (order.position == order.want).all()
    latest = AV.latest_quote_per_symbol(spark, sf0001).toPandas().set_index("symbol")
    last = order.groupby("symbol").tail(1).set_index("symbol")
    assert (latest.loc[last.index, "timestamp"] == last.timestamp).all()
    assert (latest.ticks == order.groupby("symbol").size().loc[latest.index]).all()


def test_analytics_load_keeps_first_pair_of_new_keys(spark, sf0001):
    got = L.load_analytics(spark, sf0001).toPandas()
    stored = I.stored_analytics(spark, sf0001).toPandas()
    assert not got.duplicated(["symbol", "timestamp"]).any()
    keys = set(zip(stored.symbol, stored.timestamp))
    assert not any((s, t) in keys for s, t in zip(got.symbol, got.timestamp))
    assert got.id.is_unique and (got.id > stored.id.max()).all()
