import math

import numpy as np
import pandas as pd

from tickflow.plans import feeds
from tickflow.plans import inputs as I


def _exact_quantile(values, q):
    v = np.sort(np.asarray(values))
    k = max(1, math.ceil(q * len(v)))
    return v[k - 1]


def test_lateness_quantiles_within_one_percent(spark, sf001):
    got = feeds.lateness_quantiles(spark, sf001).toPandas()
    cols = ["topic", "timestamp", "broker_ts"]
    rows = I.prices(spark, sf001).select(*cols).unionByName(I.volumes(spark, sf001).select(*cols)).toPandas()
    broker = rows.broker_ts.dt.tz_localize(None) if rows.broker_ts.dt.tz is None else rows.broker_ts.dt.tz_convert("UTC").dt.tz_localize(None)
    rows["lag_s"] = (broker - rows.timestamp) / pd.Timedelta(seconds=1)
    rows["day"] = rows.timestamp.dt.floor("D")
    assert len(got) == rows.groupby(["topic", "day"]).ngroups
    for r in got.itertuples(index=False):
        vals = rows[(rows.topic == r.topic) & (rows.day == r.day)].lag_s
        for q, est in [(0.5, r.p50_lag_s), (0.99, r.p99_lag_s)]:
            exact = _exact_quantile(vals, q)
            assert abs(est - exact) <= 0.01 * abs(exact) + 1e-6


def test_symbols_per_hour_within_five_percent(spark, sf001):
    got = feeds.approx_symbols_per_hour(spark, sf001).toPandas().set_index("hour_start")
    rows = I.prices(spark, sf001).select("symbol", "timestamp").toPandas()
    rows["h"] = rows.timestamp.dt.floor("h")
    truth = rows.groupby("h").symbol.nunique()
    assert set(got.index) == set(truth.index)
    rel = (got.loc[truth.index, "symbols_estimate"] - truth).abs() / truth
    assert (rel <= 0.05).all()
