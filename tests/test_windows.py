import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickflow.operators import windows as W
from tickflow.operators.keys import assign_ids
from tickflow.plans import inputs as I

ORDER = ["timestamp", "partition", "offset"]
T0 = dt.datetime(2024, 3, 26, 0, 0)


def _series(spark, prices, symbol="AAPL", step_s=60, same_ts=False):
    # Made-up ticks for the test, one a minute unless same_ts.
    rows = [
        (0, i, symbol, None if p is None else float(p), T0 if same_ts else T0 + dt.timedelta(seconds=step_s * i))
        for i, p in enumerate(prices)
    ]
    return spark.createDataFrame(rows, "partition int, offset bigint, symbol string, price double, timestamp timestamp_ntz")


def _avgs(df):
    return [r["a"] for r in df.orderBy("offset").collect()]


@pytest.mark.parametrize("slices", [None, 4])
def test_moving_average_cases(spark, slices):
    kw = {"slices": slices}
    cases = [
        ([100, 110, 120], [100, 105, 110]),
        ([10, 20, 30, 40, 50, 60, 70], [10, 15, 20, 25, 30, 40, 50]),
        ([None, 10, None, 20, 30, 40, 50], [None, 10, 10, 15, 20, 25, 35]),
    ]
    for prices, want in cases:
        got = _avgs(W.moving_average(_series(spark, prices), ["symbol"], ORDER, "price", "a", 5, **kw))
        assert got == want
    # Equal timestamps: arrival order (partition, offset) breaks the tie.
    got = _avgs(W.moving_average(_series(spark, [10, 30], same_ts=True), ["symbol"], ORDER, "price", "a", 5, **kw))
    assert got == [10, 20]


def _plain(df, keys, fn):
    w = Window.partitionBy(*keys).orderBy(*ORDER)
    return df.withColumn("want", fn(w))


@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_sliced_windows_equal_plain_windows(spark, data_root, where):
    rows = I.prices(spark, f"{data_root}/{where}").select("partition", "offset", "symbol", "price", "timestamp")
    kw = {"slices": 40}
    got = W.moving_average(rows, ["symbol"], ORDER, "price", "got", 5, **kw)
    both = _plain(got, ["symbol"], lambda w: F.avg("price").over(w.rowsBetween(-4, 0)))
    bad = both.filter(~F.col("got").eqNullSafe(F.col("want")) & (F.abs(F.col("got") - F.col("want")) > 1e-9))
    assert bad.count() == 0 and both.count() == rows.count()

    got = W.positions(rows, ["symbol"], ORDER, "got", **kw)
    both = _plain(got, ["symbol"], lambda w: F.row_number().over(w))
    assert both.filter(F.col("got") != F.col("want")).count() == 0

    got = W.running_extremes(rows, ["symbol"], ORDER, "price", "hi", "lo", **kw)
    both = _plain(got, ["symbol"], lambda w: F.max("price").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    both = both.withColumn("want_lo", F.min("price").over(Window.partitionBy("symbol").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)))
    assert both.filter(~F.col("hi").eqNullSafe(F.col("want")) | ~F.col("lo").eqNullSafe(F.col("want_lo"))).count() == 0

    got = W.previous_value(rows, ["symbol"], ORDER, "price", "got", **kw)
    both = _plain(got, ["symbol"], lambda w: F.lag("price").over(w))
    assert both.filter(~F.col("got").eqNullSafe(F.col("want"))).count() == 0


@pytest.mark.parametrize("same_ts", [False, True])
def test_an_old_tick_leaves_slices_even(spark, same_ts):
    rows = _series(spark, range(1000), same_ts=same_ts)
    old = rows.where("offset = 0").withColumn("timestamp", F.lit("1970-01-01").cast("timestamp_ntz")).withColumn("offset", F.lit(5000).cast("bigint"))
    rows = rows.union(old)
    sizes = [r["count"] for r in W.sliced(rows, ["symbol"], ORDER, 20).groupBy("_slice").count().collect()]
    assert len(sizes) >= 15 and max(sizes) <= 150
    both = _plain(W.positions(rows, ["symbol"], ORDER, "got", 20), ["symbol"], lambda w: F.row_number().over(w))
    assert both.where("got = want").count() == 1001


def test_ids_follow_groups_and_order(spark, odd):
    rows = I.prices(spark, odd).select("partition", "offset", "symbol", "timestamp")
    got = assign_ids(rows, ["symbol"], ORDER, above=100, slices=30).orderBy("symbol", *ORDER).collect()
    assert [r.id for r in got] == list(range(101, 101 + rows.count()))
