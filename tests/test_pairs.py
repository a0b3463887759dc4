import math

import pandas as pd
from pyspark.sql import functions as F

from tickflow.operators.analytics import price_volume_ratio
from tickflow.plans import inputs as I
from tickflow.plans import pairs as P

PAIR = ["price_partition", "price_offset", "volume_partition", "volume_offset"]


def _keys(df):
    return set(map(tuple, df.select(*PAIR).toPandas().itertuples(index=False)))


def test_join_counts_match_pandas_merge(spark, sf001):
    p = I.prices(spark, sf001).select("partition", "offset", "symbol", "timestamp").toPandas()
    v = I.volumes(spark, sf001).select("partition", "offset", "symbol", "timestamp").toPandas()
    want = p.merge(v, on=["symbol", "timestamp"], suffixes=("_p", "_v"))
    got = P.join_price_volume(spark, sf001)
    assert got.count() == len(want)


def test_split_and_run_scoped_pairs_partition_the_join(spark, sf001):
    whole = _keys(P.join_price_volume(spark, sf001))
    scoped = _keys(P.run_scoped_join(spark, sf001))
    split = _keys(P.split_pairs(spark, sf001))
    assert scoped | split == whole
    assert not scoped & split


def test_ratio_on_zero_volume(spark):
    # Made-up (price, volume) pairs covering each zero-volume case.
    rows = [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0), (3.0, 2.0), (1.0, None)]
    df = spark.createDataFrame(rows, "price double, volume double")
    got = [r[0] for r in df.select(price_volume_ratio(F.col("price"), F.col("volume"))).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2])
    assert got[3] is None and got[4] == 1.5 and got[5] is None


def test_near_misses_match_brute_force(spark, sf001):
    p = I.prices(spark, sf001).select("partition", "offset", "symbol", "timestamp").toPandas()
    v = I.volumes(spark, sf001).select("partition", "offset", "symbol", "timestamp").toPandas()
    m = p.merge(v, on="symbol", suffixes=("_p", "_v"))
    gap = (m.timestamp_v - m.timestamp_p) // pd.Timedelta(microseconds=1)
    want = m[(gap.abs() >= 1) & (gap.abs() <= 1000)]
    got = P.near_miss_pairs(spark, sf001).toPandas()
    assert len(got) == len(want)
    assert (got.gap_us.abs().between(1, 1000)).all()


def test_unpaired_ticks_have_no_partner(spark, sf001):
    un = P.unpaired_ticks(spark, sf001)
    p = I.prices(spark, sf001).select("symbol", "timestamp")
    v = I.volumes(spark, sf001).select("symbol", "timestamp")
    assert un.filter("topic = 'stock_prices'").join(v, ["symbol", "timestamp"]).count() == 0
    assert un.filter("topic = 'stock_volumes'").join(p, ["symbol", "timestamp"]).count() == 0


def test_key_conflicts_match_pandas(spark, sf001):
    pairs = P.join_price_volume(spark, sf001).toPandas()
    sizes = pairs.groupby(["symbol", "timestamp"]).size()
    got = P.key_conflicts(spark, sf001).toPandas()
    assert len(got) == int((sizes >= 2).sum())


def test_merge_keeps_stored_rows_and_adds_each_new_key_once(spark, sf001):
    stored = I.stored_analytics(spark, sf001).toPandas()
    merged = P.merge_analytics(spark, sf001).toPandas()
    new = merged[~merged.id.isin(stored.id)]
    assert len(merged) == len(stored) + len(new)
    assert new.id.is_unique and (new.id > stored.id.max()).all()
    assert not new.duplicated(["symbol", "timestamp"]).any()
    keys = P.new_analytics_keys(spark, sf001).count()
    assert len(new) == keys
    assert new.processed_at.nunique() == 1


def test_stored_key_audit(spark, odd):
    s = I.stored_analytics(spark, odd).toPandas()
    sizes = s.groupby(["symbol", "timestamp"]).size()
    assert P.stored_key_conflicts(spark, odd).count() == int((sizes >= 2).sum())


def test_merging_twice_gives_the_same_table(spark, sf0001, tmp_path):
    first = P.merge_analytics(spark, sf0001, str(tmp_path / "m1"))
    once = first.toPandas()
    again = P.merge_analytics(spark, sf0001, str(tmp_path / "m2"), stored_path=str(tmp_path / "m1" / "analytics")).toPandas()
    key = ["id"]
    a = once.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a.id == b.id).all() and (a.symbol == b.symbol).all() and (a.timestamp == b.timestamp).all()
    assert (a.processed_at == b.processed_at).all()
