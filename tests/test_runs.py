import pandas as pd
import pytest

from pyspark.sql import functions as F

from tickflow.plans import inputs as I
from tickflow.plans import runs as RP

GROUPS = {"stock_prices": "price-loader", "stock_volumes": "volume-loader"}


def brute_runs(records: pd.DataFrame, commits: pd.DataFrame) -> dict:
    """For every record: the earliest own-group commit passing its offset."""
    out = {}
    for (topic, part), recs in records.groupby(["topic", "partition"]):
        c = commits[(commits.topic == topic) & (commits.partition == part) & (commits.group_id == GROUPS[topic])]
        c = c.sort_values(["committed_at", "next_offset"]).reset_index(drop=True)
        offs = recs["offset"].to_numpy()
        nxt = c["next_offset"].to_numpy()
        passes = nxt[None, :] > offs[:, None]
        has = passes.any(axis=1)
        idx = passes.argmax(axis=1)
        for o, h, i in zip(offs, has, idx):
            out[(topic, part, int(o))] = c.run_id[i] if h else None
    return out


@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_assign_runs_matches_brute_force(spark, data_root, where):
    d = f"{data_root}/{where}"
    got = RP.assign_runs(spark, d).toPandas()
    recs = I.raw_both(spark, d).select("topic", "partition", "offset").distinct().toPandas()
    commits = I.commits(spark, d).toPandas()
    want = brute_runs(recs, commits)
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        assert want[(r.topic, r.partition, r.offset)] == r.run_id


def test_resume_and_lag_agree(spark, sf001):
    pending = RP.resume_after_stop(spark, sf001).groupBy("topic", "partition").count().toPandas()
    lag = RP.consumer_lag(spark, sf001).toPandas()
    m = lag.merge(pending, on=["topic", "partition"], how="left").fillna({"count": 0})
    assert (m["pending"] == m["count"]).all()
    assert (lag.group_id == lag.topic.map(GROUPS)).all()


def test_stage_counts_cover_every_record(spark, sf001):
    counts = RP.run_stage_counts(spark, sf001).toPandas()
    total_prices = I.raw_prices(spark, sf001).select("partition", "offset").distinct().count()
    assert counts.price_records.sum() == total_prices
    assert (counts.price_valid <= counts.price_records).all()
    commits = I.commits(spark, sf001).select("run_id").distinct().count()
    assert counts.run_id.notna().sum() == commits


def test_outages_find_the_long_stop(spark, sf001):
    out = RP.consumer_outages(spark, sf001).toPandas()
    gaps = (out.resumed_at - out.stopped_at).dt.total_seconds()
    assert (gaps > 600).all()
    assert (gaps > 5 * 3600).any()
    assert (out.backlog >= 0).all()


def test_bounded_batches_cover_decodable_records(spark, sf001):
    from tickflow.operators import decode as D

    got = RP.bounded_batches(spark, sf001, max_messages=50, max_seconds=1e9).toPandas()
    assert (got.messages <= 50).all() and (got.messages > 0).all()
    raw = I.raw_both(spark, sf001).dropDuplicates(["topic", "partition", "offset"])
    decodable = D.decode_feed(raw, []).filter("is_object").count()
    assert got.messages.sum() == decodable
    # The result's rows come in no order.
    got = got.sort_values("batch")
    runs = got.groupby(["topic", "run_id"], dropna=False)
    assert (runs.cumcount() == got.batch).all()
    full = runs.messages.apply(lambda s: (s.iloc[:-1] == 50).all() if len(s) > 1 else True)
    assert full.all()


def test_batch_scope_drift_matches_pandas(spark, sf0001):
    from tickflow.plans import averages as AV

    got = AV.batch_scope_drift(spark, sf0001).toPandas()
    scoped = AV.run_scoped_price_avg(spark, sf0001).toPandas()
    whole = AV.price_moving_avg(spark, sf0001).toPandas()
    m = scoped.merge(whole[["partition", "offset", "price_moving_avg"]], on=["partition", "offset"], suffixes=("_r", "_w"))
    a, b = m.price_moving_avg_r, m.price_moving_avg_w
    changed = (a.isna() != b.isna()) | (a.notna() & b.notna() & ((a - b).abs() > 1e-9 * b.abs()))
    m["changed"] = changed
    want = m.groupby("run_id", dropna=False).agg(rows=("offset", "size"), changed=("changed", "sum"))
    assert len(got) == len(want)
    assert got.rows.sum() == want.rows.sum() and got.changed.sum() == want.changed.sum()


def test_batches_with_both_limits_equal_a_loop(spark):
    import datetime as dt
    import random

    from tickflow.operators.batches import cut

    # Made-up arrivals: bursts, pauses, ties and times exactly at the limit.
    rng, rows, want = random.Random(6), [], []
    for run, gaps in (("a", [0, 1, 100]), ("b", [0]), (None, [1_000, 2_500, 5_000, 5_001, 9_000]), ("c", [1, 4_999])):
        at, batches = 0, []
        for i in range(400):
            rows.append((run, i, dt.datetime(2026, 3, 2) + dt.timedelta(milliseconds=at), "x"))
            if not batches or len(batches[-1]) == 20 or at - batches[-1][0] >= 5_000:
                batches.append([])
            batches[-1].append(at)
            at += rng.choice(gaps)
        want += [(run, n, len(b), (b[-1] - b[0]) * 1_000) for n, b in enumerate(batches)]
    table = spark.createDataFrame(rows, "run_id string, offset long, broker_ts timestamp, pos string")
    got = cut(table, ["run_id"], ["broker_ts", "offset"], 20, 5.0)
    spans = got.select("run_id", "batch", "messages", F.unix_micros("last_broker_ts") - F.unix_micros("first_broker_ts"))
    assert sorted(map(str, map(tuple, spans.collect()))) == sorted(map(str, want))
