import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickflow.plans import feeds, pairs
from tickflow.plans import inputs as I
from tickflow.plans import loads as L
from tickflow.sinks.positions import progress, unread
from tickflow.sinks.tables import finish_replacing, publish, replace_partitions, write_with_retry

VALUES = ["symbol", "price", "open_price", "high_price", "low_price", "timestamp", "price_moving_avg"]


def _rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


@pytest.fixture(scope="module")
def halves(spark, sf0001, tmp_path_factory):
    """The data folder as it was after half of all runs, and as it is now."""
    early = str(tmp_path_factory.mktemp("early"))
    commits = I.table(spark, sf0001, "offset_commits")
    times = commits.select("run_id", "committed_at").groupBy("run_id").agg(F.min("committed_at").alias("t"))
    middle = times.agg(F.percentile_approx("t", 0.5)).first()[0]
    kept = commits.join(times.where(F.col("t") <= F.lit(middle)), "run_id", "left_semi")
    ends = kept.groupBy("topic", "partition").agg(F.max("next_offset").alias("end"))
    for name in ("price_feed", "volume_feed"):
        feed = I.table(spark, sf0001, name)
        feed.join(ends, ["topic", "partition"]).where("offset < end").select(*feed.columns).write.parquet(f"{early}/{name}.parquet")
    kept.write.parquet(f"{early}/offset_commits.parquet")
    I.stored_analytics(spark, sf0001).write.parquet(f"{early}/stored_analytics.parquet")
    return early, sf0001


@pytest.mark.parametrize("load, columns", [
    (L.load_prices, VALUES),
    (L.load_volumes, ["symbol", "volume", "timestamp", "trading_volume_moving_avg"]),
    (L.load_analytics, ["symbol", "timestamp", "price", "volume", "price_volume_ratio"]),
])
def test_two_loads_leave_what_one_load_does(spark, halves, tmp_path, load, columns):
    early, late = halves
    out = str(tmp_path / "twice")
    first = _rows(load(spark, early, out), ["id", *columns])
    both = load(spark, late, out)
    assert 0 < len(first) < both.count()
    assert set(first) <= set(_rows(both, ["id", *columns]))
    assert _rows(both, columns) == _rows(load(spark, late, str(tmp_path / "once")), columns)
    assert both.select("id").distinct().count() == both.count()
    # Nothing new: nothing changes.
    before = _rows(both, ["id", *columns])
    assert _rows(load(spark, late, out), ["id", *columns]) == before


def test_all_tables_equal_the_single_loads(spark, sf0001, tmp_path):
    counts = {r["table"]: r["rows"] for r in L.load_all_tables(spark, sf0001, str(tmp_path / "all")).collect()}
    assert counts == {
        "stock_prices": I.prices(spark, sf0001).count(),
        "stock_volumes": I.volumes(spark, sf0001).count(),
        "stock_analytics_data": L.load_analytics(spark, sf0001).count(),
    }


def test_empty_and_clean_feeds_give_empty_tables(spark, sf0001, tmp_path):
    for name in ("price_feed", "volume_feed", "offset_commits"):
        I.table(spark, sf0001, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert L.load_prices(spark, str(tmp_path)).count() == 0
    assert L.load_volumes(spark, str(tmp_path)).count() == 0
    assert feeds.reject_bad_messages(spark, str(tmp_path)).count() == 0


def test_replay_changes_no_other_run_and_repeats_nothing(spark, sf0001, tmp_path):
    out = str(tmp_path / "prices")
    L.load_prices(spark, sf0001, out)
    path, run = f"{out}/stock_prices", L.busiest_run(spark, sf0001)
    before = _rows(spark.read.parquet(path), ["id", "run_id", *VALUES])
    got = L.replay_failed_run(spark, sf0001, run, out)
    assert _rows(spark.read.parquet(path), ["id", "run_id", *VALUES]) == before
    assert _rows(got, VALUES) == _rows(L.replay_failed_run(spark, sf0001, run), VALUES)


def test_backfill_touches_only_its_hours(spark, sf0001, tmp_path):
    out = str(tmp_path / "prices")
    L.load_prices(spark, sf0001, out)
    path, start, end = f"{out}/stock_prices", dt.datetime(2026, 3, 5, 0), dt.datetime(2026, 3, 5, 6)
    inside = (F.col("timestamp") >= L.wall_time(start)) & (F.col("timestamp") < L.wall_time(end))
    outside = _rows(spark.read.parquet(path).where(~inside), ["id", *VALUES])
    got = L.backfill_hours(spark, sf0001, start, end, out)
    assert got.count() == I.prices(spark, sf0001).where(inside).count() > 0
    table = spark.read.parquet(path)
    assert _rows(table.where(~inside), ["id", *VALUES]) == outside
    assert table.select("id").distinct().count() == table.count() == I.prices(spark, sf0001).count()


def test_a_database_write_that_fails_halfway_repeats_no_row():
    staging, table, attempts = [], [], []

    def stage():
        staging.clear()  # the staging table is overwritten
        attempts.append(1)
        staging.extend([1, 2])
        if len(attempts) == 1:
            raise OSError("made up for the test: connection lost after two rows")
        staging.append(3)

    publish(stage, lambda: table.extend(staging), "insert")
    assert table == [1, 2, 3]
    with pytest.raises(RuntimeError):
        write_with_retry(lambda: 1 / 0)


@pytest.mark.parametrize("ending, reason", [("", None), ("\\n", "timestamp"), ("\\r\\n", "timestamp"), (" ", "timestamp")])
def test_event_times_end_with_the_text(spark, ending, reason):
    from tickflow.operators import decode as D

    # A made-up record; JSON escapes the line break.
    value = '{"symbol": "AAPL", "volume": 1, "timestamp": "2026-03-02T10:00:00%s"}' % ending
    raw = spark.sql("SELECT 'stock_volumes' topic, 0 partition, 0L offset, timestamp'2026-03-02 10:00:00' broker_ts").withColumn("value", F.lit(value).cast("binary"))
    assert D.decode_volumes(raw).count() == (reason is None)
    assert D.rejected_records(raw, D.VOLUME_MEASURES).count() == (reason is not None)


def test_key_conflicts_equal_those_of_the_joined_pairs(spark, data_root):
    for folder in ("odd", "sf0.001"):
        joined = pairs.join_price_volume(spark, f"{data_root}/{folder}").groupBy("symbol", "timestamp").agg(
            F.count("*").alias("pairs"), F.count_distinct("price_partition", "price_offset").alias("price_rows"),
            F.count_distinct("volume_partition", "volume_offset").alias("volume_rows"),
            F.count_distinct("price_volume_ratio").alias("distinct_ratios"),
        )
        columns = joined.columns
        assert _rows(pairs.key_conflicts(spark, f"{data_root}/{folder}"), columns) == _rows(joined.where("pairs > 1"), columns)


def test_daily_partitions_list_the_table(spark, sf0001):
    parts = L.write_daily_prices(spark, sf0001).toPandas()
    assert parts.rows.sum() == I.prices(spark, sf0001).count()
    assert parts.label.str.match(r"^stock_prices_\d{4}_\d{2}_\d{2}$").all()
    assert ((parts.day_end - parts.day_start) == dt.timedelta(days=1)).all()


def test_range_read_bounds(spark, sf0001):
    start, end = dt.datetime(2026, 2, 24), dt.datetime(2026, 2, 26)
    got = L.read_time_range(spark, sf0001, start, end).toPandas()
    s = I.stored_analytics(spark, sf0001).toPandas()
    want = s[(s.timestamp >= start) & (s.timestamp < end)]
    assert sorted(got.id) == sorted(want.id)


def test_conform_casts_and_refuses_unknown_tables(spark):
    from tickflow.schemas import conform, table_schema

    # A made-up row with narrower types than the table declares.
    df = spark.createDataFrame([(1, "AAPL", 2)], "id int, symbol string, volume int")
    out = conform(df, "stock_volumes")
    assert [f.name for f in out.schema.fields] == [f.name for f in table_schema("stock_volumes").fields]
    assert dict(out.dtypes)["volume"] == "double"
    assert out.first()["trading_volume_moving_avg"] is None
    with pytest.raises(KeyError):
        table_schema("no_such_table")


class CutOff:
    """Ends a load after the write of one table, like a lost driver; made up for the tests."""

    def __init__(self, table):
        self.table = table

    def __call__(self, written):
        if written == self.table:
            raise OSError("made up for the test: cut off")


def _everything(spark, out):
    return [_rows(L.loaded(spark, out, table), L.COLUMNS[table][:1] + [c for c in L.COLUMNS[table] if c not in ("id", "processed_at")])
            for table in L.COLUMNS]


def test_new_records_are_loaded_once_wherever_a_load_is_cut_off(spark, halves, tmp_path):
    early, late = halves
    data = tmp_path / "data"  # all records, of which half are committed
    data.mkdir()
    for folder, names in ((late, ["price_feed", "volume_feed", "stored_analytics"]), (early, ["offset_commits"])):
        for name in names:
            (data / f"{name}.parquet").symlink_to(f"{folder}/{name}.parquet")
    whole = L.load_new_records(spark, str(data), str(tmp_path / "whole"))
    want = _everything(spark, str(tmp_path / "whole"))
    assert all(want) and whole.count() == len(want[2])
    out = str(tmp_path / "cut")
    for table in L.COLUMNS:
        with pytest.raises(OSError):
            L.load_new_records(spark, str(data), out, CutOff(table))
        assert _everything(spark, out) == [[], [], []]  # nothing counts before the load is recorded
    assert L.load_new_records(spark, str(data), out).count() == whole.count()
    assert _everything(spark, out) == want
    assert L.load_new_records(spark, str(data), out).count() == 0
    assert _everything(spark, out) == want


def test_a_replay_restores_rows_that_were_altered(spark, sf0001, tmp_path):
    out = str(tmp_path / "prices")
    L.load_prices(spark, sf0001, out)
    path, run = f"{out}/stock_prices", L.busiest_run(spark, sf0001)
    before = _rows(spark.read.parquet(path), ["id", "run_id", *VALUES])
    spoilt = spark.read.parquet(path).withColumn("price", F.when(F.col("run_id") == run, -1.0).otherwise(F.col("price")))
    replace_partitions(spoilt, path, "partition_label")
    assert _rows(spark.read.parquet(path), ["id", "run_id", *VALUES]) != before
    L.replay_failed_run(spark, sf0001, run, out)
    assert _rows(spark.read.parquet(path), ["id", "run_id", *VALUES]) == before


def test_a_replacement_that_was_cut_off_is_finished(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(path)
    # As a driver leaves it that is lost before the staged rows have moved: one
    # replacement is complete, the other is not.
    spark.sql("SELECT 70L id, 1L part").write.parquet(f"{path}_staged/whole")
    (tmp_path / "t_staged" / "part").mkdir()
    for _ in range(2):
        finish_replacing(spark, path, "part")
        assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 2, 4, 6, 8, 70]
    # Once moved, it does not come back over later rows.
    replace_partitions(spark.sql("SELECT 71L id, 1L part"), path, "part")
    finish_replacing(spark, path, "part")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 2, 4, 6, 8, 71]


def test_loads_scan_new_offsets_and_the_days_they_hold(spark, sf0001, tmp_path):
    out = str(tmp_path / "analytics")
    L.load_analytics(spark, sf0001, out)
    raw = unread(I.raw_prices(spark, sf0001), progress(spark, out).positions)
    plan = raw._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset" in plan and raw.count() == 0
    day = dt.date(2026, 3, 4)
    held = L.held_keys(I.stored_analytics(spark, sf0001), out, [day], 9)
    files = {f for f in held.inputFiles() if "event_day" in f}
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert len(files) > 1 and "PartitionFilters: [isnotnull(event_day" in plan and "2026-03-04" in plan
    table = L.loaded(spark, out, "stock_analytics_data").unionByName(I.stored_analytics(spark, sf0001), allowMissingColumns=True)
    assert held.count() == table.where(F.col("timestamp").cast("date") == F.lit(day)).count() > 0
