import pytest
from pyspark.sql import functions as F

from tickflow.plans import feeds, pairs, streams
from tickflow.plans import inputs as I

KEY = ["topic", "partition", "offset"]


def test_landing_equals_deduplicated_records(spark, sf0001, tmp_path):
    landed = streams.stream_land_raw(spark, sf0001, str(tmp_path / "land"))
    want = feeds.dedupe_captured_records(spark, sf0001, str(tmp_path / "dedupe"))
    assert landed.count() == want.count()
    assert landed.exceptAll(want).count() == 0
    again = streams.stream_land_raw(spark, sf0001, str(tmp_path / "land"))
    assert again.count() == want.count()


class FailFirst:
    """Fails the first write of batch 0, like a database that is down once."""

    def __init__(self):
        self.failed = False

    def __call__(self, batch_id):
        if batch_id == 0 and not self.failed:
            self.failed = True
            raise OSError("write failed")


def test_failed_batch_is_replayed_once(spark, sf0001, tmp_path):
    out = str(tmp_path / "prices")
    with pytest.raises(Exception):
        streams.stream_load_prices(spark, sf0001, out, hook=FailFirst())
    table = streams.stream_load_prices(spark, sf0001, out)
    valid = I.prices(spark, sf0001)
    assert table.count() == valid.count()
    assert table.select("id").distinct().count() == table.count()
    joined = table.join(valid, ["symbol", "timestamp"], "left_anti")
    assert joined.count() == 0


def test_stream_volumes_once_per_record(spark, sf0001, tmp_path):
    table = streams.stream_load_volumes(spark, sf0001, str(tmp_path / "v"))
    assert table.count() == I.volumes(spark, sf0001).count()
    bad = table.filter(
        F.col("trading_volume_moving_avg").isNull() & F.col("volume").isNotNull()
    )
    assert bad.count() == 0


def test_watermarked_join_pairs_are_exact_pairs(spark, sf0001, tmp_path):
    got = streams.stream_join_watermarked(spark, sf0001, str(tmp_path / "j"))
    whole = pairs.join_price_volume(spark, sf0001)
    k = ["price_partition", "price_offset", "volume_partition", "volume_offset"]
    assert got.select(*k).exceptAll(whole.select(*k)).count() == 0 and got.count() > 0


def test_watermarked_join_over_deliveries(spark, tmp_path):
    """Records made up for the test: halves that come in different deliveries,
    copies, halves too far apart, and a record older than the watermark."""
    def deliver(part, prices, volumes):
        for topic, rows in (("price", prices), ("volume", volumes)):
            made = [(f"stock_{topic}s", 0, offset, minute, f'{{"symbol": "{symbol}", "timestamp": "2024-01-01T00:00:00", "{topic}": 2.0}}')
                    for offset, minute, symbol in rows]
            table = spark.createDataFrame(made, "topic string, partition int, offset bigint, minute int, value string")
            table.select("topic", "partition", "offset", F.timestamp_seconds(F.col("minute") * 60).alias("broker_ts"),
                         F.col("value").cast("binary").alias("value")).coalesce(1).write.parquet(f"{tmp_path}/{topic}_feed.parquet/part={part}")
        got = streams.stream_join_watermarked(spark, str(tmp_path), str(tmp_path / "out"))
        return sorted((r.symbol, r.price_offset, r.volume_offset) for r in got.collect())

    assert deliver(0, [(0, 100, "A"), (0, 100, "A"), (1, 100, "B"), (2, 101, "C")], [(0, 100, "A"), (1, 111, "B")]) == [("A", 0, 0)]
    got = deliver(1, [(0, 100, "A"), (3, 130, "D")], [(2, 110, "C"), (3, 109, "C"), (0, 100, "A"), (4, 130, "E")])
    assert got == [("A", 0, 0), ("C", 2, 2), ("C", 2, 3)]
    # The watermark is now at 120: a late half of D is dropped, one in time joins.
    assert deliver(2, [(4, 140, "E")], [(5, 119, "D"), (6, 121, "D")]) == [*got, ("D", 3, 6), ("E", 4, 4)]


def test_continuous_average_one_row_per_valid_price(spark, sf0001, tmp_path):
    got = streams.continuous_moving_avg(spark, sf0001, str(tmp_path / "c"))
    assert got.count() == I.prices(spark, sf0001).count()


def test_restart_reads_only_new_files_and_drops_repeats(spark, sf0001, tmp_path):
    raw = I.raw_prices(spark, sf0001)
    cut = raw.approxQuantile("offset", [0.5], 0.0)[0]
    data = tmp_path / "data"
    feed = f"{data}/price_feed.parquet"
    first = raw.filter(F.col("offset") < cut)
    second = raw.filter(F.col("offset") >= cut)
    # The second delivery repeats some records of the first, as a recapture would.
    again = first.orderBy("offset").limit(25)
    first.coalesce(1).write.mode("overwrite").parquet(f"{feed}/part=a")
    out = str(tmp_path / "out")
    streams.stream_load_prices(spark, str(data), out)
    second.unionByName(again).coalesce(1).write.mode("overwrite").parquet(f"{feed}/part=b")
    table = streams.stream_load_prices(spark, str(data), out)
    valid = I.prices(spark, sf0001)
    assert table.count() == valid.count()
    assert table.select("id").distinct().count() == table.count()
    batches = spark.read.parquet(f"{out}/stock_prices").select("batch_id").distinct().count()
    assert batches == 2


def test_carried_average_continues_across_batches(spark, sf0001, tmp_path):
    raw = I.raw_prices(spark, sf0001)
    cut = raw.approxQuantile("offset", [0.5], 0.0)[0]
    data = tmp_path / "data"
    feed = f"{data}/price_feed.parquet"
    raw.filter(F.col("offset") < cut).coalesce(1).write.parquet(f"{feed}/part=a")
    out = str(tmp_path / "out")
    streams.continuous_moving_avg(spark, str(data), out)
    raw.filter(F.col("offset") >= cut).coalesce(1).write.parquet(f"{feed}/part=b")
    got = streams.continuous_moving_avg(spark, str(data), out).toPandas()
    assert len(got) == I.prices(spark, sf0001).count()
    # A brute-force carry: batch order first, event order within a batch.
    got = got.sort_values(["symbol", "batch_id", "timestamp", "partition", "offset"])
    for _, g in got.groupby("symbol"):
        prices = g.price.tolist()
        for i, a in enumerate(g.price_moving_avg.tolist()):
            frame = [p for p in prices[max(0, i - 4): i + 1] if p is not None and p == p]
            want = sum(frame) / len(frame) if frame else None
            assert (a is None or a != a) if want is None else abs(a - want) <= 1e-9 * abs(want)


def test_stream_analytics_appends_each_new_key_once(spark, sf0001, tmp_path):
    got = streams.stream_load_analytics(spark, sf0001, str(tmp_path / "a")).toPandas()
    stored = I.stored_analytics(spark, sf0001).toPandas()
    assert not got.duplicated(["symbol", "timestamp"]).any()
    assert got.id.is_unique and (got.id > stored.id.max()).all()
    assert len(got) == pairs.new_analytics_keys(spark, sf0001).count()
