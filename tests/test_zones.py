"""Results must not depend on the session time zone, also for wall times
that fall in a daylight-saving gap of that zone."""

import datetime as dt

from pyspark.sql import functions as F

from tickflow.functions.times import hour_start, iso_text, parse_event_time, partition_label, utc_micros


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_dst_gap_wall_time(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:21 on 2026-03-08 does not exist in New York; as a wall time it must survive.
        df = spark.createDataFrame([("2026-03-08T02:21:06.888069",)], "t string")
        p = parse_event_time(F.col("t"))
        r = df.select(
            iso_text(p).alias("iso"),
            partition_label("stock_prices", hour_start(p), "hour").alias("label"),
            utc_micros(p).alias("us"),
        ).first()
        assert r["iso"] == "2026-03-08T02:21:06.888069"
        assert r["label"] == "stock_prices_2026_03_08_02"
        want = (dt.datetime(2026, 3, 8, 2, 21, 6, 888069) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        assert r["us"] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
