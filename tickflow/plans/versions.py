"""Every version of each tick, with the time it was known.

Corrections replace a tick's values, so an analysis that is repeated later may
give another result. The history keeps what was known when: a tick has one
version for each change of its values, and ``known_at`` gives the ticks as they
stood at any instant.

Records may arrive out of order, and one that arrives late can split a version
stored earlier. A load therefore also keeps the records by event day, and works
out the ticks that its new records touch afresh from all of theirs. Their rows
carry the load's number, and the last load to touch a tick has its versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.operators import decode as D
from tickflow.plans.loads import loading, price_feed, volume_feed
from tickflow.session import job_dir, saved
from tickflow.sinks.positions import progress
from tickflow.sinks.tables import path_exists, read_table, values_of, write_parquet

TICK = ["topic", "symbol", "timestamp"]
MEASURES = [*D.PRICE_MEASURES, *D.VOLUME_MEASURES]
_VALUES = "topic string, symbol string, timestamp timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)
RECORDS = _VALUES + ", partition int, offset bigint, broker_ts timestamp, event_day date, load_id bigint"
VERSIONS = _VALUES + ", version bigint, known_from timestamp, known_to timestamp, event_day date, load_id bigint"
COLUMNS = [*TICK, "version", *MEASURES, "known_from", "known_to"]


def versions_of(records: DataFrame) -> DataFrame:
    """The versions of each tick, from all its records.

    A record whose values equal those just before it is a retry. A tick's records
    stream through one task in order of arrival and are not gathered.
    """
    arrival = Window.partitionBy(*TICK).orderBy("broker_ts", "partition", "offset")
    values = F.struct(*MEASURES)
    opened = records.withColumn("_before", F.lag(values).over(arrival)).where(~values.eqNullSafe(F.col("_before")))
    return opened.select(
        *TICK, *MEASURES, "event_day", F.row_number().over(arrival).cast("bigint").alias("version"),
        F.col("broker_ts").alias("known_from"), F.lead("broker_ts").over(arrival).alias("known_to"),
    )


def extend_history(spark: SparkSession, data_dir: str, out: str) -> None:
    """Add the records that came since the last run to the history in ``out``.

    A run that was cut off is made up for by the next one.
    """
    with loading(spark, out, price_feed(spark, data_dir) | volume_feed(spark, data_dir)) as (valid, load):
        prices, volumes = valid.values()
        new = saved(prices.unionByName(volumes, allowMissingColumns=True).withColumn("event_day", F.col("timestamp").cast("date")))
        if new.isEmpty():
            return

        def store(rows: DataFrame, name: str) -> None:
            write_parquet(rows.withColumn("load_id", F.lit(load.load_id).cast("bigint")), f"{out}/{name}", ["event_day", "load_id"])

        records = new
        if path_exists(spark, f"{out}/records"):
            earlier = read_table(spark, f"{out}/records", RECORDS).where(
                F.col("event_day").isin(values_of(new, "event_day")) & (F.col("load_id") < load.load_id)
            )
            records = new.unionByName(earlier.join(new.select(*TICK).distinct(), TICK, "left_semi").drop("load_id"))
        store(versions_of(records), "versions")
        store(new, "records")


def history(spark: SparkSession, out: str) -> DataFrame:
    """All versions of all ticks in the history in ``out``."""
    if not path_exists(spark, f"{out}/versions"):
        return spark.createDataFrame([], VERSIONS).select(*COLUMNS)
    stored = read_table(spark, f"{out}/versions", VERSIONS).where(F.col("load_id") <= progress(spark, out).load_id)
    newest = F.max("load_id").over(Window.partitionBy(*TICK))
    return stored.withColumn("_newest", newest).where("load_id = _newest").select(*COLUMNS)


def known_at(versions: DataFrame, instant: Column) -> DataFrame:
    """The ticks as they were known at an instant: one version of each at most."""
    return versions.where((F.col("known_from") <= instant) & (F.col("known_to").isNull() | (F.col("known_to") > instant)))


def tick_versions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bring the history in ``out`` up to date with both feeds and return it."""
    out = out or job_dir(spark, "tick_versions")
    extend_history(spark, data_dir, out)
    return history(spark, out)
