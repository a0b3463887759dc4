"""Stream sources over tables of raw records or ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.sources.feeds import RAW_SCHEMA

# A micro-batch ends with the file that takes it over this size, so that a first
# run over a long backlog works through it in steps.
BATCH_BYTES = 64 << 30
TICK_SCHEMA = "tick_id bigint, symbol string, ts timestamp_ntz, price double, base_volume bigint"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.isFile(p)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a glob that matches only it."""
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream; new files are picked up as they land."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(stream_path(spark, path))


def stream_records(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, path, RAW_SCHEMA, max_files)


def stream_ticks(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, path, TICK_SCHEMA, max_files)


def start(writer, trigger: str | None):
    """Start a stream every ``trigger`` interval, or once over everything
    available when ``trigger`` is None."""
    if trigger:
        return writer.trigger(processingTime=trigger).start()
    return writer.trigger(availableNow=True).start()
