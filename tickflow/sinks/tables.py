"""Writing and reading the output tables.

A load appends its rows and never touches rows stored earlier. Stored rows name
their load and source record (``partition``, ``offset``), so a write that is
repeated after a failure replaces what the first attempt left. Where rows of a
partition must go while others stay, the partition's new content is written
beside the table first, and only then takes its place; a table has one writer
at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.constants import INSERT_CHUNK_ROWS, WRITE_ATTEMPTS
from tickflow.functions.times import partition_label, period_start
from tickflow.session import saved

log = logging.getLogger(__name__)


def with_time_partition(df: DataFrame, table: str, grain: str, ts_col: str = "timestamp", col: str = "partition_label") -> DataFrame:
    """Add the time partition label of each row's event time."""
    return df.withColumn(col, partition_label(table, period_start(F.col(ts_col), grain), grain))


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    spread: bool = True,
) -> None:
    """Write a Parquet table; with ``overwrite``, only the partitions present
    in ``df`` are replaced. Without ``spread``, each task writes the rows it has:
    for rows that are evenly dealt and all fall in one partition."""
    # Rebalance rather than repartition by the partition columns: adaptive
    # execution then splits a hot partition value over several tasks and
    # merges small ones, so files stay few and of even size.
    w = df.hint("rebalance", *partition_by) if partition_by and spread else df
    writer = w.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_with_retry(write: Callable[[], None], attempts: int = WRITE_ATTEMPTS, what: str = "write") -> None:
    """Run ``write`` up to ``attempts`` times in all, then raise its error.

    The write must be safe to repeat after it failed halfway.
    """
    last: Exception | None = None
    for attempt in range(1, attempts + 1):
        try:
            write()
            return
        except Exception as exc:
            last = exc
            log.warning("%s failed (attempt %d of %d): %s", what, attempt, attempts, exc)
    raise RuntimeError(f"{what} failed after {attempts} attempts") from last


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A stored table. Give the ``schema`` where the table may hold no rows:
    a partitioned table without rows has no file to take it from."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def values_of(rows: DataFrame, col: str) -> list:
    """The different values of a partition column: as many as there are hours,
    days or months in the data, however many rows there are."""
    return [r[0] for r in rows.select(col).distinct().collect()]


def _folder(spark: SparkSession, path: str):
    """A path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _move_in(spark: SparkSession, staged: str, path: str, label: str) -> None:
    """Give the table's partitions the content staged for them. Safe to repeat."""
    rows = spark.read.parquet(staged)
    if _FILE not in rows.columns:
        write_parquet(rows, path, [label])
        return
    # One task, and so one file, for each of a partition's files.
    writer = rows.repartition(label, _FILE).drop(_FILE).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(label).parquet(path)


# Optional column of replaced rows: the number of the file within the partition.
_FILE = "_file"


def finish_replacing(spark: SparkSession, path: str, label: str) -> None:
    """Complete replacements that were staged in full but cut off before they
    had taken their place. Every write that goes on from the table's content
    calls this first."""
    root, fs = _folder(spark, f"{path}_staged")
    for found in (fs.listStatus(root) if fs.exists(root) else []):
        staged = found.getPath().toString()
        done, _ = _folder(spark, f"{staged}/_MOVED")
        if path_exists(spark, f"{staged}/_SUCCESS") and not fs.exists(done):
            _move_in(spark, staged, path, label)
            fs.create(done).close()


def replace_partitions(rows: DataFrame, path: str, label: str) -> None:
    """Replace the partitions that ``rows`` fall in. The rows may come from the
    table itself. A failure leaves the old content or, once the new one is
    complete, lets the next write or ``finish_replacing`` put it in place."""
    spark = rows.sparkSession
    staged = f"{path}_staged/{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    _move_in(spark, staged, path, label)
    folder, fs = _folder(spark, staged)
    fs.delete(folder, True)  # made above


def store_rows(rows: DataFrame, path: str, label: str, own: Column) -> None:
    """Append rows to a table partitioned by ``label``.

    ``own`` tells rows of the same load or run. Where the table has any in these
    partitions, left by a failed or an earlier write, the new rows replace them,
    under the ids that their source records had. Other rows stay as they are.
    """
    spark = rows.sparkSession

    def write() -> None:
        if path_exists(spark, path):
            finish_replacing(spark, path, label)
            touched = read_table(spark, path, rows.schema).where(F.col(label).isin(values_of(rows, label)))
            mine = touched.where(own)
            if not mine.isEmpty():
                source = ["partition", "offset"]
                ids = mine.groupBy(*source).agg(F.min("id").alias("_id"))
                kept = rows.join(ids, source, "left").withColumn("id", F.coalesce("_id", "id")).select(*rows.columns)
                others = touched.where(~F.coalesce(own, F.lit(False))).select(*rows.columns)
                replace_partitions(others.unionByName(kept), path, label)
                return
        write_parquet(rows, path, [label], "append")

    write_with_retry(write, what=f"write to {path}")


def compact(spark: SparkSession, path: str, label: str, target_bytes: int) -> DataFrame:
    """Rewrite each partition whose rows fit in fewer files of ``target_bytes``.

    Returns ``label, rows, files, bytes`` of every partition as it was before.
    Rows stay as they are. Packed files may turn out smaller than the small
    ones promised, so the table is looked at again until nothing is left to do.
    """
    finish_replacing(spark, path, label)
    before = layout = file_layout(spark, path, label)
    while True:
        wanted = F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1)).alias("wanted")
        loose = layout.select(F.col(label), "files", wanted).where("wanted < files").select(label, "wanted")
        if loose.isEmpty():
            return before
        labels = values_of(loose, label)
        rows = read_table(spark, path).where(F.col(label).isin(labels)).join(loose, label)
        numbered = rows.withColumn(_FILE, F.pmod(F.xxhash64("id"), F.col("wanted"))).drop("wanted")
        replace_partitions(numbered, path, label)
        layout = file_layout(spark, path, label)


def file_layout(spark: SparkSession, path: str, label: str) -> DataFrame:
    """Rows, files and bytes of each partition of a table, as they are now."""
    table = read_table(spark, path)
    files = table.groupBy(label, "_metadata.file_path").agg(
        F.count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes")
    )
    return saved(files.groupBy(label).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes")
    ))


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append to a database table in inserts of 1,000 rows.

    Each of Spark's tasks commits on its own, so a write that fails halfway
    leaves some rows behind. They go to a staging table first, which a retry
    empties; one transaction then moves them. The table must exist with its
    keys and defaults.
    """
    props = {"batchsize": str(INSERT_CHUNK_ROWS), **(properties or {})}
    staging = f"{table}_staging"
    columns = ", ".join(f'"{c}"' for c in df.columns)
    publish(
        stage=lambda: df.write.mode("overwrite").jdbc(url, staging, properties=props),
        move=lambda: run_in_transaction(
            df.sparkSession, url, props, f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
        ),
        what=f"insert into {table}",
    )


def publish(stage: Callable[[], None], move: Callable[[], None], what: str) -> None:
    """Repeat the staging write until it succeeds, then move its rows once.

    The move is not repeated: after a lost connection it is unknown whether
    its transaction was committed, and its error says so to the caller.
    """
    write_with_retry(stage, what=what)
    move()


def run_in_transaction(spark: SparkSession, url: str, properties: dict[str, str], statement: str) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for name, value in properties.items():
        props.setProperty(name, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.setAutoCommit(False)
        connection.createStatement().executeUpdate(statement)
        connection.commit()
    finally:
        connection.close()
