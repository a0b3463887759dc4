"""What loads have read, and which of their rows count.

Every load has a number. Its last step records the number together with the
next offset of each topic partition. Tables are read up to the last recorded
load, so what a load wrote to several tables and its new positions become
visible together, and rows of a load that was cut off stay out of sight until
it runs again and replaces them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sinks.tables import path_exists

RECORD = "load_id bigint, top_id bigint, positions array<struct<topic:string,partition:int,next_offset:bigint>>"


@dataclass
class Progress:
    """The last load's number (0 before the first), the next offset by topic and
    partition, and the largest id that rows stored by others have."""

    load_id: int = 0
    positions: dict[tuple[str, int], int] = field(default_factory=dict)
    top_id: int | None = None


def progress(spark: SparkSession, out: str) -> Progress:
    if not path_exists(spark, f"{out}/_loads"):
        return Progress()
    last = spark.read.schema(RECORD).parquet(f"{out}/_loads").orderBy(F.desc("load_id")).first()
    if last is None:
        return Progress()
    return Progress(last.load_id, {(p.topic, p.partition): p.next_offset for p in last.positions}, last.top_id)


def record(spark: SparkSession, out: str, now: Progress) -> None:
    """Two records take turns, so the last one stays whole while the next is written."""
    positions = [(*key, offset) for key, offset in sorted(now.positions.items())]
    row = spark.createDataFrame([(now.load_id, now.top_id, positions)], RECORD).coalesce(1)
    row.write.mode("overwrite").parquet(f"{out}/_loads/turn={now.load_id % 2}")


def any_of(conditions: list[Column]) -> Column:
    """Their disjunction, as a tree of low depth."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    half = len(conditions) // 2
    return any_of(conditions[:half]) | any_of(conditions[half:])


def unread(raw: DataFrame, positions: dict[tuple[str, int], int]) -> DataFrame:
    """The records from the given positions on, all of a partition without one.

    The positions are part of the scan's own filter, which skips files and row
    groups that were read before.
    """
    def at(topic: str, partition: int) -> Column:
        return (F.col("topic") == topic) & (F.col("partition") == partition)

    new = any_of([at(*key) & (F.col("offset") >= offset) for key, offset in positions.items()])
    return raw.where(new | ~any_of([at(*key) for key in positions])) if positions else raw


def next_positions(records: DataFrame) -> dict[tuple[str, int], int]:
    """The offset after the last one of each topic partition."""
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")).collect()
    return {(r.topic, r.partition): r.next_offset for r in ends}
