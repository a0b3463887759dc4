"""Load runs, read positions and lag, from the loaders' offset commits.

A record belongs to the run whose commit first moved its group's position
past the record: the earliest commit (by committed_at, then next_offset) of
the record's topic, partition and group with next_offset above the offset.

Ordered that way, commit ``c`` is the first to pass offset ``o`` exactly when
``o`` lies in ``[m, c.next_offset)``, where ``m`` is the largest next_offset
of the commits before ``c``. These intervals are disjoint, so finding a run
is an interval lookup. It is done as an equi-join on fixed offset blocks plus
a range test: each interval is listed once per block it touches, and each
record meets only the few intervals of its own block, never every commit of
its partition. The first interval of a partition begins at offset 0, however far
from there its records begin. There is one for each partition, so these few are
sent to every task instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.constants import GROUP_OF_TOPIC
from tickflow.session import saved

# Bounds of the offsets-per-block of the interval lookup.
MIN_BLOCK = 1
MAX_BLOCK = 1 << 24


def loader_group(topic: Column) -> Column:
    """The loader group that reads a topic (null for other topics)."""
    expr = None
    for t, g in GROUP_OF_TOPIC.items():
        expr = (F.when(topic == t, F.lit(g)) if expr is None else expr.when(topic == t, F.lit(g)))
    return expr


def loader_commits(commits: DataFrame) -> DataFrame:
    """Commits of each topic's own loader group; other groups' are ignored."""
    return commits.filter(F.col("group_id") == loader_group(F.col("topic")))


def run_intervals(commits: DataFrame) -> DataFrame:
    """Offset interval ``[lo, hi)`` each commit is the first to pass.

    Columns: topic, partition, lo, hi, run_id, run_at. Commits that pass no
    new offset cover nothing and are left out.
    """
    c = loader_commits(commits)
    before = (
        Window.partitionBy("group_id", "topic", "partition")
        .orderBy("committed_at", "next_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lo = F.coalesce(F.max("next_offset").over(before), F.lit(0))
    iv = c.select(
        "topic",
        "partition",
        F.greatest(lo, F.lit(0)).alias("lo"),
        F.col("next_offset").alias("hi"),
        "run_id",
        F.col("committed_at").alias("run_at"),
    )
    return iv.filter(F.col("hi") > F.col("lo"))


def block_size(intervals: DataFrame) -> int:
    """Offsets per lookup block: a power of two near the median interval
    length, so a record meets about one interval and an interval spans about
    one block. One scalar, from a table with one row per commit."""
    med = intervals.agg(F.percentile_approx(F.col("hi") - F.col("lo"), 0.5, 1000)).first()[0]
    if not med or med < 1:
        return MIN_BLOCK
    size = 1
    while size * 2 <= med and size < MAX_BLOCK:
        size *= 2
    return size


def assign_runs(records: DataFrame, commits: DataFrame, block: int | None = None, ranked: bool = False,
                copies: bool = False) -> DataFrame:
    """Add run_id and run_at to each record; null when no commit covers it.

    ``records`` needs topic, partition and offset; other columns pass through.
    With ``ranked``, the run's ``run_rank`` is added too. With ``copies``, records
    may come several times and are returned once; that moves them no further.
    """
    iv, run = run_intervals(commits), ["run_id", "run_at"]
    if ranked:
        iv, run = iv.join(run_order(commits).select("run_id", "run_rank"), "run_id"), [*run, "run_rank"]
    iv = saved(iv)
    first = iv.where("lo = 0").select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), F.col("hi").alias("_end"), F.struct(*run).alias("_first")
    )
    later = iv.where("lo > 0")
    block = block or block_size(later)
    blocks = later.select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), "lo", "hi", F.struct(*run).alias("_run"),
        F.explode(F.sequence(F.floor(F.col("lo") / block), F.floor((F.col("hi") - 1) / block))).alias("_b"),
    )
    here = (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p"))
    rec = records.join(F.broadcast(first), here, "left").select(
        *records.columns, F.when(F.col("offset") < F.col("_end"), F.col("_first")).alias("_first"),
        F.floor(F.col("offset") / block).alias("_blk"),
    )
    inside = (F.col("_blk") == F.col("_b")) & (F.col("offset") >= F.col("lo")) & (F.col("offset") < F.col("hi"))
    found = rec.join(blocks, here & inside, "left")
    if copies:
        found = found.dropDuplicates(["topic", "partition", "offset", "_blk"])
    found = found.withColumn("_run", F.coalesce("_first", "_run"))
    return found.select(*records.columns, "_run.*")


def restart_points(commits: DataFrame) -> DataFrame:
    """Per topic partition, the next offset of its loader's latest commit.

    Latest by committed_at; ties go to the larger next_offset. Columns:
    group_id, topic, partition, committed_offset.
    """
    c = loader_commits(commits)
    return c.groupBy("group_id", "topic", "partition").agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("committed_offset")
    )


def pending_records(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Records at or after their partition's restart point.

    A partition without a commit restarts at its first record.
    """
    rp = restart_points(commits).select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), "committed_offset"
    )
    joined = records.join(
        rp, (records["topic"] == rp["_t"]) & (records["partition"] == rp["_p"]), "left"
    )
    keep = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.filter(keep).drop("_t", "_p", "committed_offset")


def run_times(commits: DataFrame) -> DataFrame:
    """Each group's runs: run_id and its time, the earliest of its commits."""
    c = loader_commits(commits)
    return c.groupBy("group_id", "topic", "run_id").agg(F.min("committed_at").alias("run_at"))


def run_order(commits: DataFrame) -> DataFrame:
    """All recorded runs with a rank by first commit time (1 = first)."""
    first = commits.groupBy("run_id").agg(F.min("committed_at").alias("run_at"))
    w = Window.orderBy("run_at", "run_id")
    return first.withColumn("run_rank", F.row_number().over(w).cast("long"))
