"""Mixing sources to target weights by balanced sampling.

Each source has a target number of words. A document is taken whole
``floor(target / source size)`` times; the remaining fraction is a
probability of one more copy. The cube method settles these probabilities:
it moves them, three documents at a time, along the one direction that keeps
both the expected number of documents and the expected number of words of
the source, until each is 0 or 1. Blocks of a source do this side by side
and hand on a handful of unsettled documents each; those are settled together
at the end, down to a last handful that lands on whichever choice misses the
totals least.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.texts import documents, saved, word_count

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BLOCK_DOCS = 2_000
HELD_BACK = 12  # documents left for the landing; 2^14 choices at most

EPS = 1e-9


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
            max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words to take of each source.

    Sources in code point order, null last, weigh ``weights`` in turn. They
    share ``total_share`` of all words by weight; no target exceeds
    ``max_repeats`` times its source, and what that cuts off goes to the
    others by weight. Sources sorted by the share at which they reach that
    limit fill up in this order, so the common share of the rest follows from
    running sums. The windows here sort one row per source.
    """
    one = F.lit(1)
    by_name = Window.partitionBy(one).orderBy(F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(
            F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.lit(float(max_repeats)) * F.col("source_size"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    filling = Window.partitionBy(one).orderBy("full_at", F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy(one)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_rows) * F.lit(total_share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    # The first source that stays below its limit sets the share of all that follow;
    # shares only fall from there on, so it is the largest.
    level = sources.withColumn("share", left / weight_left).withColumn(
        "level", F.max(F.when(F.col("share") <= F.col("full_at"), F.col("share"))).over(all_rows)
    )
    return level.select(
        "source", "source_size",
        F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target"),
    )


def fly(units: list[tuple[int, float]], rng: random.Random) -> tuple[dict[int, int], list[tuple[int, float]]]:
    """Settle probabilities, given as (size, probability), keeping their sum
    and the sum of size x probability. Returns what was settled by position,
    and at most two (position, probability) that are not."""
    settled: dict[int, int] = {}
    open_: list[tuple[int, float]] = []
    for i, (_, p) in enumerate(units):
        if p <= EPS or p >= 1 - EPS:
            settled[i] = round(p)
            continue
        open_.append((i, p))
        while len(open_) == 3:
            (a, b, c), ps = [units[j][0] for j, _ in open_], [q for _, q in open_]
            step = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
            up = min((1 - q) / s if s > 0 else q / -s for q, s in zip(ps, step) if s)
            down = min(q / s if s > 0 else (1 - q) / -s for q, s in zip(ps, step) if s)
            move = up if rng.random() * (up + down) < down else -down
            moved = [(j, q + move * s) for (j, q), s in zip(open_, step)]
            open_ = [(j, q) for j, q in moved if EPS < q < 1 - EPS]
            settled.update((j, round(q)) for j, q in moved if not EPS < q < 1 - EPS)
    return settled, open_


def land(left: list[tuple[int, float]]) -> list[int]:
    """0 or 1 for each of a few (size, probability), so that the words taken,
    then the documents taken, come nearest to what the probabilities promise."""
    sizes, ps = (np.array(x, float) for x in zip(*left))
    choices = (np.arange(1 << len(left))[:, None] >> np.arange(len(left))) & 1
    missed = np.abs(choices @ sizes - ps @ sizes) + np.abs(choices.sum(axis=1) - ps.sum())
    return choices[missed.argmin()].tolist()


def settle(last: bool):
    """A function for groups of one source, or one block of it, that settles
    ``p`` for all rows but the few it holds back; ``last`` lands these too."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "doc_id", "size"], ignore_index=True)
        units = list(zip(rows["size"].tolist(), rows["p"].tolist()))
        p = rows["p"].tolist()
        settled, left = fly(units[HELD_BACK:], random.Random(int(rows["order"].iloc[0])))
        for i, x in [*settled.items(), *left]:
            p[i + HELD_BACK] = float(x)
        open_ = [i for i, x in enumerate(p) if EPS < x < 1 - EPS]
        if last and open_:
            for i, x in zip(open_, land([(units[i][0], p[i]) for i in open_])):
                p[i] = float(x)
        return rows.assign(p=p)

    return run


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS,
        block_docs: int = BLOCK_DOCS) -> DataFrame:
    """How often to take each document: one row per row of ``docs`` with
    ``doc_id, source, size`` (words), ``source_size``, ``target`` and ``copies``.

    The draw depends on the documents alone, so reruns agree. Documents
    without a source form one source. Documents without words have size 0 and
    are drawn like the others; repeated rows are drawn one by one.
    """
    sizes = saved(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")
    ))
    blocks = sizes.groupBy("source").agg(F.ceil(F.count("*") / F.lit(block_docs)).alias("blocks"))
    plan = targets(sizes, weights, total_share, max_repeats).join(
        blocks.withColumnRenamed("source", "source_"), F.col("source").eqNullSafe(F.col("source_"))
    ).drop("source_")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    drawn = (
        sizes.join(plan.withColumnRenamed("source", "source_"), F.col("source").eqNullSafe(F.col("source_")))
        .drop("source_")
        .withColumn("sure", F.floor(rate + F.lit(EPS)))
        .withColumn("p", F.greatest(rate - F.col("sure"), F.lit(0.0)))
        .withColumn("order", F.xxhash64("doc_id", "size"))
        .withColumn("block", F.pmod("order", "blocks"))
    )
    flown = saved(drawn.groupBy("source", "block").applyInPandas(settle(last=False), drawn.schema))
    open_ = (F.col("p") > EPS) & (F.col("p") < 1 - EPS)
    landed = flown.where(open_).groupBy("source").applyInPandas(settle(last=True), drawn.schema)
    return flown.where(~open_).unionByName(landed).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("sure") + F.round("p")).cast("bigint").alias("copies"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes of every document."""
    return mix(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it. Rows that share an
    id are taken equally often."""
    copies = mix(docs).groupBy(F.col("doc_id").alias("mix_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"))
    return (
        rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("mix_id")))
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
    )
