"""Embeddings of one label that point in nearly the same direction.

Vectors are compared by their places on random lines. Two unit vectors at the
wanted cosine have places on a line that differ by a normal deviate of known
width, so one lies in a window centred on the other on nearly every line, while
unrelated vectors meet on few. A pair that meets on enough lines is verified
with its exact cosine; how many are enough follows from the share of true pairs
that may be missed.

Windows on a line hold a fixed share of all vectors, so alone they would make
work that grows with the square of a label. Vectors meet only in cells first:
the sides of a few random planes on which they lie. Each pair gets several
chances to share a cell, enough for nearly every true one to take. A cell is
compared block by block, so a large group of near copies is spread over many
tasks, and each block reports counts and a connecting tree, never its pairs.
"""

from __future__ import annotations

from functools import lru_cache
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.near_copies import connected
from tickflow.llm.texts import saved

MIN_COSINE = 0.93
LINES = 32
WINDOW_WIDTH = 2.0  # half a window, in standard deviations of a pair at the wanted cosine
MISSED = 1e-4  # true pairs that the cells may miss, and that the count may miss
STEPS = 16  # places a unit of length
CELL = 4_096  # vectors in a cell, when they are spread evenly
BLOCK = 1_024  # vectors compared with as many others in one step

SIGNATURE = T.StructType([T.StructField("places", T.BinaryType()), T.StructField("cells", T.ArrayType(T.LongType()))])


def wanted_meetings(lines: int = LINES, width: float = WINDOW_WIDTH, missed: float = MISSED) -> int:
    """The largest number of lines on which all but ``missed`` of true pairs meet."""
    inside = erf(width / sqrt(2))
    below = 0.0
    for met in range(lines + 1):
        below += comb(lines, met) * inside**met * (1 - inside) ** (lines - met)
        if below > missed:
            return met
    return lines


def cell_plan(vectors: int, cosine: float, cell: int = CELL) -> tuple[int, int]:
    """Planes that bound a cell, and how many sets of cells there are."""
    planes = max(0, ceil(log2(max(vectors, 1) / cell)))
    together = (1 - acos(cosine) / pi) ** planes
    return planes, 1 if not planes else ceil(log(MISSED) / log(1 - together))


@lru_cache(maxsize=8)
def directions(size: int, count: int) -> np.ndarray:
    """The same random directions in every task."""
    return np.random.default_rng(size).standard_normal((size, count))


def units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def signed(vectors: DataFrame, planes: int, sets: int) -> DataFrame:
    """Adds each vector's places on the lines and its cell in every set."""
    @F.pandas_udf(SIGNATURE)
    def sign(column: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"places": None, "cells": None}, index=column.index, dtype=object)
        for size, part in column.groupby(column.map(len)):
            along = units(part) @ directions(size, LINES + planes * sets)
            places = np.rint(along[:, :LINES] * STEPS).clip(-63, 63).astype(np.int8)
            sides = (along[:, LINES:] > 0).reshape(len(part), sets, planes)
            out.loc[part.index, "places"] = pd.Series([p.tobytes() for p in places], part.index)
            out.loc[part.index, "cells"] = pd.Series(list(sides @ (1 << np.arange(planes, dtype=np.int64))), part.index)
        return out

    return vectors.withColumn("s", sign("vector")).select("*", "s.places", "s.cells").drop("s")


def links_in(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Compares two blocks of a cell, or one with itself: ``id``, the number of
    vectors it links with that no earlier set of cells has shown (``links``), and
    the smallest id that links lead to (``root``)."""
    first, own = rows["low"].iloc[0], rows["low"].iloc[0] == rows["high"].iloc[0]
    nth = rows["nth"].iloc[0]
    left, right = (rows, rows) if own else (rows[rows["block"] == first], rows[rows["block"] != first])
    if not len(left) or not len(right):
        return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
    a, b = (np.frombuffer(b"".join(side["places"]), np.int8).reshape(-1, LINES).T for side in (left, right))
    window = np.int8(min(ceil(WINDOW_WIDTH * sqrt(2 - 2 * cosine) * STEPS) + 1, 127))
    meetings = np.zeros((len(left), len(right)), np.uint8)
    for x, y in zip(a, b):
        meetings += np.abs(x[:, None] - y[None, :]) <= window
    near = meetings >= wanted_meetings()
    if own:
        near = np.triu(near, 1)
    i, j = near.any(axis=1).nonzero()[0], near.any(axis=0).nonzero()[0]
    if len(i):
        near[np.ix_(i, j)] &= units(left["vector"].iloc[i]) @ units(right["vector"].iloc[j]).T >= cosine
    i, j = near.nonzero()

    fresh = np.ones(len(i), bool)
    a, b = np.stack(left["cells"]), np.stack(right["cells"])
    for earlier in range(nth):
        fresh &= a[i, earlier] != b[j, earlier]
    if not own:
        j = j + len(left)
        rows = pd.concat([left, right])
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    links = np.bincount(i[fresh], copies[j[fresh]], len(ids)) + np.bincount(j[fresh], copies[i[fresh]], len(ids))
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
    found = pd.DataFrame({"id": ids, "links": links.astype(np.int64), "root": root})
    return found[(found["links"] > 0) | (found["id"] != found["root"])]


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = MIN_COSINE, cell: int = CELL, block: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id``, one row per row of ``table``.

    Vectors link when they have the same label and length and a cosine of at
    least ``cosine``, computed in double precision. ``component_id`` is the
    smallest id that links lead to, the vector's own included. Null vectors and
    labels, zero vectors and those with a null, NaN or infinite component link
    with nothing; neither do rows without an id. Ids are whole numbers and
    should be unique; repeated rows count as vectors of their own.
    """
    v = F.col("vector")
    unfit = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) | ~F.exists(v, lambda x: x != 0)
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    fit = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(~unfit, F.lit(False))
    keys = [F.xxhash64("vector").alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2")]
    rows = rows.select("id", "label", F.when(fit, v).alias("vector"), *keys)

    # Equal vectors are one, named after the smallest id.
    same = ["label", "k1", "k2"]
    distinct = saved(rows.where("vector is not null").groupBy(*same).agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")
    ).withColumn("size", F.size("vector")))
    most = distinct.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    planes, sets = cell_plan(most, cosine, cell)
    placed = signed(distinct.select("id", "label", "size", "copies", "vector"), planes, sets)
    in_cells = saved(placed.select("*", F.posexplode("cells").alias("nth", "cell")))

    # One row per cell, so small that it is broadcast on measured size; if not, Spark splits the large cells.
    of_cell = ["label", "size", "nth", "cell"]
    blocks = in_cells.groupBy(*of_cell).agg(F.count("*").alias("held")).where("held > 1").select(
        *of_cell, F.ceil(F.col("held") / block).alias("blocks")
    )
    mine = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pairs = (
        in_cells.join(blocks, of_cell).withColumn("block", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")
    )
    found = saved(pairs.groupBy(*of_cell, "low", "high").applyInPandas(
        lambda part: links_in(part, cosine), "id bigint, links bigint, root bigint"
    ))
    roots = connected(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.join(linked, "id", "left").join(roots, F.col("id") == F.col("node"), "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id")
    )
    compared = rows.where("vector is not null").select("id", *same).join(named, same)
    alone = rows.where("vector is null").select("id", F.lit(0).cast("bigint"), "id")
    return compared.select(F.col("id").alias("vec_id"), "n_links", "component_id").union(alone)


def vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the group of every embedding; one of each group is kept."""
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return near_vectors(table).withColumn("kept", F.col("vec_id") == F.col("component_id"))
