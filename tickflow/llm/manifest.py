"""A hash tree over a data set, and for every document the proof that it is in it.

The documents of one source, in the order of their ids, are the leaves of a
tree in which three consecutive nodes have one parent; the sources' roots are
the leaves of a further tree, whose root stands for the whole data set. Two
copies of a data set are equal when their roots are. A single document is
checked with its proof alone, a few hashes a level.

Nothing is sorted to find a leaf's place. The ids of a source form a bitmap,
kept as its words of 64 bits that are not empty. Counts of the ids below each
word, held in directories of at most 65,536 entries, and the bits below an id
in its own word give its rank. Ranks then key arrays of 243 slots, and each
array reduces five levels of the tree at once.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.texts import saved
from tickflow.operators.windows import positions

RUN = 3  # nodes that share a parent
STEP = 5  # levels that one array of slots reduces
SLOTS = RUN**STEP
DIRECTORY_BITS = 16
PROOF = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))


def leaf_hash(*values: Column) -> Column:
    """SHA-256 (hex) of a record's values. Each is written with its length in
    bytes, so that no two records are written alike; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def with_counts_below(counts: DataFrame, levels: int) -> DataFrame:
    """Adds to ``grp, at, held`` how many the group holds ``before`` each entry
    and in all (``size``), from directories of directories."""
    if levels:
        up = F.shiftright("at", DIRECTORY_BITS)
        above = with_counts_below(counts.groupBy("grp", up.alias("at")).agg(F.sum("held").alias("held")), levels - 1)
        counts = counts.withColumn("up", up).join(
            above.select("grp", F.col("at").alias("up"), F.col("before").alias("base"), "size"), ["grp", "up"]
        )
        part = Window.partitionBy("grp", "up")
    else:
        part = Window.partitionBy("grp")
        counts = counts.withColumn("base", F.lit(0).cast("bigint")).withColumn("size", F.sum("held").over(part))
    earlier = F.sum("held").over(part.orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("before", F.col("base") + F.coalesce(earlier, F.lit(0))).drop("up", "base")


def ranked(rows: DataFrame) -> DataFrame:
    """Adds to rows with ``grp`` and ``id`` the rank of the id among its group's
    different ids (``place``, from 0) and their number (``size``)."""
    word, bit = F.shiftright("id", 6), F.col("id").bitwiseAND(63).cast("int")
    one, all_ = F.lit(1).cast("bigint"), F.lit(-1).cast("bigint")
    words = rows.groupBy("grp", word.alias("at")).agg(F.bit_or(F.call_function("shiftleft", one, bit)).alias("bits"))
    words = with_counts_below(words.withColumn("held", F.bit_count("bits").cast("bigint")), 3)
    below = F.bitwise_not(F.call_function("shiftleft", all_, bit))
    return (
        rows.withColumn("at", word).join(words, ["grp", "at"])
        .withColumn("place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below)))
        .drop("at", "bits", "held", "before")
    )


def levels_of(size: Column) -> Column:
    """Levels above ``size`` leaves."""
    return F.size(F.filter(F.array(*[F.lit(RUN**k).cast("bigint") for k in range(40)]), lambda p: p < size))


def parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i:i + RUN]).encode()).hexdigest() for i in range(0, len(nodes), RUN)]


def by_slot(slots) -> dict[int, str]:
    """The node of each slot; where several claim one, the smallest."""
    nodes: dict[int, str] = {}
    for slot in slots:
        nodes.setdefault(slot["place"], slot["node"])
    return nodes


@F.pandas_udf(T.StringType())
def top_of(slots: pd.Series, levels: pd.Series) -> pd.Series:
    """The node that an array of slots reduces to."""
    def reduce(row, n: int) -> str:
        nodes = list(by_slot(row).values())
        for _ in range(n):
            nodes = parents(nodes)
        return nodes[0]

    return pd.Series([reduce(*pair) for pair in zip(slots, levels)], dtype=object)


@F.pandas_udf(T.ArrayType(PROOF))
def paths_of(slots: pd.Series, levels: pd.Series) -> pd.Series:
    """For each slot of an array, the siblings on the way to its top."""
    def climb(row, n: int) -> list[list[dict]]:
        held = by_slot(row)
        order, nodes = {place: i for i, place in enumerate(held)}, list(held.values())
        paths: list[list[dict]] = [[] for _ in nodes]
        for level in range(n):
            for i, path in enumerate(paths):
                at = i // RUN**level
                start = at - at % RUN
                path.append({"left": "".join(nodes[start:at]), "right": "".join(nodes[at + 1:start + RUN])})
            nodes = parents(nodes)
        return [paths[order[slot["place"]]] for slot in row]

    return pd.Series([climb(*pair) for pair in zip(slots, levels)], dtype=object)


def arrays_of(nodes: DataFrame) -> DataFrame:
    """``grp, array, size, levels, slots``: nodes (``grp, place, size, node`` and
    others) in arrays by their place."""
    slot = F.struct("place", "node", *[c for c in nodes.columns if c not in ("grp", "place", "size", "node")])
    held = nodes.groupBy("grp", F.expr(f"place div {SLOTS}").alias("array")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(slot)).alias("slots")
    )
    return saved(held.withColumn("levels", F.least(F.lit(STEP), levels_of(F.col("size")))))


def reduced(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The root of each group (``grp, node``), and the arrays of all steps that led there."""
    steps = []
    while True:
        steps.append(arrays_of(nodes))
        nodes = steps[-1].select(
            "grp", F.col("array").alias("place"), F.expr(f"(size + {SLOTS - 1}) div {SLOTS}").alias("size"),
            top_of("slots", "levels").alias("node"),
        )
        if (steps[-1].agg(F.max("size")).first()[0] or 0) <= SLOTS:
            return saved(nodes.select("grp", "node")), steps


def with_proofs(steps: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The slots of the first step with their whole ``proof``; ``roots`` (``grp,
    proof`` and others) says how the groups' roots go on."""
    outer = roots.withColumn("array", F.lit(0).cast("bigint"))
    others = [c for c in roots.columns if c not in ("grp", "proof")]
    for step in reversed(steps):
        both = F.arrays_zip("slots", paths_of("slots", "levels").alias("path"))
        slots = step.select("grp", "array", F.explode(both).alias("s")).join(outer, ["grp", "array"])
        rows = slots.select("grp", "s.slots.*", F.concat("s.path", "proof").alias("proof"), *others)
        outer = rows.select("grp", F.col("place").alias("array"), "proof", *others)
    return rows.drop("place")


def manifest(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "source", leaf_col: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``, one row per row.

    ``proof`` lists, from the leaf up, the siblings to the left and right of
    the way to ``root``, joined (see ``folded``). Groups are ordered by name,
    null first. Ids are whole numbers and should be unique in their group. Of
    different rows that share one, the smallest leaf is in the tree, and the
    others do not fold to the root; repeated rows are one leaf. Rows without an
    id or a leaf are in no tree: subroot, root and proof are null. Text of any
    length counts as its hash only. Other columns pass through, but for those
    named as the new ones. An empty table gives an empty result.
    """
    names = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    given = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)])
    rows = saved(leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("grp"),
        F.col(id_col).cast("bigint").alias("id"), F.col(leaf_col).alias("node"), given.alias("given"),
    ).groupBy("grp", "id", "node", "given").agg(F.count("*").alias("copies")))
    in_tree = F.col("id").isNotNull() & F.col("node").isNotNull()

    subroots, steps = reduced(ranked(rows.where(in_tree)).drop("id"))
    ordered = positions(subroots, [], ["grp"], "place").select(
        F.lit("").alias("grp"), (F.col("place") - 1).alias("place"), F.lit(subroots.count()).cast("bigint").alias("size"),
        "node", F.col("grp").alias("of"),
    )
    roots, top_steps = reduced(ordered)
    none = F.array().cast(PROOF)
    tops = with_proofs(top_steps, roots.select("grp", F.col("node").alias("root"), none.alias("proof")))
    proved = with_proofs(steps, saved(tops.select(F.col("of").alias("grp"), F.col("node").alias("subroot"), "root", "proof")))

    columns = ["given", "copies", "subroot", "root", "proof"]
    outside = rows.where(~in_tree).select("given", "copies", *[
        F.lit(None).cast(kind).alias(c) for c, kind in (("subroot", "string"), ("root", "string"), ("proof", PROOF))
    ])
    every = proved.select(*columns).unionByName(outside)
    repeated = every.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))).alias("nth"))
    return repeated.select(*[F.col(f"given.c{i}").alias(c) for i, c in enumerate(names)], "subroot", "root", "proof")
