"""The trie of all conversations: what turns they begin with in common.

Conversations that share their first turns share the work of reading them, so
the trie tells how much a cache of prefixes would save, and where conversations
part.

The number of steps does not depend on how deep the trie is, and no conversation
has to fit in memory:

1. a prefix is named by a hash of the prefix before it and its last turn, as each
   conversation's turns stream by in order;
2. a node belongs to the smallest conversation through it. What a conversation
   owns is the end of its path, so totals of subtrees are running sums from its
   last turn back;
3. every node above gets the whole sum of each conversation that branches off
   below it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.texts import saved, whole
from tickflow.operators.windows import positions

NAME_BYTES = 16
ROOT = sha256(b"").digest()[:NAME_BYTES]


def name_of(*parts: Column) -> Column:
    """A name of 128 bits for a sequence of names or texts."""
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, NAME_BYTES)


def ordered_turns(table: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text`` from rows by ``turn``: each turn's place
    from 1, nulls first, equal turns by role and text. Null roles and texts read
    as empty; repeated rows stay; rows without a conversation are left out."""
    turns = table.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", whole(F.col("role")).alias("role"), whole(F.col("text")).alias("text")
    )
    return positions(turns, ["conv_id"], ["turn", "role", "text"], "depth").drop("turn")


def prefix_names(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, bytes``: the name of every prefix of every
    conversation and of the one before it. ``turns`` has ``conv_id, depth, name,
    bytes`` for depths from 1 on."""
    def chain(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, node = None, ROOT
        for batch in batches:
            nodes, parents = [], []
            for conv_id, name in zip(batch["conv_id"], batch["name"]):
                if conv_id != conversation:
                    conversation, node = conv_id, ROOT
                parents.append(node)
                node = sha256(node + name).digest()[:NAME_BYTES]
                nodes.append(node)
            yield batch[["conv_id", "depth"]].assign(node=nodes, parent=parents, bytes=batch["bytes"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    return ordered.mapInPandas(chain, "conv_id bigint, depth bigint, node binary, parent binary, bytes bigint")


def with_totals(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``node, n_leaves, saved_tokens``, added up over each node's subtree.

    ``nodes`` has these figures of each node alone, with its smallest conversation
    and depth; ``paths`` says which nodes a conversation passes.
    """
    figures = ["n_leaves", "saved_tokens"]
    back = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    below = nodes.select("node", "conv_id", "depth", *[F.sum(c).over(back).alias(c) for c in figures])
    branches = below.groupBy("conv_id").agg(F.min("depth").alias("_from"), *[F.max(c).alias(c) for c in figures])
    above = paths.join(branches, "conv_id").where("depth < _from").select("node", *figures)
    return below.select("node", *figures).union(above).groupBy("node").agg(*[F.sum(c).alias(c) for c in figures])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (``conv_id, depth, role, text``, depths from 1
    without gaps), and the node at which each conversation ends.

    ``conversations`` lists every ``conv_id`` once, those without turns too.
    Nodes: ``node`` (name), ``conv_id`` (the smallest conversation through it),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` in
    its subtree, and ``saved_tokens``: the UTF-8 bytes that its subtree would not
    have to read again. The root has depth 0 and no text. Ends: ``conv_id, node``.
    Texts of any length count as a hash and a length. Without conversations
    there is no root.
    """
    role, text = F.col("role"), F.col("text")
    turn = name_of(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select("conv_id", F.col("depth").cast("bigint").alias("depth"), turn.alias("name"),
                        F.octet_length(text).cast("bigint").alias("bytes"))
    none = F.lit(0).cast("bigint")
    root = conversations.select("conv_id", none.alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), none.alias("bytes"))
    paths = saved(root.union(prefix_names(rows)))

    nodes = saved(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max("parent").alias("parent"), F.max("bytes").alias("bytes"),
    ))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").na.fill(0, ["n_children"]))
    own = nodes.select(
        "node", "conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
    )
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(with_totals(own, paths), "node").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    return trie, paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))


def conversation_trie(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``prefix_trie`` of a table with one row per turn (see ``ordered_turns``)."""
    turns = ordered_turns(table)
    return prefix_trie(turns, turns.select("conv_id").distinct())
