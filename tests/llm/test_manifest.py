"""Hash trees and proofs against a tree built level by level on made-up rows."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tickflow.llm.manifest import folded, leaf_hash, manifest

COLUMNS = "doc_id bigint, source string, text string, root string, grp int"


def _hash(*parts):
    return sha256("".join("-" if p is None else p for p in parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*[None if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The root, and each leaf's siblings from the leaf up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 3
            path += nodes[run:i] + nodes[i + 1:run + 3]
        nodes, at = [_hash(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def _proved(spark, rows):
    table = spark.createDataFrame(rows, COLUMNS)
    proved = manifest(table.withColumn("leaf", leaf_hash(F.col("doc_id"), F.col("source"), F.col("text"))))
    siblings = F.flatten(F.transform("proof", lambda r: F.array(r["left"], r["right"])))
    return proved.select("*", F.array_join(siblings, "").alias("siblings"), folded(F.col("leaf"), F.col("proof")).alias("back"))


def test_every_proof(spark):
    rng = random.Random(5)
    ids = [-(1 << 63), -65, -64, -1, 0, 63, 64, (1 << 63) - 1, *rng.sample(range(-(10**12), 10**12), 100), *range(1_000, 1_900)]
    rows = [(i, "big", f"t{i}\n" * (i % 3), None, 1) for i in ids]
    rows += [(i, source, None if i % 2 else "ä", "x", 2) for source, n in ((None, 4), ("", 1), ("é", 243), ("z", 244)) for i in range(n)]
    rng.shuffle(rows)
    subroots, want = {}, {}
    for source in (None, "", "big", "z", "é"):
        mine = sorted(r for r in rows if r[1] == source)
        subroots[source], paths = _tree([_leaf(i, s, t) for i, s, t, *_ in mine])
        want |= {(source, r[0]): path for r, path in zip(mine, paths)}
    root, tops = _tree(list(subroots.values()))
    tops = dict(zip(subroots, tops))
    got = _proved(spark, rows).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.back) == (_leaf(r.doc_id, r.source, r.text), subroots[r.source], root, root)
        assert r.siblings == "".join(want[r.source, r.doc_id] + tops[r.source])


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", "x", None, 0)] * 3 + [(2, "a", t, None, 0) for t in "pq"] + [(None, "a", "n", None, 0)]
    got = _proved(spark, rows).collect()
    held = min(_leaf(2, "a", t) for t in "pq")
    root = _hash(_leaf(1, "a", "x"), held)
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 1, 1, 2, 2]
    for r in got:
        assert r.root == (None if r.doc_id is None else root)
        assert (r.back == root) == (r.doc_id == 1 or r.leaf == held)


def test_one_leaf_and_none(spark):
    alone = _proved(spark, [(7, None, None, None, 0)]).first()
    assert alone.root == alone.subroot == alone.leaf and alone.siblings == ""
    assert _proved(spark, []).count() == 0
