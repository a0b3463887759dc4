"""Groups of documents that share nearly all word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. The join is exact and works on short prefixes of the sets:

1. Shingles have one fixed order. In it, two sets as similar as the threshold
   asks must share a shingle within their first few.
2. Shingles that very many documents share (a licence line, a quoted passage)
   would make almost everything a candidate. They come last in that order, the
   most costly at the very end, so they are looked up only for documents that
   have too few others.
3. Documents that share a prefix shingle are compared by a 1024-bit parity
   sketch, whose distance never exceeds that of the sets. Long texts fill that
   sketch, so their pairs are compared by a wider one as well. Pairs that pass
   are verified on their whole texts.

A large group of near copies has a number of pairs that grows with its
square, but its members need only be connected. So the first round verifies
a spanning tree of each candidate list, shortest distances first. Where a
tree's pair fails, its list may still hold other links; the second round
verifies every remaining pair between documents that are not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.texts import documents, saved, whole

SHINGLE_WORDS = 5
MIN_PERCENT = 80
COSTLY_DOCS = 20  # documents that share a shingle before it counts as costly
MAX_COSTLY = 200_000  # costly shingles told apart, the most costly first
SKETCH_BITS = 1024
LONG = 2_000  # shingles from which a text gets a wide sketch too
WIDE_BITS = 1 << 14
SLOTS = 1 << 20


# Random odd multiplier and byte values for hashing; fixed, so that all tasks agree.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def powers(base: int, bits: int) -> np.ndarray:
    """``base`` to the power of 0 to 2^bits - 1, modulo 2^64."""
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, A-Z lower-cased.

    A shorter text is one shingle; a text without words has none. The hash of
    a run is the difference of two running sums over the text, so its cost
    does not depend on ``words``.
    """
    # Byte strings lower-case A-Z only and split at the six ASCII blanks only.
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    joined = np.frombuffer(b" ".join(found), np.uint8)
    bits = max(17, len(joined).bit_length())
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[joined] * powers(BASE, bits)[:len(joined)], out=sums[1:])
    ends = np.append((joined == ord(" ")).nonzero()[0], len(joined))
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(len(found) - words + 1, 1)]
    runs = (sums[ends[min(words, len(found)) - 1:]] - sums[starts]) * powers(INVERSE, bits)[starts]
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    runs = np.sort(runs ^ (runs >> np.uint64(32)))
    return runs[np.append(True, runs[1:] != runs[:-1])]


def costly_shingles(docs: DataFrame, words: int) -> pd.DataFrame:
    """``shingle, docs`` of the shingles that many documents share, rarest first.

    Tasks drop what only one of their documents holds before counts are
    summed, so counts are lower bounds, close for shingles that matter. They
    decide how fast the join is, not what it finds.
    """
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[bytes] = set()
        for batch in batches:
            sets = []
            for text in batch["text"]:
                found = shingles(text, words)
                key = xxhash.xxh3_128_digest(found)
                if key not in seen:  # an exact copy makes no candidates of its own
                    seen.add(key)
                    sets.append(found)
            shingle, n = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]), return_counts=True)
            shared = n > 1
            yield pd.DataFrame({"shingle": shingle[shared].view(np.int64), "docs": n[shared]})

    return (
        docs.select("text").mapInPandas(count, "shingle bigint, docs bigint")
        .groupBy("shingle").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= COSTLY_DOCS)
        .orderBy(F.desc("docs"), "shingle").limit(MAX_COSTLY).toPandas().iloc[::-1]
    )


def parity(found: np.ndarray, bits: int) -> bytes:
    """One bit per hash slot: whether an odd number of shingles falls there.

    Sets differ in at least as many shingles as their sketches do in bits.
    """
    odd = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def signatures(docs: DataFrame, words: int, percent: int, costly: pd.DataFrame) -> DataFrame:
    """``doc_id, size, set_key, sketch, wide, prefix``, one row per row of ``docs``."""
    by_hash = np.argsort(costly["shingle"].to_numpy(np.int64).view(np.uint64))
    table = docs.sparkSession.sparkContext.broadcast(
        (costly["shingle"].to_numpy(np.int64).view(np.uint64)[by_hash], by_hash + 1)
    )

    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, ranks = table.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, words)
                size = len(found)
                rank = np.zeros(size, np.int64)
                if len(known):
                    at = np.searchsorted(known, found).clip(max=len(known) - 1)
                    rank = np.where(known[at] == found, ranks[at], 0)
                # Cheap shingles come first by hash, costly ones after them by cost.
                ordered = found[np.argsort(rank, kind="stable")]
                length = size - -(-percent * size // 100) + 1 if size else 0
                rows.append((
                    size, xxhash.xxh3_128_digest(found), parity(found, SKETCH_BITS),
                    parity(found, WIDE_BITS) if size >= LONG else None, ordered[:length].view(np.int64),
                ))
            signed = pd.DataFrame(rows, columns=["size", "set_key", "sketch", "wide", "prefix"])
            yield signed.assign(doc_id=batch["doc_id"].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id bigint, size bigint, set_key binary, sketch binary, wide binary, prefix array<bigint>"
    )


def distances(sketches: np.ndarray, sizes: np.ndarray, i: int, percent: int) -> np.ndarray:
    """Lower bounds of the set distances from one document to all others of a
    list; infinite where they rule out the wanted similarity."""
    apart = np.maximum(np.bitwise_count(sketches ^ sketches[i]).sum(axis=1, dtype=np.int64), np.abs(sizes - sizes[i]))
    return np.where(apart * (100 + percent) <= (100 - percent) * (sizes + sizes[i]), apart, np.inf)


def spanning_trees(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all documents which chains of candidate pairs
    connect, by the shortest distances there are."""
    pairs = []
    waiting = np.ones(len(sizes), bool)
    nearest, via, at = np.full(len(sizes), np.inf), np.zeros(len(sizes), np.int64), 0
    for _ in range(len(sizes) - 1):
        waiting[at] = False
        apart = distances(sketches, sizes, at, percent)
        closer = apart < nearest
        nearest[closer], via[closer] = apart[closer], at
        left = waiting.nonzero()[0]
        at = left[nearest[left].argmin()]
        if nearest[at] < np.inf:
            pairs.append((via[at], at))
    return pairs


def open_pairs(sketches: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Every candidate pair of documents in different groups."""
    pairs = []
    for i in range(len(sizes) - 1):
        apart = np.where(groups == groups[i], np.inf, distances(sketches, sizes, i, percent))
        pairs += [(i, j) for j in (apart[i + 1:] < np.inf).nonzero()[0] + i + 1]
    return pairs


def candidate_pairs(lists: DataFrame, percent: int, connect: bool) -> DataFrame:
    """Distinct pairs ``a < b`` to verify, from rows ``list, doc_id, size,
    sketch, grp``: spanning trees of each list, or else all pairs between groups."""
    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pairs_of(rows: pd.DataFrame) -> pd.DataFrame:
            lists_, ids = rows["list"].to_numpy(), rows["doc_id"].to_numpy()
            sizes, groups = rows["size"].to_numpy(), rows["grp"].to_numpy()
            sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
            starts = np.concatenate([[0], (np.diff(lists_) != 0).nonzero()[0] + 1, [len(rows)]])
            found: set[tuple[int, int]] = set()
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if (groups[a:b] == groups[a]).all():
                    continue
                part = sketches[a:b], sizes[a:b]
                pairs = spanning_trees(*part, percent) if connect else open_pairs(*part, groups[a:b], percent)
                found.update((int(ids[a + i]), int(ids[a + j])) for i, j in pairs)
            return pd.DataFrame([(min(p), max(p)) for p in found], columns=["a", "b"], dtype="int64")

        # The last list of a batch may go on in the next one.
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = batch["list"] == batch["list"].iloc[-1]
            if not last.all() or held and held[0]["list"].iloc[0] != batch["list"].iloc[0]:
                yield pairs_of(pd.concat([*held, batch[~last]]))
                held = []
            held.append(batch[last])
        if held:
            yield pairs_of(pd.concat(held))

    return (
        lists.repartition("list").sortWithinPartitions("list", "doc_id")
        .mapInPandas(scan, "a bigint, b bigint").distinct()
    )


def plausible(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs that the wide sketches do not rule out."""
    @F.pandas_udf("boolean")
    def near(left: pd.Series, right: pd.Series, sizes: pd.Series) -> pd.Series:
        def test(a: bytes, b: bytes, size: int) -> bool:
            apart = int(np.bitwise_count(np.frombuffer(a, np.uint64) ^ np.frombuffer(b, np.uint64)).sum())
            return apart * (100 + percent) <= (100 - percent) * size

        return pd.Series([test(*row) for row in zip(left, right, sizes)], dtype=bool)

    wide = signed.where("wide is not null").select("doc_id", "size", "wide")
    sides = [wide.toDF(end, f"size_{end}", f"wide_{end}") for end in ("a", "b")]
    compared = pairs.join(sides[0], "a", "left").join(sides[1], "b", "left")
    both = F.col("wide_a").isNotNull() & F.col("wide_b").isNotNull()
    return compared.where(~both).select("a", "b").union(
        compared.where(both).where(near("wide_a", "wide_b", F.col("size_a") + F.col("size_b"))).select("a", "b")
    )


def verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole texts are as similar as asked."""
    def slot(id_: str):
        return F.pmod(F.xxhash64(id_), F.lit(SLOTS))

    # At most SLOTS numbers, to leave most texts that no pair needs where they are.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    needed = F.broadcast(ends.select(slot("id").alias("slot")).distinct())
    texts = docs.join(needed, slot("doc_id") == F.col("slot"), "left_semi").dropDuplicates(["doc_id"])

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(a: str, b: str) -> bool:
            x, y = shingles(a, words), shingles(b, words)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)

        return pd.Series([test(a, b) for a, b in zip(left, right)], dtype=bool)

    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .where(similar("text_a", "text_b")).select("a", "b")
    )


def connected(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest id that each linked id is connected to.

    Each pass points the neighbours of every node at the smallest of them,
    first the larger neighbours, then the smaller ones, until all pairs lead
    to a root. The number of passes grows with the logarithm of the longest
    chain.
    """
    def pointed(edges: DataFrame, larger: bool) -> DataFrame:
        """Edges (high, low) from every node's neighbours to the lowest of them."""
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v"))
        if larger:
            both = both.union(edges.select("low", "high"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = both.join(lowest, "u")
        moved = moved.where("v > u").select("v", "m") if larger else moved.where("v <> m").select("v", "m").union(lowest)
        return moved.toDF("high", "low").where("high <> low").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()

    edges = saved(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = state(edges)
    while before[0]:
        edges = saved(pointed(pointed(edges, larger=True), larger=False))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``, one row per row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Texts without words, null ones too, have no shingles and link
    with nothing. Rows that share an id are one document when their texts
    agree; ids are whole numbers and should otherwise be unique. A null id
    keeps a null component.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), whole(F.col(text_col)).alias("text"))
    signed = saved(signatures(texts, words, percent, costly_shingles(texts, words)))

    # Equal sets are one class, named after its smallest id.
    classes = saved(signed.where("size > 0 and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("members")
    ))
    first = saved(signed.join(classes.select("doc_id", "set_key"), ["doc_id", "set_key"]).dropDuplicates(["doc_id"]))
    # Near copies share many shingles, each listing the same documents. Named
    # after a hash of its members, such a list is kept once.
    sharing = Window.partitionBy("shingle")
    listed = (
        first.select("doc_id", F.explode("prefix").alias("shingle"))
        .withColumn("docs", F.count("*").over(sharing)).withColumn("list", F.bit_xor(F.xxhash64("doc_id")).over(sharing))
        .where("docs > 1").select("list", "doc_id").distinct()
    )
    lists = saved(listed.join(first.select("doc_id", "size", "sketch"), "doc_id"))

    trees = saved(candidate_pairs(lists.withColumn("grp", F.col("doc_id")), percent, connect=True))
    links = saved(verified(saved(plausible(trees, first, percent)), texts, words, percent))
    roots = connected(links)
    grouped = lists.join(roots, F.col("doc_id") == F.col("node"), "left").withColumn("grp", F.coalesce("root", "doc_id"))
    rest = saved(candidate_pairs(grouped.drop("node", "root"), percent, connect=False).join(trees, ["a", "b"], "left_anti"))
    more = saved(verified(saved(plausible(rest, first, percent)), texts, words, percent))
    roots = connected(links.union(more))

    named = classes.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("root", "doc_id").alias("component_id")
    )
    has_words = F.col("size") > 0
    linked = signed.where(has_words).join(named, "set_key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )
    return linked.union(signed.where(~has_words).select("doc_id", "size", "doc_id"))


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document: three-word shingles, nine tenths alike."""
    return near_copies(documents(spark, data_dir), words=3, percent=90)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each group of near copies."""
    gone = near_copies(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
