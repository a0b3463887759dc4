"""Exact duplicates by progressive refinement.

Most texts differ from all others in their length, or within the first few
characters. Three passes use that: the first counts texts by length, the
second counts those that share a length by length and prefix, and only texts
that still have company are read whole and hashed. What passes from one step
to the next is a table of marked slots of a fixed number, never of the
texts, so it stays small enough to hand to every task; two groups that fall
into one slot only cause a text to be hashed in vain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.texts import ascii_lower, documents, saved, whole

PREFIX_CHARS = 64
SLOTS = 1 << 20
ROW_DIGEST = "_text_digest"


def shared_slots(rows: DataFrame, slot: Column, name: str) -> DataFrame:
    """The slots that two rows or more fall into: at most ``SLOTS`` ids."""
    return rows.groupBy(slot.alias(name)).count().where("count > 1").select(name)


def text_digest(text: Column) -> Column:
    return F.sha2(ascii_lower(text), 256)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False) -> DataFrame:
    """``doc_id, digest, keep_id, group_size, kept``, one row per row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Of equal texts the row with the largest id stays, a null id below
    all others. Rows that also share their id are told apart by nothing and
    stay or go together. ``digest`` is the SHA-256 of the lower-cased text;
    it is null where no full read was needed, unless ``hash_all`` asks for it
    as a result in its own right.
    """
    text = F.col("text")
    length = F.octet_length(whole(text))
    prefix = F.xxhash64(length, ascii_lower(F.left(whole(text), F.lit(PREFIX_CHARS))))
    by_length = F.pmod(F.xxhash64(length), F.lit(SLOTS))
    by_prefix = F.pmod(prefix, F.lit(SLOTS))

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    lengths = F.broadcast(shared_slots(rows, by_length, "length_slot"))
    same_length = rows.join(lengths, by_length == F.col("length_slot"), "left_semi")
    prefixes = F.broadcast(shared_slots(same_length, by_prefix, "prefix_slot"))
    company = F.col("prefix_slot").isNotNull()
    hashed = saved(rows.join(prefixes, by_prefix == F.col("prefix_slot"), "left").select(
        "doc_id", company.alias("company"),
        F.when(company | F.lit(hash_all), text_digest(text)).alias("digest"),
    ))
    # Written first, so that the join below meets two plain tables and Spark
    # can split the rows of a large group.
    groups = saved(
        hashed.where("company").groupBy(F.col("digest").alias("group_digest"))
        .agg(F.max("doc_id").alias("group_keep"), F.count("*").alias("copies")).where("copies > 1")
    )
    alone = hashed.where("not company").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    in_group = F.col("copies").isNotNull()
    grouped = hashed.where("company").join(groups, F.col("digest") == F.col("group_digest"), "left").select(
        "doc_id", "digest", F.when(in_group, F.col("group_keep")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("bigint").alias("group_size"),
    )
    return alone.unionByName(grouped).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy stays for every document, dropped ones included."""
    return find_copies(documents(spark, data_dir), hash_all=True).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each different text.

    Rows are told apart by id and text together: different texts may share an
    id or have none. Of rows that agree in both, any one stays.
    """
    in_groups = find_copies(docs).where("group_size > 1").groupBy(
        F.col("doc_id").alias("verdict_id"), F.col("digest").alias("verdict_digest")
    ).agg(F.first("kept").alias("stays"), F.count("*").alias("rows"))
    verdicts = saved(in_groups.where("not stays or rows > 1"))

    digest = text_digest(docs["text"])

    def judged(rows: DataFrame, by: DataFrame, how: str) -> DataFrame:
        return rows.join(by, docs["doc_id"].eqNullSafe(by["verdict_id"]) & (digest == by["verdict_digest"]), how)

    def slot(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(SLOTS))

    # Rows that repeat one with the same id and text; at most SLOTS numbers
    # leave most others where they are.
    twice = verdicts.where("stays")
    slots = twice.select(slot(F.col("verdict_digest")).alias("verdict_slot")).distinct()
    near = docs.join(F.broadcast(slots), slot(digest) == slots["verdict_slot"], "left_semi")
    repeated = judged(near, twice, "left_semi").withColumn(ROW_DIGEST, digest).dropDuplicates(["doc_id", ROW_DIGEST])
    return judged(docs, verdicts, "left_anti").unionByName(repeated.drop(ROW_DIGEST))
