"""Text expressions and table helpers the operators of this package share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import checkpoint_root

# A word is a run of characters other than the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def whole(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(whole(text), F.lit(WORD)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character alone.

    A text of single-byte characters holds no other letters, so the plain
    ``lower`` does the same there at a fraction of the cost.
    """
    t = whole(text)
    return F.when(F.octet_length(t) == F.char_length(t), F.lower(t)).otherwise(
        F.translate(t, UPPER, UPPER.lower())
    )


# Items walked at a time where results are collected.
BLOCK_ITEMS = 256


def collected(items: Column, begin: Column, step: Callable[[Column, Column], tuple[Column, Column, Column]],
              array_type: str) -> Column:
    """What a walk along an array finds, in order.

    ``step`` takes the state and an item, and gives the next state, a result and
    whether to keep it. An aggregate copies its whole state at every item, so
    results go to short arrays of their own, put together once per block: the
    time stays nearly in proportion to the number of items.
    """
    def walk_block(outer: Column, block: Column) -> Column:
        def walk(inner: Column, item: Column) -> Column:
            state, found, keep = step(inner["state"], item)
            more = F.when(keep, F.concat(inner["found"], F.array(found))).otherwise(inner["found"])
            return F.struct(state.alias("state"), more.alias("found"))

        start = F.struct(outer["state"].alias("state"), F.array().cast(array_type).alias("found"))
        return F.aggregate(block, start, walk, lambda s: F.struct(
            s["state"].alias("state"), F.concat(outer["blocks"], F.array(s["found"])).alias("blocks")
        ))

    def in_blocks(whole_array: Column) -> Column:
        last = F.floor(F.greatest(F.size(whole_array) - 1, F.lit(0)) / BLOCK_ITEMS).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda n: F.slice(whole_array, n * BLOCK_ITEMS + 1, F.lit(BLOCK_ITEMS)))

    blocks = F.transform(F.array(items), in_blocks)[0]  # bound to a name, so that items are made once
    start = F.struct(begin.alias("state"), F.array().cast(f"array<{array_type}>").alias("blocks"))
    return F.aggregate(blocks, start, walk_block, lambda s: F.flatten(s["blocks"]))


def saved(df: DataFrame) -> DataFrame:
    """The frame, written once to the shared checkpoint folder, for results
    that several later steps read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
