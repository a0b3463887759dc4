"""Best-fit packing of documents into training windows.

Documents longer than a window are cut into full windows and a rest. Pieces
go, longest first, into the fullest window that still has room and no
conflict: a window takes each text once, and only a few pieces of one source,
so that a batch is neither repetitive nor one-sided. Windows are kept in
order of the room they have left and carry bitmaps of their sources and of
the copied texts they hold; the search starts at the tightest fit and goes on
to roomier windows until both bitmaps agree.

Pieces are dealt to shards by hash and each shard fills windows of its own.
A shard leaves a few windows part empty, which is little against its
thousands of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.texts import ascii_lower, documents, saved, word_count

WINDOW_WORDS = 4096
PER_SOURCE = 4
SHARD_PIECES = 5_000


def best_fit(pieces: list[tuple[int, int, int]], window: int, per_source: int) -> list[tuple[int, int]]:
    """Window number and start for each (size, source, text) in order.

    ``source`` and ``text`` are bits of a bitmap; 0 conflicts with nothing.
    """
    by_room: list[tuple[int, int]] = []
    texts: list[int] = []
    sources: list[list[int]] = []  # bitmap k marks sources with more than k pieces
    placed = []
    for size, source, text in pieces:
        at = bisect_left(by_room, (size, -1))
        while at < len(by_room):
            if not (texts[by_room[at][1]] & text or sources[by_room[at][1]][-1] & source):
                break
            at += 1
        if at < len(by_room):
            room, bin_ = by_room.pop(at)
        else:
            room, bin_ = window, len(texts)
            texts.append(0)
            sources.append([0] * per_source)
        placed.append((bin_, window - room))
        insort(by_room, (room - size, bin_))
        texts[bin_] |= text
        level = next((k for k, seen in enumerate(sources[bin_]) if not seen & source), 0)
        sources[bin_][level] |= source
    return placed


def bits(values: pd.Series, conflicting: pd.Series) -> list[int]:
    """A bit for each distinct value that can conflict, 0 for the others."""
    codes = pd.factorize(values.where(conflicting))[0]
    return [1 << int(c) if c >= 0 else 0 for c in codes]


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         window: int = WINDOW_WORDS, per_source: int = PER_SOURCE) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, first_word,
    n_words, source, window_id, window_start``.

    Every row of ``docs`` is placed; texts without words (null too) take no
    room. Null sources conflict with nothing. Repeated rows are copies of one
    text and go to different windows.
    """
    if window < 1 or per_source < 1:
        raise ValueError("window and per_source must be at least 1")
    text = F.col(text_col)
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        word_count(text).alias("words"), F.xxhash64(ascii_lower(text)).alias("text_key"),
    )
    last = F.greatest(F.ceil(F.col("words") / F.lit(window)) - 1, F.lit(0))
    pieces = saved(
        sized.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
        .withColumn("first_word", F.col("piece") * window)
        .withColumn("n_words", F.least(F.col("words") - F.col("first_word"), F.lit(window)).cast("bigint"))
        .drop("words")
    )
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "text_key"), F.lit(shards)))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_words", "doc_id", "piece", "source"], ascending=[False, True, True, True],
                                ignore_index=True)
        whole_text = rows["piece"].astype(str) + ":" + rows["text_key"].astype(str)
        copied = whole_text.duplicated(keep=False) & (rows["n_words"] > 0)
        places = best_fit(
            list(zip(rows["n_words"].tolist(), bits(rows["source"], rows["source"].notna()), bits(whole_text, copied))),
            window, per_source,
        )
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "piece": rows["piece"], "first_word": rows["first_word"],
            "n_words": rows["n_words"], "source": rows["source"],
            "window_id": [(int(s) << 32) + b for s, (b, _) in zip(rows["shard"], places)],
            "window_start": [start for _, start in places],
        })

    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()
    return dealt.groupBy("shard").applyInPandas(
        fill, f"doc_id {id_type}, piece bigint, first_word bigint, n_words bigint, source string, "
              "window_id bigint, window_start bigint",
    )


def window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window and position of every document."""
    return pack(documents(spark, data_dir))
