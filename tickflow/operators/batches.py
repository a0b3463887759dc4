"""Cutting a sequence of messages into batches with two limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.windows import positions
from tickflow.session import saved


def _next_starts(rows: DataFrame, keys: Sequence[str], max_messages: int, max_micros: int) -> DataFrame:
    """``pos, broker_ts, late, next`` for each message: its place, the place of the
    first one past its time limit, and the place where the next batch would begin
    if one began here.

    A time limit ends a batch at the first message at or after a deadline. With
    every deadline sorted in among the messages, its place tells how many
    messages come before it: deadlines keep the order of their messages, so the
    n-th one has n - 1 others before it.
    """
    micros = F.unix_micros("broker_ts")
    events = rows.select(*keys, "pos", "broker_ts", micros.alias("at"), F.lit(1).alias("message")).union(
        rows.select(*keys, "pos", "broker_ts", micros + max_micros, F.lit(0))
    )
    deadlines = positions(events, [], [*keys, "at", "message", "pos"], "place").where("message = 0")
    late = F.col("place") - F.col("pos") + 1
    return saved(deadlines.select("pos", "broker_ts", late.alias("late"), F.least(late, F.col("pos") + max_messages).alias("next")))


def _look_up(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Adds to rows the columns that ``table`` has for the message at place ``at``."""
    return rows.join(table.withColumnRenamed("pos", "_pos"), F.col("at") == F.col("_pos")).drop("_pos")


def cut(messages: DataFrame, keys: Sequence[str], order: Sequence[str], max_messages: int, max_seconds: float) -> DataFrame:
    """The batches of each group: ``batch`` (from 0), ``messages`` and the time
    of the first and last one.

    A batch begins with the first message not yet taken and ends before the one
    that would be over ``max_messages``, or that came ``max_seconds`` or more
    after its first. ``order`` begins with ``broker_ts`` and is unique in a group.

    Which message begins a batch depends on all batches before it, yet they are
    not followed one by one. A pause as long as the time limit always ends a
    batch, so the message after it is a start. From the starts known so far,
    others are found 1, 2, 4, ... batches ahead, until there are no new ones.

    Messages are numbered through all groups, so that a single number tells one.
    What follows a group's last batch is the next group's first one.
    """
    rows = positions(messages.select(*dict.fromkeys([*keys, *order])), [], [*keys, *order], "pos").select(*keys, "pos", "broker_ts")
    steps = _next_starts(rows, keys, max_messages, round(max_seconds * 1_000_000))
    first = rows.groupBy(*keys).agg(F.min("pos").alias("at")).select("at")
    starts = saved(first.union(steps.where("late = pos + 1").select("late")).distinct())
    known = starts.count()
    # Each start is followed up to the next one known, which is followed itself.
    ahead = saved(steps.select("pos", "next").join(starts, F.col("next") == F.col("at"), "left_anti"))
    while True:
        found = _look_up(starts, ahead).select("next")
        starts = saved(starts.union(found).distinct())
        before, known = known, starts.count()
        if known == before:
            break
        far = ahead.withColumnRenamed("next", "far")
        ahead = saved(_look_up(ahead.withColumnRenamed("next", "at"), far).select("pos", F.col("far").alias("next")))

    begun = _look_up(starts, steps.select("pos", "next")).select(
        (F.col("next") - 1).alias("at"), F.col("at").alias("start"), (F.col("next") - F.col("at")).alias("messages")
    )
    ended = _look_up(begun, steps.select("pos", F.col("broker_ts").alias("last_broker_ts"))).withColumn("at", F.col("start"))
    whole = _look_up(ended, rows.withColumnRenamed("broker_ts", "first_broker_ts")).select(
        *keys, "start", "messages", "first_broker_ts", "last_broker_ts"
    )
    return positions(whole, keys, ["start"], "batch").withColumn("batch", F.col("batch") - 1).drop("start")
