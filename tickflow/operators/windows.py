"""Per-key ordered windows that stay balanced when one key is hot.

A window partitioned by symbol puts every tick of a symbol in one task; a
symbol that holds a third of all rows then makes one task do a third of the
work. Keys with few enough rows for one task are left whole, so their rows move
once. The rows of larger keys are cut into slices of similar row counts, in the
order of (key, window order), and windows are partitioned by (key, slice). A
slice may begin anywhere, also between rows of the same time, so neither a busy
hour nor one very old tick makes slices uneven. What a window needs from before
its slice is added:

- row frames (``rowsBetween(-n, 0)``, ``lag``) get the last ``n`` rows before
  the slice copied in as context rows;
- unbounded aggregates (position, running max and min) get the aggregate over
  the key's earlier slices.

Each slice border splits at most one key, so there is little to add, and it is
sent to every task rather than joined by moving the rows. Results are those of
the plain window, provided that ``order`` is unique within a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import saved

_SLICE = "_slice"
_CTX = "_ctx"

# Keys with more rows than this are cut into slices of about half as many.
LARGE_KEY = 1 << 20


def _same_keys(left: DataFrame, right: DataFrame, names: dict[str, str]) -> Column:
    """Null-safe equality of columns of ``left`` and their namesakes in ``right``."""
    cond = F.lit(True)
    for mine, theirs in names.items():
        cond = cond & left[mine].eqNullSafe(right[theirs])
    return cond


def sliced(df: DataFrame, keys: Sequence[str], order: Sequence[str], slices: int | None = None) -> DataFrame:
    """The rows with ``_slice``, which rises along (keys, order).

    Slices are the partitions of a range partitioning, ``slices`` of them or
    as many as the session's settings give. They are stored, since range
    borders come from a sample and must be the same for every later step.
    """
    along = [F.col(c) for c in [*keys, *order]]
    ranged = df.repartitionByRange(slices, *along) if slices else df.repartitionByRange(*along)
    return saved(ranged.withColumn(_SLICE, F.spark_partition_id()))


def divided(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            slices: int | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The rows of keys that one task can take, all in slice 0, and the slices of
    larger keys, if there are any.

    With ``slices``, a key is large when it has more than its share of a slice.
    """
    rows = saved(df)
    most = rows.count() // slices if slices else LARGE_KEY
    large, held = None, rows
    for n in range(1, len(keys) + 1):  # few values of the first columns are frequent enough to look at the others
        named = {k: f"_k_{k}" for k in keys[:n]}
        large = saved(
            held.groupBy(*keys[:n]).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most)
            .select("_rows", *[F.col(k).alias(n) for k, n in named.items()])
        )
        size = large.agg(F.sum("_rows")).first()[0]
        if not size:
            return rows.withColumn(_SLICE, F.lit(0)), None
        same = _same_keys(rows, large, named)
        held = rows.join(F.broadcast(large), same, "left_semi")
    whole = rows.join(F.broadcast(large), same, "left_anti").withColumn(_SLICE, F.lit(0))
    return whole, sliced(held, keys, order, slices or 2 * size // LARGE_KEY)


def with_context(rows: DataFrame, keys: Sequence[str], order: Sequence[str], preceding: int) -> DataFrame:
    """Copy the last ``preceding`` rows of a key before each slice into it.

    Copies carry ``_ctx = true`` and the slice they serve.
    """
    named = {k: f"_k_{k}" for k in keys}
    split = (
        rows.groupBy(*keys).agg(F.min(_SLICE).alias("_first"), F.max(_SLICE).alias("_last"))
        .where("_first < _last").select(*[F.col(k).alias(n) for k, n in named.items()])
    )
    latest = Window.partitionBy(*keys, _SLICE).orderBy(*[F.col(o).desc() for o in order])
    tails = (
        rows.join(F.broadcast(split), _same_keys(rows, split, named), "left_semi")
        .withColumn("_back", F.row_number().over(latest)).where(F.col("_back") <= preceding)
    )
    # A short slice passes on rows of the slices before it as well.
    before = Window.partitionBy(*keys).orderBy(_SLICE, *order).rowsBetween(-(preceding - 1), 0)
    data = [c for c in rows.columns if c != _SLICE]
    context = (
        tails.withColumn("_rows", F.collect_list(F.struct(*data)).over(before)).where("_back = 1")
        .withColumn(_SLICE, F.lead(_SLICE).over(Window.partitionBy(*keys).orderBy(_SLICE)))
        .where(F.col(_SLICE).isNotNull()).select(_SLICE, F.explode("_rows").alias("_row")).select("_row.*", _SLICE)
    )
    return rows.withColumn(_CTX, F.lit(False)).unionByName(context.withColumn(_CTX, F.lit(True)))


def framed(df: DataFrame, keys: Sequence[str], order: Sequence[str], preceding: int, out: str,
           value: Callable, slices: int | None = None) -> DataFrame:
    """``out``: ``value`` of a window that reaches ``preceding`` rows back."""
    rows, parts = divided(df, keys, order, slices)
    rows = rows.withColumn(_CTX, F.lit(False))
    if parts:
        rows = rows.unionByName(with_context(parts, keys, order, preceding) if preceding else parts.withColumn(_CTX, F.lit(False)))
    window = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    return rows.withColumn(out, value(window)).where(~F.col(_CTX)).drop(_CTX, _SLICE)


def moving_average(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                   rows: int = 5, slices: int | None = None) -> DataFrame:
    """Mean of the non-null ``value`` over this row and ``rows - 1`` before it.

    Per key, in ``order``. A null takes a slot but is not averaged; the mean
    is null when every value in the frame is null.
    """
    back = rows - 1
    return framed(df, keys, order, back, out, lambda w: F.avg(value).over(w.rowsBetween(-back, 0)), slices)


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str,
                   slices: int | None = None) -> DataFrame:
    """The value of the row just before this one per key, null on the first."""
    return framed(df, keys, order, 1, out, lambda w: F.lag(value).over(w), slices)


def _with_earlier(df: DataFrame, keys: Sequence[str], order: Sequence[str], slices: int | None,
                  totals: dict[str, tuple[Callable, Column]]) -> DataFrame:
    """The rows with their slice and aggregates over the key's earlier slices,
    null in its first slice.

    ``totals`` names each with its value per slice and the function that
    combines those of several slices.
    """
    whole, rows = divided(df, keys, order, slices)
    if not rows:
        none = whole.select(*[per.alias(name) for name, (_, per) in totals.items()]).schema
        return whole.withColumns({f.name: F.lit(None).cast(f.dataType) for f in none})
    earlier = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    named = {k: f"_k_{k}" for k in [*keys, _SLICE]}
    per_slice = (
        rows.groupBy(*keys, _SLICE).agg(*[per.alias(name) for name, (_, per) in totals.items()])
        .withColumn("_nth", F.row_number().over(Window.partitionBy(*keys).orderBy(_SLICE)))
        .select(*[F.col(k).alias(n) for k, n in named.items()], "_nth",
                *[combine(name).over(earlier).alias(name) for name, (combine, _) in totals.items()])
        .where("_nth > 1").drop("_nth")
    )
    added = rows.join(F.broadcast(per_slice), _same_keys(rows, per_slice, named), "left").drop(*named.values())
    return added.unionByName(whole, allowMissingColumns=True)


def _numbered(df: DataFrame, order: Sequence[str], out: str, slices: int | None) -> DataFrame:
    """Places among all rows. Slices are sorted where they are: a row's place is
    that in its slice, after the rows of earlier slices."""
    along = [F.col(c) for c in order]
    ranged = df.repartitionByRange(slices, *along) if slices else df.repartitionByRange(*along)
    # The lower 33 bits of these ids count the rows of a partition from 0.
    nth = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1
    rows = saved(ranged.sortWithinPartitions(*along).withColumn(_SLICE, F.spark_partition_id()).withColumn(out, nth))
    earlier = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(_SLICE).agg(F.count(F.lit(1)).alias("_before"))
    before = sizes.select(F.col(_SLICE).alias("_s"), F.coalesce(F.sum("_before").over(earlier), F.lit(0)).alias("_before"))
    placed = rows.join(F.broadcast(before), F.col(_SLICE) == F.col("_s"))
    return placed.withColumn(out, F.col(out) + F.col("_before")).drop("_before", "_s", _SLICE)


def positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str,
              slices: int | None = None) -> DataFrame:
    """1-based place of each row in its key's ``order``, without gaps."""
    if not keys:
        return _numbered(df, order, out, slices)
    rows = _with_earlier(df, keys, order, slices, {"_before": (F.sum, F.count(F.lit(1)))})
    place = F.row_number().over(Window.partitionBy(*keys, _SLICE).orderBy(*order))
    return rows.withColumn(out, place + F.coalesce("_before", F.lit(0).cast("bigint"))).drop("_before", _SLICE)


def running_extremes(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, high: str, low: str,
                     slices: int | None = None) -> DataFrame:
    """Largest and smallest ``value`` per key up to and including each row."""
    rows = _with_earlier(
        df, keys, order, slices, {"_top": (F.max, F.max(value)), "_bottom": (F.min, F.min(value))}
    )
    upto = Window.partitionBy(*keys, _SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn(high, F.greatest(F.max(value).over(upto), "_top"))
        .withColumn(low, F.least(F.min(value).over(upto), "_bottom")).drop("_top", "_bottom", _SLICE)
    )


def trailing(df: DataFrame, keys: Sequence[str], at: str, span: int, values: dict[str, tuple[Callable, Callable, str]]) -> DataFrame:
    """Aggregates over the rows of a key from ``span`` before each row up to it,
    both ends and rows of the same ``at`` included.

    ``values`` names each with its aggregate, the function that combines two of
    them, and its column. Time is cut into blocks of length ``span``, so such a
    range is the end of one block and the start of the next. Both are running
    aggregates: the work does not grow with the rows a range holds, and a task
    holds two blocks of a key, not all its rows.
    """
    block = F.floor(F.col(at) / span)
    own = df.select("*", block.alias("_block"), F.col(at).alias("_at"), F.lit(True).alias("_own"))
    before = df.select("*", (block + 1).alias("_block"), (F.col(at) + span).alias("_at"), F.lit(False).alias("_own"))
    part = Window.partitionBy(*keys, "_block")
    start, end = part.orderBy("_at"), part.orderBy(F.desc("_at"))
    ranges = {
        name: combine(aggregate(F.when(F.col("_own"), F.col(c))).over(start), aggregate(F.when(~F.col("_own"), F.col(c))).over(end))
        for name, (aggregate, combine, c) in values.items()
    }
    return own.unionByName(before).withColumns(ranges).where("_own").drop("_block", "_at", "_own")
