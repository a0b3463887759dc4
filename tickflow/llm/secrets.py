"""Secrets in texts: known forms, and strings too random to be writing.

Known forms (assignments to a password-like name, access keys, long
hexadecimal strings) are found by pattern. Any other long token is tested for
randomness. Its characters suggest an encoding; under that encoding a secret
looks like independent draws from the alphabet, which three tests question:
a chi-squared test of even use, a runs test about the alphabet's middle, and
a test of correlation between neighbours. The score is the smallest of the
three p-values, times three.

Short ordinary tokens can pass such tests by luck, the shorter the easier. To
keep false discoveries in bounds at every length, each candidate has a decoy:
as many letters of the ordinary writing around it, scored the same way. Among
candidates of one encoding and similar length, the score limit is the lowest
at which decoys make up at most the permitted share.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.texts import documents, saved, whole

FALSE_SHARE = 0.05
MIN_SCORE = 0.01
STEPS = 20  # score levels the limits are chosen from

BASE_KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Narrowest first; a token has the first encoding that holds all its characters.
ENCODINGS = {
    "hex": DIGITS + "abcdef",
    "HEX": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "base36": DIGITS + LOWER,
    "base62": DIGITS + UPPER + LOWER,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
}
LETTERS = {name: frozenset(alphabet) for name, alphabet in ENCODINGS.items()}
PLACES = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}

NORMAL = NormalDist()

FOUND = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("decoy", T.DoubleType()),
]))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of known form, leftmost and not overlapping within a kind."""
    found = []
    if ":" in text or "=" in text:
        # A match with too short a value still uses up its text.
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def encoding_of(token: str) -> str | None:
    """The narrowest encoding of a token; none for plain words and numbers,
    which use one class of characters only."""
    used = set(token)
    classes = (used & LETTERS["HEX"] - set(DIGITS) or used & set(UPPER), used & set(LOWER), used & set(DIGITS))
    if sum(map(bool, classes)) < 2 or not used & set(DIGITS):
        return None
    return next((name for name, letters in LETTERS.items() if used <= letters), None)


def randomness(token: str, encoding: str) -> float:
    """How well the token agrees with independent, even draws: 0 to 1.

    Characters outside the alphabet (a decoy may have some) count as the
    place their code point falls on.
    """
    places, size, n = PLACES[encoding], len(ENCODINGS[encoding]), len(token)
    drawn = [places.get(c, ord(c) % size) for c in token]

    counts: dict[int, int] = {}
    for x in drawn:
        counts[x] = counts.get(x, 0) + 1
    chi = sum(c * c for c in counts.values()) * size / n - n
    free = 2 / (9 * (size - 1))
    even = 1 - NORMAL.cdf(((chi / (size - 1)) ** (1 / 3) - (1 - free)) / math.sqrt(free))

    high = [x >= size / 2 for x in drawn]
    ups = sum(high)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    expected = 1 + 2 * ups * (n - ups) / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    turns = 2 * NORMAL.cdf(-abs(runs - expected) / math.sqrt(spread)) if spread > 0 else 0.0

    mean = sum(drawn) / n
    away = [x - mean for x in drawn]
    variance = sum(a * a for a in away)
    link = sum(a * b for a, b in zip(away, away[1:])) / variance if variance else 1.0
    apart = 2 * NORMAL.cdf(-abs(link + 1 / n) * math.sqrt(n))
    return min(1.0, 3 * min(even, turns, apart))


def writing_near(text: str, start: int, end: int, length: int) -> str:
    """``length`` letters and digits of the text around a span, its own left out."""
    reach = 2 * length + 16
    around = text[max(0, start - reach):start] + text[end:end + reach]
    return "".join(filter(str.isalnum, around))[:length]


def scan(text: str) -> list[tuple[str, int, int, float | None, float | None]]:
    """Base spans, and candidates with their score and their decoy's."""
    base = base_spans(text)
    found = [(*span, None, None) for span in base]
    taken = sorted((start, end) for _, start, end in base)
    reached = list(accumulate((end for _, end in taken), max))  # by this span and all before it
    for m in CANDIDATE.finditer(text):
        encoding = encoding_of(m[0])
        if not encoding:
            continue
        start, end = m.span()
        near = bisect_left(taken, (end, 0))
        if near and reached[near - 1] > start:
            continue
        decoy = writing_near(text, start, end, end - start)
        found.append((
            encoding, start, end, randomness(m[0], encoding),
            randomness(decoy, encoding) if len(decoy) == end - start else None,
        ))
    return found


def score_limits(candidates: DataFrame, false_share: float) -> DataFrame:
    """``kind, width, least``: the score from which candidates of an encoding
    and length class hold at most ``false_share`` decoys.

    Scores below ``MIN_SCORE`` are never reported and count on neither side.
    The others are counted in ``STEPS`` levels, so the table has a fixed size
    however many candidates there are.
    """
    def level(score: str) -> Column:
        return F.least(F.floor(F.col(score) * STEPS), F.lit(STEPS - 1))

    real = candidates.where(F.col("score") >= MIN_SCORE).select(
        "kind", "width", level("score").alias("level"), F.lit(1).alias("real"), F.lit(0).alias("decoy")
    )
    decoys = candidates.where(F.col("decoy") >= MIN_SCORE).select("kind", "width", level("decoy"), F.lit(0), F.lit(1))
    from_here = Window.partitionBy("kind", "width").orderBy(F.desc("level"))
    return (
        real.union(decoys).groupBy("kind", "width", "level").agg(F.sum("real").alias("real"), F.sum("decoy").alias("decoy"))
        .withColumn("reals", F.sum("real").over(from_here)).withColumn("decoys", F.sum("decoy").over(from_here))
        .where(F.col("decoys") <= F.lit(false_share) * F.col("reals"))
        .groupBy("kind", "width").agg((F.min("level") / F.lit(STEPS)).alias("least"))
    )


def width(start: Column, end: Column) -> Column:
    """Length classes: each is about a quarter longer than the one before."""
    return F.floor(F.log(end - start) / math.log(1.25)).cast("int")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id`` and its ``spans`` (kind, start, end; code points, end exclusive).

    One row per row of ``docs``, spans by start, then known forms before
    encodings. Null texts count as empty and have no spans. A candidate that
    overlaps a known form is left to that form.
    """
    @F.pandas_udf(FOUND)
    def scanned(texts: pd.Series) -> pd.Series:
        return texts.map(scan)

    found = saved(docs.select(F.col(id_col).alias("doc_id"), scanned(whole(F.col(text_col))).alias("found")))
    candidates = found.select(F.explode("found").alias("c")).where("c.score is not null").select(
        "c.kind", width(F.col("c.start"), F.col("c.end")).alias("width"), "c.score", "c.decoy"
    )
    # One row per encoding and length class: a few hundred at most.
    limits = {(r.kind, r.width): r.least for r in score_limits(candidates, false_share).collect()}
    never = F.lit(2.0)
    least = F.create_map(
        *[F.lit(x) for (kind, w), score in limits.items() for x in (f"{kind}:{w}", float(max(score, MIN_SCORE)))]
    ) if limits else F.create_map(F.lit(""), never)
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, *ENCODINGS))}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])

    def holds(c: Column) -> Column:
        key = F.concat_ws(":", c["kind"], width(c["start"], c["end"]))
        return c["score"].isNull() | (c["score"] >= F.coalesce(least[key], never))

    ordered = F.array_sort(F.transform(F.filter("found", holds), lambda c: F.struct(
        c["start"].alias("start"), F.when(c["score"].isNull(), rank[c["kind"]]).otherwise(len(BASE_KINDS)).alias("rank"),
        c["kind"].alias("kind"), c["end"].alias("end"), c["score"].isNull().alias("base"),
    )))
    return found.select("doc_id", ordered.alias("spans"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of secrets in every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint")

    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["base"])
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", *[count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"),
    )
