"""Quality rules judged per document and then per host.

A document fails on its own when it is too short or mostly repeats itself.
Hosts collect the failures of all their documents; a host's failure rate is
shrunk towards the corpus rate by a beta prior fitted to all hosts, so a host
with three documents is not condemned on three documents. Documents of a host
whose shrunk rate is above the limit are dropped with it.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.texts import documents, saved, whole

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINES = 30
MAX_HOST_RATE = 0.5

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

STATS = T.StructType([
    T.StructField(name, T.LongType())
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
])


def text_stats(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines equal to an earlier line,
    and words inside a three-word window that the text holds twice or more."""
    # Byte strings split at exactly the six ASCII blanks.
    words = text.encode("utf-8", "surrogatepass").split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    seen: set[str] = set()
    dup_lines = 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            dup_lines += line in seen
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        dup_lines,
        repeated,
    )


def with_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``host`` and the text statistics."""

    @F.pandas_udf(STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_stats(t) for t in texts], columns=STATS.names)

    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), stats(whole(F.col(text_col))).alias("s")
    ).select("doc_id", "host", "s.*")


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure counts per host and the rate shrunk by the fitted beta prior.

    The prior's mean is the corpus failure rate; its strength comes from how
    much more the hosts' rates vary than chance alone explains. Hosts that
    vary no more than that all get the corpus rate.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("docs"), F.sum(F.col("failed").cast("bigint")).alias("failures")
    )
    total = hosts.agg(
        F.count("*").alias("k"),
        F.sum("docs").alias("n"),
        F.sum("failures").alias("f"),
        F.sum(F.col("docs").cast("double") * F.col("docs")).alias("nn"),
        F.sum(F.col("failures").cast("double") * F.col("failures") / F.col("docs")).alias("ff"),
    ).first()
    mean, strength = beta_prior(total.k, total.n or 0, total.f or 0, total.nn or 0.0, total.ff or 0.0)
    return hosts.withColumn(
        "rate", (F.col("failures") + F.lit(mean * strength)) / (F.col("docs") + F.lit(strength))
    )


def beta_prior(hosts: int, docs: int, failures: int, docs_squared: float, failures_by_docs: float) -> tuple[float, float]:
    """Mean and strength (pseudo-documents) of the prior, by moments.

    ``docs_squared`` sums docs^2 over hosts, ``failures_by_docs`` failures^2 / docs.
    """
    if not docs:
        return 0.0, 1.0
    mean = failures / docs
    chance = mean * (1 - mean)
    spare = docs - docs_squared / docs - (hosts - 1)
    if hosts < 2 or chance == 0 or spare <= 0:
        return mean, 1.0
    excess = failures_by_docs - docs * mean * mean - chance * (hosts - 1)
    likeness = min(max(excess / (chance * spare), 1e-6), 0.999)
    return mean, (1 - likeness) / likeness


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Statistics and verdicts, one row per row of ``docs``.

    ``base_failed`` marks documents that fail on their own; ``host_rate`` is
    their host's shrunk failure rate; ``kept`` is false where either the
    document or its host fails. Null and empty texts have no words and fail.
    Documents without a host share one group of their own; repeated rows are
    judged, and counted, one by one.
    """
    words = F.col("n_words")
    base = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words)
    judged = saved(
        with_stats(docs, id_col, text_col, host_col)
        .withColumn("base_failed", base)
        .withColumn(
            "failed",
            base
            | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars"))
            | (F.col("n_dup_lines") > MAX_DUP_LINES),
        )
    )
    bad = host_rates(judged).where(F.col("rate") > max_host_rate).select(
        F.col("host").alias("bad_host"), F.col("rate").alias("host_rate")
    )
    return judged.join(bad, F.col("host").eqNullSafe(F.col("bad_host")), "left").withColumn(
        "kept", ~F.col("base_failed") & F.col("host_rate").isNull()
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the final verdict of every document."""
    return judge(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
