"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. For every bit a binary classifier
over character trigrams tells the languages on one side from those on the
other. A text gets one margin per bit, and the codeword that these margins
contradict least names its language; single classifiers may err without
changing the outcome. Bits whose languages lie far apart count more. When two
codewords fit about equally well, the text is flagged as ambiguous.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.llm.texts import documents, whole

SAMPLE_DOCS = 2_000  # documents learned from, per language
GRAM_BITS = 16
CHUNK = 1 << 20
SHARPNESS = 3.0
MIN_SCORE = 0.6
UNKNOWN = "und"

NOT_LETTERS = re.compile(r"[\W\d_]+")


def grams(text: str) -> np.ndarray:
    """Hashed trigrams of the lower-cased letters, as UTF-8 bytes."""
    letters = f" {NOT_LETTERS.sub(' ', text.lower())} "
    b = np.frombuffer(letters.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    mixed = (b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - GRAM_BITS)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Rows of a Walsh matrix: any two differ in half of all places. Columns
    that would put every language on one side are left out.
    """
    width = 1 << languages.bit_length()
    rows, columns = np.arange(1, languages + 1)[:, None], np.arange(1, width)[None, :]
    odd = np.vectorize(lambda x: bin(x).count("1") % 2)(rows & columns)
    return np.where(odd[:, odd.any(axis=0) & ~odd.all(axis=0)], 1, -1)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    codes: np.ndarray  # language x bit
    weights: np.ndarray  # trigram x bit
    reach: np.ndarray  # per bit, the margin of the language nearest to its boundary

    def losses(self, text: str) -> np.ndarray:
        """How much the margins of a text contradict each codeword."""
        found, total = grams(text), np.zeros(self.codes.shape[1])
        for at in range(0, len(found), CHUNK):
            total += self.weights[found[at:at + CHUNK]].sum(axis=0, dtype=np.float64)
        agreement = self.codes * (total / len(found) / self.reach)
        return np.logaddexp(0, -SHARPNESS * agreement) @ (self.reach / self.reach.mean())

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        if len(self.languages) == 1:
            return self.languages[0], 1.0
        losses = self.losses(text)
        likely = np.exp(losses.min() - losses)
        return self.languages[int(losses.argmin())], float(1 / likely.sum())


def fit(counts: pd.DataFrame) -> Model:
    """A model from trigram counts (``lang, gram, n``)."""
    languages = sorted(counts["lang"].unique())
    seen = np.ones((len(languages), 1 << GRAM_BITS))
    seen[counts["lang"].map(languages.index).to_numpy(int), counts["gram"].to_numpy(int)] += counts["n"].to_numpy()
    shares = seen / seen.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.log(np.stack([shares[bit == s].mean(axis=0) for bit in codes.T], axis=1)) if codes.size else
             np.zeros((1 << GRAM_BITS, 0)) for s in (1, -1)]
    weights = sides[0] - sides[1]
    reach = np.abs(shares @ weights).min(axis=0).clip(1e-6) if codes.size else np.zeros(0)
    return Model(languages, codes, weights.astype(np.float32), reach)


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS) -> Model:
    """A model from about ``sample_docs`` different texts per language, chosen
    by their hash; a language with fewer is learned from all of them. Copies
    count once. Rows without a language are left out."""
    rows = labelled.select(whole(F.col(text_col)).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    different = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    # One row per language.
    shares = {r["lang"]: min(1.0, sample_docs / r["texts"]) for r in different.collect()}
    if not shares:
        return Model([], np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                n = sum(np.bincount(grams(t), minlength=1 << GRAM_BITS) for t in texts)
                gram = n.nonzero()[0]
                yield pd.DataFrame({"lang": lang, "gram": gram, "n": n[gram]})

    counted = sample.mapInPandas(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return fit(counted.toPandas())


def predicted(spark: SparkSession, model: Model, text: Column) -> Column:
    """A struct ``lang, score`` for each text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(whole(text))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous``, one row per row of ``docs``.

    Null texts and texts without a letter get ``und`` and score 0. The score
    is the share of the best codeword among all; below ``MIN_SCORE`` the text
    is ambiguous. Ties go to the language that sorts first.
    """
    return docs.select(
        F.col(id_col).alias("doc_id"), predicted(docs.sparkSession, model, F.col(text_col)).alias("p")
    ).select(
        "doc_id", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"),
        ((F.col("p.lang") != UNKNOWN) & (F.col("p.score") < MIN_SCORE)).alias("ambiguous"),
    )


def held_out(id_: Column) -> Column:
    """True for the fourth of all ids that models are tested on."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = documents(spark, data_dir)
    out = held_out(F.col("doc_id"))
    return identify(docs, learn(docs.where(~out))).select(
        "doc_id", out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def drop_unknown(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language cannot be told: texts without
    letters and ambiguous ones. Where no row names its language, none can be
    learned, and every text with a letter stays."""
    model = learn(docs)
    if not model.languages:
        return docs.where(whole(docs["text"]).rlike(r"\p{L}"))
    told = predicted(docs.sparkSession, model, docs["text"])
    return docs.where(told["score"] >= MIN_SCORE)
