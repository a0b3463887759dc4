"""A quality classifier made of rules that read like rules.

A forest of shallow trees is grown on text statistics. Every path from a root
to a node is a rule: a conjunction of limits on statistics. A logistic
regression with a lasso penalty weighs the rules and leaves most at zero. What
remains is compiled into one column expression, so scoring needs no model at
run time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.languages import held_out
from tickflow.llm.texts import documents, saved, whole

SAMPLE_ROWS = 20_000  # labelled rows learned from
TREES = 16
DEPTH = 3
PENALTY = 0.002
KEEP_SCORE = 0.7
SEED = 7

Rule = tuple[tuple[str, str, float], ...]  # statistic, "<=" or ">", limit


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at. Shares are per character or per word."""
    def only(characters: str) -> Column:
        return F.char_length(F.regexp_replace(text, f"[^{characters}]+", ""))

    chars = F.greatest(F.char_length(text), F.lit(1))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n_words = F.greatest(F.size(words), F.lit(1))
    return {
        "log_words": F.log1p(F.size(words)),
        "word_length": F.char_length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "capitals": only(r"\p{Lu}") / chars,
        "symbols": only("#*$%&|<>") / chars,
        "marks": only("!?") / chars,
        "stops": only(".") / n_words,
        "digits": only("0-9") / chars,
    }


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of its text; null counts as empty."""
    texts = docs.select(F.col(id_col).alias("doc_id"), whole(F.col(text_col)).alias("text"))
    return texts.select("doc_id", *[
        c.cast("double").alias(name) for name, c in statistics(F.col("text")).items()
    ])


def paths(node, names: list[str], above: Rule = ()) -> list[Rule]:
    """The rule of every node below the root of a tree."""
    if node.subtreeDepth() == 0:
        return []
    name, limit = names[node.split().featureIndex()], float(node.split().threshold())
    low, high = (*above, (name, "<=", limit)), (*above, (name, ">", limit))
    return [low, high, *paths(node.leftChild(), names, low), *paths(node.rightChild(), names, high)]


def tidied(rule: Rule) -> Rule:
    """The rule with only the tightest limit of each kind, in one order, so
    that paths of different trees that say the same are one rule."""
    tight: dict[tuple[str, str], float] = {}
    for name, sign, limit in rule:
        tighter = min if sign == "<=" else max
        tight[name, sign] = tighter(limit, tight.get((name, sign), limit))
    return tuple((name, sign, limit) for (name, sign), limit in sorted(tight.items()))


def holds(rule: Rule) -> Column:
    return reduce(and_, [F.col(name) <= limit if sign == "<=" else F.col(name) > limit for name, sign, limit in rule])


@dataclass(frozen=True)
class RuleModel:
    base: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        """Probability of good quality, over the statistics' columns."""
        votes = [F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules]
        return F.lit(1.0) / (1 + F.exp(-reduce(add, votes, F.lit(self.base))))


def learn(labelled: DataFrame, names: list[str]) -> RuleModel:
    """Rules and weights from rows with the statistics ``names`` and a ``label`` of 0 or 1.

    With labels of one value only, or none, there is nothing to tell apart:
    the model has no rules and says 0.5 leaning to the label there is.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel(4.0 * next(iter(counts), 0.5) - 2.0, [])
    rows = VectorAssembler(inputCols=names, outputCol="statistics").transform(labelled)
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=SEED,
        featureSubsetStrategy="sqrt", minInstancesPerNode=5,
    ).fit(rows)
    found = sorted({tidied(rule) for tree in forest.trees for rule in paths(tree._call_java("rootNode"), names)})
    if not found:
        return RuleModel(0.0, [])
    columns = [f"rule_{i}" for i in range(len(found))]
    marked = labelled.select("label", *[holds(rule).cast("double").alias(c) for rule, c in zip(found, columns)])
    fitted = LogisticRegression(
        featuresCol="rules", labelCol="label", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60,
    ).fit(VectorAssembler(inputCols=columns, outputCol="rules").transform(marked).select("label", "rules").cache())
    weights = fitted.coefficients.toArray()
    return RuleModel(float(fitted.intercept), [(rule, float(w)) for rule, w in zip(found, weights) if w])


def score(docs: DataFrame, labels: DataFrame, learn_from: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, score``, one row per row of ``docs`` (``doc_id, text``).

    ``labels`` (``doc_id, label``) teach where ``learn_from`` holds, a
    condition on ``doc_id``. At most about ``sample_rows`` of them are used,
    chosen by a hash. Labels that are null are left out; a document labelled
    both ways counts as 0.
    """
    stats = saved(with_statistics(docs))
    names = stats.columns[1:]
    known = labels.where(learn_from & F.col("label").isNotNull()).groupBy("doc_id").agg(F.min("label").cast("double").alias("label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    labelled = saved(stats.join(sample, "doc_id").select("label", *names))
    return stats.select("doc_id", learn(labelled, names).score().alias("score"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from those not held out."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    out = held_out(F.col("doc_id"))
    return score(documents(spark, data_dir), labels, ~out).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )
