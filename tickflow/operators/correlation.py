"""The most closely correlated series of each series.

Every series is compared with every other, which is the question asked; what is
bounded is each task's share. Series are dealt into blocks, a task compares two
blocks and passes on the best partners only. Series are short (a value a day), so
the work lies in the comparisons and not in moving them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1_000  # series a block holds, about
DIGITS = 6


def correlations(a: np.ndarray, b: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each row of ``a`` with each of ``b``, and the length
    compared. Rows begin with NaN up to their first value and have no gap after it.

    Two rows are compared from where the later one begins. NaN where that leaves
    under ``shortest`` values, or where those of one row are all equal.
    """
    width = a.shape[1]
    begin_a, begin_b = (np.isnan(x).sum(axis=1) for x in (a, b))
    begin = np.maximum.outer(begin_a, begin_b)
    found = np.full(begin.shape, np.nan)

    def unit(rows: np.ndarray) -> np.ndarray:
        flat = (rows == rows[:, :1]).all(axis=1)
        centred = rows - rows.mean(axis=1, keepdims=True)
        length = np.sqrt((centred**2).sum(axis=1))
        length[flat] = np.nan
        return centred / length[:, None]

    for start in np.unique(begin[begin <= width - shortest]):
        i, j = np.flatnonzero(begin_a <= start), np.flatnonzero(begin_b <= start)
        both = unit(a[i, start:]) @ unit(b[j, start:]).T
        cells = np.ix_(i, j)
        found[cells] = np.where(begin[cells] == start, both, found[cells])
    return found.clip(-1, 1), width - begin


def closest(series: DataFrame, key: str, values: str, top: int, shortest: int, block: int = BLOCK) -> DataFrame:
    """``key, rank, other, correlation, days``: the ``top`` other series that
    correlate most with each, ties in the order of their keys.

    ``values`` are arrays of one length, null up to a series' first value.
    Correlations are rounded to six decimals before they are ranked.
    """
    blocks = max(1, -(-series.count() // block))
    home = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    # A series meets every block, and a pair of blocks is compared once for both sides.
    rows = series.select(F.col(key).alias("name"), F.col(values).alias("series"), home.alias("home"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = rows.select("*", other.alias("other")).select(
        "name", "series", "home", F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high")
    )

    def best(names: np.ndarray, others: np.ndarray, found: np.ndarray, days: np.ndarray) -> pd.DataFrame:
        order = np.argsort(-found, axis=1, kind="stable")[:, :top]  # NaN last
        row, at = np.repeat(np.arange(len(names)), order.shape[1]), order.ravel()
        picked = pd.DataFrame({"name": names[row], "other": others[at], "correlation": found[row, at], "days": days[row, at]})
        return picked[picked["correlation"].notna()]

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair, low, high = pair.sort_values("name"), pair["low"].iat[0], pair["high"].iat[0]
        sides = [pair[pair["home"] == side] for side in (low, high)]
        if not all(map(len, sides)):
            return pair.head(0).reindex(columns=["name", "other", "correlation", "days"])
        names = [side["name"].to_numpy(object) for side in sides]
        a, b = (np.stack([np.asarray(s, float) for s in side["series"]]) for side in sides)
        found, days = correlations(a, b, shortest)
        found = found.round(DIGITS) + 0.0
        if low == high:
            np.fill_diagonal(found, np.nan)
            return best(names[0], names[1], found, days)
        return pd.concat([best(names[0], names[1], found, days), best(names[1], names[0], found.T, days.T)])

    found = dealt.groupBy("low", "high").applyInPandas(compare, "name string, other string, correlation double, days bigint")
    order = Window.partitionBy("name").orderBy(F.desc("correlation"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("name").alias(key), "rank", "other", "correlation", "days"
    )
