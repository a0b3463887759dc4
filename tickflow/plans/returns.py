"""Daily returns of the symbols, and which of them move together."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.correlation import closest
from tickflow.plans import inputs as I
from tickflow.session import saved
from tickflow.sinks.tables import values_of

PARTNERS = 10
MIN_DAYS = 10


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``symbol, returns``: the change of each symbol's close on every market day,
    null up to the day of its first price.

    Market days are those on which any symbol has a price. A symbol without one
    that day keeps its last close. Of several records of one tick, the last to
    arrive counts.
    """
    last = F.struct("timestamp", "broker_ts", "partition", "offset")
    closes = saved(
        I.prices(spark, data_dir).where("price > 0").groupBy("symbol", F.col("timestamp").cast("date").alias("day"))
        .agg(F.max_by("price", last).alias("close"))
    )
    days = sorted(values_of(closes, "day"))

    def returns(symbol: pd.DataFrame) -> pd.DataFrame:
        close = symbol.set_index("day")["close"].reindex(days).ffill()
        return pd.DataFrame({"symbol": symbol["symbol"].iloc[:1], "returns": [(close / close.shift() - 1).to_numpy()]})

    return closes.groupBy("symbol").applyInPandas(returns, "symbol string, returns array<double>")


def correlated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol the ten others whose daily returns are closest to its own,
    over at least ten days that both have."""
    return closest(saved(daily_returns(spark, data_dir)), "symbol", "returns", PARTNERS, MIN_DAYS)
