"""Declared schemas of the three output tables.

Frames are conformed to a table before writing: columns in table order, cast
to the declared types, missing measures as typed nulls. An unknown table
name is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STOCK_PRICES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("price", T.DoubleType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType(), False),
    T.StructField("processed_at", T.TimestampNTZType(), False),
    T.StructField("price_moving_avg", T.DoubleType()),
])

STOCK_VOLUMES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("volume", T.DoubleType()),
    T.StructField("trading_volume_moving_avg", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType(), False),
    T.StructField("processed_at", T.TimestampNTZType(), False),
])

STOCK_ANALYTICS_DATA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("price", T.DoubleType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType(), False),
    T.StructField("price_moving_avg", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("trading_volume_moving_avg", T.DoubleType()),
    T.StructField("price_volume_ratio", T.DoubleType()),
    T.StructField("processed_at", T.TimestampNTZType(), False),
])

TABLES = {
    "stock_prices": STOCK_PRICES,
    "stock_volumes": STOCK_VOLUMES,
    "stock_analytics_data": STOCK_ANALYTICS_DATA,
}


def table_schema(table: str) -> T.StructType:
    """The declared schema of a known table; unknown names raise."""
    if table not in TABLES:
        raise KeyError(f"unknown table {table!r}; known: {sorted(TABLES)}")
    return TABLES[table]


def conform(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the table's columns in order, cast to the declared types; a
    column the frame lacks becomes a typed null. ``keep`` columns (such as
    partition columns) follow unchanged."""
    cols = []
    for field in table_schema(table).fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)
