"""Row ids for stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators import windows as W


def max_id(table: DataFrame, col: str = "id") -> int:
    """Largest id a table holds, or 0 when it is empty (a single scalar)."""
    value = table.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, groups: Sequence[str], order: Sequence[str], above: int = 0, col: str = "id",
               slices: int | None = None) -> DataFrame:
    """Dense ids ``above + 1, above + 2, ...`` in (groups, order) order.

    The same input always gets the same ids, so a replayed write reproduces
    them. Rows are numbered within slices of similar size, so neither many
    groups nor a large one end up in one task.
    """
    placed = W.positions(df, [], [*groups, *order], col, slices)
    return placed.withColumn(col, F.col(col) + F.lit(above).cast("bigint"))
