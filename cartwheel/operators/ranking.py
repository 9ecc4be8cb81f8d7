"""Ordering operators: top-k, bottom-k and top-k within groups.

``top_k`` and ``bottom_k`` compile to ``TakeOrderedAndProject``: every task keeps its own k best rows
and only those reach the final merge, so no global sort happens.  ``top_k_per_group`` filters a
``row_number`` window; Spark pushes the limit below the shuffle (a partial group limit), so a hot
group sends at most k rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, k: int | None, order: Sequence[str | Column]) -> DataFrame:
    """The first ``k`` rows under a total order (``k=None``: all rows, sorted)."""
    ordered = df.orderBy(*_order(order))
    return ordered if k is None else ordered.limit(k)


def bottom_k(df: DataFrame, k: int | None, by: str, tie: Sequence[str | Column] = ()) -> DataFrame:
    """The ``k`` rows with the smallest ``by``, ties broken by ``tie``."""
    return top_k(df, k, [F.col(by).asc(), *_order(tie)])


def top_k_per_group(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[str | Column],
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group of ``keys`` under a total order, with their rank."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
