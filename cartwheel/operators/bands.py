"""Filters against bounds computed from the data itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def outside_band(df: DataFrame, value: str, low: Column, high: Column, margin: float = 0.0) -> DataFrame:
    """Rows whose ``value`` is at or above ``high`` or at or below ``low`` (both inclusive).

    ``low`` and ``high`` are usually scalar subqueries (``DataFrame.scalar()``), evaluated once and
    used as constants in the filter: no join and no shuffle.  ``margin`` widens both tests so that a
    value lying on a bound up to floating-point noise still counts.
    """
    v = F.col(value)
    return df.where((v >= high - F.lit(margin)) | (v <= low + F.lit(margin)))
