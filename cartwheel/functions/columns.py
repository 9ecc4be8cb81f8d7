"""Column expressions used across the jobs.

Everything here is a built-in expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of money keep two decimals and 28 digits of precision, whatever the input precision.
SUM_MONEY = "decimal(28,2)"

# ASCII white space as a Java regular expression: space, tab, line feed, vertical tab,
# form feed and carriage return.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_day(c: str | Column = "order_date") -> Column:
    """The calendar day of an order: the date written in the first ten characters of the text."""
    return F.substring(_col(c), 1, 10).cast("date")


def order_month(c: str | Column = "order_date") -> Column:
    """The calendar month of an order as ``yyyy-MM`` text (the first seven characters)."""
    return F.substring(_col(c), 1, 7)


def to_cents(c: str | Column) -> Column:
    """Money with two decimals as a whole number of cents (exact)."""
    return (_col(c) * F.lit(100)).cast("bigint")


def money_from_cents(c: str | Column) -> Column:
    """A whole number of cents as money, typed ``decimal(28,2)`` (exact)."""
    return (_col(c).cast("decimal(28,0)") * F.lit(Decimal("0.01"))).cast(SUM_MONEY)


def sum_cents(c: str | Column) -> Column:
    """Exact sum of money as cents, typed ``decimal(30,0)``: a dozen of the largest amounts would
    already leave the 64-bit range."""
    return F.sum(to_cents(c).cast("decimal(20,0)"))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is zero or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def epoch_day(c: str | Column) -> Column:
    """The UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86400)).cast("int"))


def text_epoch_seconds(c: str | Column = "timestamp") -> Column:
    """Epoch seconds stored as text, read as a whole number of seconds."""
    return _col(c).cast("bigint")


def split_keep_empty(c: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing empty fields."""
    return F.split(_col(c), re.escape(sep), -1)


def whitespace_words(c: str | Column) -> Column:
    """The maximal runs of non-white-space characters of a text, as an array (ASCII white space)."""
    return F.filter(F.split(_col(c), ASCII_WHITESPACE_RUN, -1), lambda w: F.length(w) > 0)
