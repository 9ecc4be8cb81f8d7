"""Column expressions shared by the jobs; all are built-in Spark expressions (no Python UDFs)."""

from cartwheel.functions.columns import (
    epoch_day,
    money_from_cents,
    order_day,
    order_month,
    ratio,
    split_keep_empty,
    sum_cents,
    text_epoch_seconds,
    to_cents,
    whitespace_words,
)

__all__ = [
    "epoch_day",
    "money_from_cents",
    "order_day",
    "order_month",
    "ratio",
    "split_keep_empty",
    "sum_cents",
    "text_epoch_seconds",
    "to_cents",
    "whitespace_words",
]
