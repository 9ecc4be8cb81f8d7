"""Shared intermediate results of the retail jobs.

The order-line table is the largest.  Jobs that need an order's total or line count first
aggregate the lines per order id (a map-side partial aggregate, then one shuffle on the order id)
and only then join the orders; the aggregate is already hash-partitioned on the order id, so the
join shuffles the orders side only, and it carries one row per order instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_from_cents, order_day, sum_cents


def order_totals(items: DataFrame) -> DataFrame:
    """Per order id in the lines: ``order_cents`` and ``order_total`` (the same exact amount in
    cents and as money), and ``line_count`` (copies count).  Later sums add the cents."""
    per_order = (items
                 .groupBy(F.col("order_item_order_id").alias("order_id"))
                 .agg(sum_cents("order_item_subtotal").alias("order_cents"),
                      F.count(F.lit(1)).alias("line_count")))
    return per_order.select("order_id", "order_cents", money_from_cents("order_cents").alias("order_total"),
                            "line_count")


def order_days(orders: DataFrame) -> DataFrame:
    """``order_id, order_customer_id, order_date`` with the order's calendar day as a date."""
    return orders.select("order_id", "order_customer_id", order_day("order_date").alias("order_date"))


def matched_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that have lines, with their totals: lines without an order and orders without lines
    drop out.  Columns: order_id, order_customer_id, order_date, order_cents, order_total, line_count."""
    return order_totals(items).join(order_days(orders), "order_id")


def product_totals(items: DataFrame) -> DataFrame:
    """Per product id in the lines: revenue, units, line and order counts.

    The partial aggregate collapses a hot product to one row per task before the shuffle.
    Distinct orders per product are counted from a (product, order) aggregate rather than with a
    distinct-count expression, so the second level is a plain count.
    """
    per_pair = (items
                .groupBy(F.col("order_item_product_id").alias("product_id"),
                         F.col("order_item_order_id").alias("order_id"))
                .agg(sum_cents("order_item_subtotal").alias("cents"),
                     F.sum(F.col("order_item_quantity").cast("bigint")).alias("units"),
                     F.count(F.lit(1)).alias("line_count")))
    return (per_pair.groupBy("product_id")
            .agg(money_from_cents(F.sum("cents")).alias("revenue"),
                 F.sum("units").alias("units"),
                 F.sum("line_count").alias("line_count"),
                 F.count(F.lit(1)).alias("order_count")))


def product_revenue(items: DataFrame) -> DataFrame:
    """Per product id in the lines: exact revenue in cents (``cents``) and as money (``revenue``)."""
    per_product = (items.groupBy(F.col("order_item_product_id").alias("product_id"))
                   .agg(sum_cents("order_item_subtotal").alias("cents")))
    return per_product.select("product_id", "cents", money_from_cents("cents").alias("revenue"))


def product_departments(products: DataFrame, categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Products that reach a department through their category: product_id, category_id,
    category_name, department_id, department_name.  Inner joins: a broken link drops the product."""
    return (products.select("product_id", F.col("product_category_id").alias("category_id"))
            .join(categories.select("category_id", "category_name",
                                    F.col("category_department_id").alias("department_id")), "category_id")
            .join(departments.select("department_id", "department_name"), "department_id"))
