"""Suspected-fraud reports: the share of flagged orders and the customers who spent most on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_from_cents, ratio, sum_cents
from cartwheel.operators.ranking import top_k
from cartwheel.tables import Retail

FRAUD_STATUS = "SUSPECTED_FRAUD"


def fraud_order_share(orders: DataFrame, status: str = FRAUD_STATUS) -> DataFrame:
    """Flagged orders against all orders (with or without lines): count, fraction and percent.

    The status is matched exactly, so variant spellings and nulls are not flagged.  On an empty
    table the counts are 0 and the ratios null.
    """
    agg = orders.agg(F.count_if(F.col("order_status") == F.lit(status)).alias("flagged_orders"),
                     F.count(F.lit(1)).alias("total_orders"))
    fraction = ratio("flagged_orders", "total_orders")
    return agg.select("flagged_orders", "total_orders", fraction.alias("fraction"),
                      (F.lit(100.0) * fraction).alias("percent"))


FRAUD_ORDER_SHARE_SQL = """
SELECT count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') AS flagged_orders,
       count(*) AS total_orders,
       CAST(count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') AS DOUBLE) / nullif(count(*), 0) AS fraction,
       100.0 * (CAST(count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') AS DOUBLE) / nullif(count(*), 0))
         AS percent
FROM retail_orders
"""


def fraud_top_customers(orders: DataFrame, items: DataFrame, customers: DataFrame,
                        status: str = FRAUD_STATUS, k: int = 5) -> DataFrame:
    """Customers ranked by spend on flagged orders: total and the number of lines (not units).

    The buyer is the order's customer, never a field of the line.  Lines meet the flagged orders
    before they are summed, so only the few flagged ones are; the status filter reaches the orders scan.
    """
    flagged = orders.where(F.col("order_status") == F.lit(status)).select("order_id", "order_customer_id")
    lines = items.select(F.col("order_item_order_id").alias("order_id"), "order_item_subtotal")
    per_customer = (lines.join(flagged, "order_id")
                    .groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(money_from_cents(sum_cents("order_item_subtotal")).alias("total"),
                         F.count(F.lit(1)).alias("line_count")))
    named = per_customer.join(customers.select("customer_id", "customer_fname", "customer_lname"), "customer_id")
    return top_k(named.select("customer_id", "customer_fname", "customer_lname", "total", "line_count"),
                 k, [F.col("total").desc(), "customer_id"])


FRAUD_TOP_CUSTOMERS_SQL = """
SELECT c.customer_id, c.customer_fname, c.customer_lname,
       CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS total, count(*) AS line_count
FROM retail_orders o
JOIN order_items i ON i.order_item_order_id = o.order_id
JOIN customers c ON c.customer_id = o.order_customer_id
WHERE o.order_status = 'SUSPECTED_FRAUD'
GROUP BY 1, 2, 3
ORDER BY total DESC, customer_id
LIMIT 5
"""


ADDRESS = ["customer_street", "customer_city", "customer_state", "customer_zipcode"]


def fraud_linked_customers(orders: DataFrame, customers: DataFrame, status: str = FRAUD_STATUS) -> DataFrame:
    """Customers without a flagged order who share an address with customers who have some: how many these are, and
    their flagged orders.

    Flagged orders are summed per customer, then per address; customers look their own address up.  Nobody is paired
    with anybody, so an address that very many customers share costs one row.  An address with a null part is no address.
    """
    flagged = (orders.where(F.col("order_status") == F.lit(status)).groupBy(F.col("order_customer_id").alias("customer_id"))
               .agg(F.count(F.lit(1)).alias("flagged")))
    located = customers.select("customer_id", *ADDRESS).dropna(subset=ADDRESS)
    addresses = (located.join(flagged, "customer_id").groupBy(*ADDRESS)
                 .agg(F.count(F.lit(1)).alias("flagged_customers"), F.sum("flagged").alias("flagged_orders")))
    return located.join(flagged, "customer_id", "left_anti").join(addresses, ADDRESS).select("customer_id", "flagged_customers", "flagged_orders")


FRAUD_LINKED_CUSTOMERS_SQL = """
WITH f AS (SELECT order_customer_id AS id, count(*) AS n FROM retail_orders WHERE order_status = 'SUSPECTED_FRAUD' GROUP BY 1)
SELECT c.customer_id, count(*) AS flagged_customers, CAST(sum(f.n) AS BIGINT) AS flagged_orders
FROM customers c
JOIN customers d USING (customer_street, customer_city, customer_state, customer_zipcode)
JOIN f ON f.id = d.customer_id
WHERE c.customer_id NOT IN (SELECT id FROM f)
GROUP BY c.customer_id
"""


def fraud_order_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_order_share(Retail.load(spark, folder).orders)


def fraud_top_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return fraud_top_customers(t.orders, t.items, t.customers)


def fraud_linked_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return fraud_linked_customers(t.orders, t.customers)


def fraud_top_customers_from_text(spark: SparkSession, root: str, status: str = FRAUD_STATUS, k: int = 5,
                                  sep: str = "\t", null_text: str = "null") -> DataFrame:
    """The flagged-spend report from flat delimited exports under ``root/<table>/`` (orders, lines
    and customers, columns in table order), read with explicit schemas.  Equals
    ``fraud_top_customers`` over the tables the exports were written from."""
    from cartwheel.sources.delimited import read_delimited
    from cartwheel.tables import SCHEMAS

    def load(name: str) -> DataFrame:
        return read_delimited(spark, f"{root.rstrip('/')}/{name}", SCHEMAS[name], sep, null_text)

    return fraud_top_customers(load("retail_orders"), load("order_items"), load("customers"), status, k)
