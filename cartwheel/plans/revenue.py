"""Revenue analytics: by day, by customer and day, by category, department, month and state.

"Revenue" is always the exact decimal sum of ``order_item_subtotal``; every order-line row counts,
re-delivered copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import SUM_MONEY, money_from_cents, sum_cents
from cartwheel.operators.ranking import bottom_k, top_k, top_k_per_group
from cartwheel.plans.common import (
    matched_orders,
    product_departments,
    product_revenue,
)
from cartwheel.tables import Retail


def daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per day with matched lines: order_date, revenue, order_count (orders with lines).

    Orders are unique, so after the per-order aggregate and the join each order is one row and
    the distinct order count is a plain count.
    """
    return (matched_orders(orders, items)
            .groupBy("order_date")
            .agg(money_from_cents(F.sum("order_cents")).alias("revenue"),
                 F.count(F.lit(1)).alias("order_count")))


def revenue_by_day(orders: DataFrame, items: DataFrame, k: int | None = None) -> DataFrame:
    """Revenue and orders with lines per calendar day, lowest revenue first (earlier day on ties)."""
    return top_k(daily_revenue(orders, items), k, ["revenue", "order_date"])


REVENUE_BY_DAY_SQL = """
SELECT CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date,
       CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT o.order_id) AS order_count
FROM order_items i JOIN retail_orders o ON i.order_item_order_id = o.order_id
GROUP BY 1
ORDER BY revenue, order_date
"""


def revenue_day_extremes(orders: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The k lowest-revenue days (side 'lowest') and the k highest (side 'highest').

    Both sides read the same daily aggregate, so Spark computes it once and reuses the exchange.
    """
    daily = daily_revenue(orders, items).select("order_date", "revenue")
    low = bottom_k(daily, k, "revenue", ["order_date"]).select(F.lit("lowest").alias("side"), "*")
    high = top_k(daily, k, [F.col("revenue").desc(), F.col("order_date")]).select(
        F.lit("highest").alias("side"), "*")
    return low.unionByName(high)


REVENUE_DAY_EXTREMES_SQL = """
WITH daily AS (
  SELECT CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date,
         CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
  FROM order_items i JOIN retail_orders o ON i.order_item_order_id = o.order_id
  GROUP BY 1)
(SELECT 'lowest' AS side, order_date, revenue FROM daily ORDER BY revenue, order_date LIMIT 5)
UNION ALL
(SELECT 'highest' AS side, order_date, revenue FROM daily ORDER BY revenue DESC, order_date LIMIT 5)
"""


def cumulative_revenue_by_day(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Daily revenue and its running total since the first day.

    The running sum is a window over the daily aggregate, whose size is bounded by the calendar
    (one row per day), not by the data volume.
    """
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily_revenue(orders, items)
            .select("order_date", "revenue",
                    F.sum("revenue").over(w).cast(SUM_MONEY).alias("running_revenue")))


CUMULATIVE_REVENUE_BY_DAY_SQL = """
WITH daily AS (
  SELECT CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date,
         sum(i.order_item_subtotal) AS revenue
  FROM order_items i JOIN retail_orders o ON i.order_item_order_id = o.order_id
  GROUP BY 1)
SELECT order_date, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(sum(revenue) OVER (ORDER BY order_date) AS DECIMAL(28,2)) AS running_revenue
FROM daily
"""


def top_customer_days(orders: DataFrame, items: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """The k largest totals spent by one known customer on one day, with the customer's names.

    Lines are summed per order, orders per customer and day, and only then are the names joined,
    once per customer-day; the inner join runs before the limit so an unknown customer cannot take
    a place in the top k.
    """
    per_day = (matched_orders(orders, items)
               .groupBy(F.col("order_customer_id").alias("customer_id"), "order_date")
               .agg(money_from_cents(F.sum("order_cents")).alias("total")))
    named = per_day.join(customers.select("customer_id", "customer_fname", "customer_lname"), "customer_id")
    return top_k(named.select("customer_id", "customer_fname", "customer_lname", "order_date", "total"),
                 k, [F.col("total").desc(), "customer_id", "order_date"])


TOP_CUSTOMER_DAYS_SQL = """
SELECT c.customer_id, c.customer_fname, c.customer_lname,
       CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date,
       CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS total
FROM order_items i
JOIN retail_orders o ON i.order_item_order_id = o.order_id
JOIN customers c ON o.order_customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_fname, c.customer_lname, 4
ORDER BY total DESC, customer_id, order_date
LIMIT 5
"""


def revenue_by_category(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per category id (names may repeat across ids), largest first.

    Lines are aggregated per product before the product and category tables are joined, so the
    join carries one row per product and a hot product cannot skew it.
    """
    per_category = (product_revenue(items)
                    .join(products.select("product_id", F.col("product_category_id").alias("category_id")),
                          "product_id")
                    .groupBy("category_id")
                    .agg(money_from_cents(F.sum("cents")).alias("revenue")))
    return (per_category.join(categories.select("category_id", "category_name"), "category_id")
            .select("category_id", "category_name", "revenue")
            .orderBy(F.col("revenue").desc(), "category_id"))


REVENUE_BY_CATEGORY_SQL = """
SELECT c.category_id, c.category_name, CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM order_items i
JOIN products p ON i.order_item_product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
GROUP BY c.category_id, c.category_name
ORDER BY revenue DESC, category_id
"""


def revenue_by_department(items: DataFrame, products: DataFrame, categories: DataFrame,
                          departments: DataFrame, k: int | None = 5) -> DataFrame:
    """The k departments (by id) with the largest revenue through products and categories."""
    per_dept = (product_revenue(items)
                .join(product_departments(products, categories, departments), "product_id")
                .groupBy("department_id", "department_name")
                .agg(money_from_cents(F.sum("cents")).alias("revenue")))
    return top_k(per_dept, k, [F.col("revenue").desc(), "department_id"])


REVENUE_BY_DEPARTMENT_SQL = """
SELECT d.department_id, d.department_name, CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM order_items i
JOIN products p ON i.order_item_product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
JOIN departments d ON c.category_department_id = d.department_id
GROUP BY d.department_id, d.department_name
ORDER BY revenue DESC, department_id
LIMIT 5
"""


def monthly_revenue_by_department(orders: DataFrame, items: DataFrame, products: DataFrame,
                                  categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Revenue per calendar month (yyyy-MM) and department id.

    The one large join (lines with orders, for the month) comes first: it shuffles the lines once
    on the order id (a hot order is split by adaptive skew-join handling), or not at all when the
    orders fit a broadcast.  Lines are then summed per month and product, partially on every task,
    so only that small aggregate meets the product tables.  Summing per (order, product) first
    would hash on both keys and force a second shuffle of the lines for the join.
    """
    months = orders.select("order_id", F.substring("order_date", 1, 7).alias("month"))
    per_month_product = (items.select(F.col("order_item_order_id").alias("order_id"),
                                      F.col("order_item_product_id").alias("product_id"),
                                      "order_item_subtotal")
                         .join(months, "order_id")
                         .groupBy("month", "product_id")
                         .agg(sum_cents("order_item_subtotal").alias("cents")))
    return (per_month_product
            .join(product_departments(products, categories, departments), "product_id")
            .groupBy("month", "department_id", "department_name")
            .agg(money_from_cents(F.sum("cents")).alias("revenue"))
            .select("month", "department_id", "department_name", "revenue"))


MONTHLY_REVENUE_BY_DEPARTMENT_SQL = """
SELECT substr(o.order_date, 1, 7) AS month, d.department_id, d.department_name,
       CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
FROM order_items i
JOIN retail_orders o ON i.order_item_order_id = o.order_id
JOIN products p ON i.order_item_product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
JOIN departments d ON c.category_department_id = d.department_id
GROUP BY 1, 2, 3
"""


def revenue_rollup_by_department_category(items: DataFrame, products: DataFrame, categories: DataFrame,
                                          departments: DataFrame) -> DataFrame:
    """Revenue per (department, category), per department and in total, as one ROLLUP.

    ``level`` is 'category', 'department' or 'all'; subtotal rows carry null ids.
    """
    joined = product_revenue(items).join(product_departments(products, categories, departments), "product_id")
    rolled = (joined.rollup("department_id", "category_id")
              .agg(money_from_cents(F.sum("cents")).alias("revenue"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "category")
             .when(F.col("_gid") == 1, "department")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "department_id", "category_id", "revenue")


REVENUE_ROLLUP_BY_DEPARTMENT_CATEGORY_SQL = """
WITH lines AS (
  SELECT d.department_id, c.category_id, i.order_item_subtotal AS subtotal
  FROM order_items i
  JOIN products p ON i.order_item_product_id = p.product_id
  JOIN categories c ON p.product_category_id = c.category_id
  JOIN departments d ON c.category_department_id = d.department_id)
SELECT 'category' AS level, department_id, category_id, CAST(sum(subtotal) AS DECIMAL(28,2)) AS revenue
FROM lines GROUP BY department_id, category_id
UNION ALL
SELECT 'department', department_id, CAST(NULL AS BIGINT), CAST(sum(subtotal) AS DECIMAL(28,2))
FROM lines GROUP BY department_id
UNION ALL
SELECT 'all', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(sum(subtotal) AS DECIMAL(28,2))
FROM lines HAVING count(*) > 0
"""


def revenue_by_customer_state(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, orders with lines and buying customers per customer state.

    Orders are summed per customer first; the distinct customer count per state is then a plain
    count of (state, customer) rows, with no distinct-count expansion.
    """
    per_customer = (matched_orders(orders, items)
                    .groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.sum("order_cents").alias("cents"), F.count(F.lit(1)).alias("order_count")))
    return (per_customer.join(customers.select("customer_id", "customer_state"), "customer_id")
            .groupBy("customer_state")
            .agg(money_from_cents(F.sum("cents")).alias("revenue"),
                 F.sum("order_count").alias("order_count"),
                 F.count(F.lit(1)).alias("customer_count")))


REVENUE_BY_CUSTOMER_STATE_SQL = """
SELECT c.customer_state, CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT o.order_id) AS order_count, count(DISTINCT c.customer_id) AS customer_count
FROM order_items i
JOIN retail_orders o ON i.order_item_order_id = o.order_id
JOIN customers c ON o.order_customer_id = c.customer_id
GROUP BY c.customer_state
"""


def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the most revenue in each product_category_id (known or not)."""
    per_product = product_revenue(items).join(
        products.select("product_id", "product_category_id", "product_name"), "product_id")
    ranked = top_k_per_group(per_product, ["product_category_id"], k,
                             [F.col("revenue").desc(), "product_id"])
    return ranked.select("product_category_id", "product_id", "product_name", "revenue", "rank")


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH per_product AS (
  SELECT p.product_category_id, p.product_id, p.product_name,
         CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue
  FROM order_items i JOIN products p ON i.order_item_product_id = p.product_id
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_category_id
                                    ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
  FROM per_product)
SELECT product_category_id, product_id, product_name, revenue, rank FROM ranked WHERE rank <= 3
"""


def top_orders_per_customer_day(orders: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """For every customer id and day, that customer's k most expensive orders of the day."""
    ranked = top_k_per_group(matched_orders(orders, items), ["order_customer_id", "order_date"], k,
                             [F.col("order_total").desc(), "order_id"])
    return ranked.select("order_customer_id", "order_date", "order_id", "order_total", "rank")


TOP_ORDERS_PER_CUSTOMER_DAY_SQL = """
WITH totals AS (
  SELECT o.order_customer_id, CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date, o.order_id,
         CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS order_total
  FROM order_items i JOIN retail_orders o ON i.order_item_order_id = o.order_id
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_customer_id, order_date
                                    ORDER BY order_total DESC, order_id) AS INTEGER) AS rank
  FROM totals)
SELECT order_customer_id, order_date, order_id, order_total, rank FROM ranked WHERE rank <= 5
"""


# Jobs over a folder of Parquet tables -------------------------------------------------------

def revenue_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return revenue_by_day(t.orders, t.items)


def revenue_day_extremes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return revenue_day_extremes(t.orders, t.items)


def cumulative_revenue_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return cumulative_revenue_by_day(t.orders, t.items)


def top_customer_days_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return top_customer_days(t.orders, t.items, t.customers)


def revenue_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return revenue_by_category(t.items, t.products, t.categories)


def revenue_by_department_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return revenue_by_department(t.items, t.products, t.categories, t.departments)


def monthly_revenue_by_department_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return monthly_revenue_by_department(t.orders, t.items, t.products, t.categories, t.departments)


def revenue_rollup_by_department_category_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return revenue_rollup_by_department_category(t.items, t.products, t.categories, t.departments)


def revenue_by_customer_state_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return revenue_by_customer_state(t.orders, t.items, t.customers)


def top_products_per_category_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return top_products_per_category(t.items, t.products)


def top_orders_per_customer_day_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return top_orders_per_customer_day(t.orders, t.items)


def revenue_by_weekday(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, orders with lines and lines per ISO day of the week (1 Monday .. 7 Sunday) of the
    order day, over matched lines; sizes weekend and weekday staffing."""
    weekday = (F.weekday("order_date") + 1).cast("int")
    return (matched_orders(orders, items)
            .groupBy(weekday.alias("weekday"))
            .agg(money_from_cents(F.sum("order_cents")).alias("revenue"),
                 F.count(F.lit(1)).alias("order_count"),
                 F.sum("line_count").alias("line_count")))


REVENUE_BY_WEEKDAY_SQL = """
SELECT CAST(isodow(CAST(substr(o.order_date, 1, 10) AS DATE)) AS INTEGER) AS weekday,
       CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT o.order_id) AS order_count, count(*) AS line_count
FROM order_items i JOIN retail_orders o ON i.order_item_order_id = o.order_id
GROUP BY 1
"""


def revenue_by_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return revenue_by_weekday(t.orders, t.items)


def department_mix_by_state(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
                            categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Each customer state's revenue split across departments (matched lines of known customers
    and fully linked products), as amounts and as the share of the state's revenue.

    Orders take their customer's state first, so lines are shuffled once, on the order id, and summed
    per (state, product), then per (state, department); the state totals come from a window over at
    most one row per department.
    """
    states = (orders.select("order_id", F.col("order_customer_id").alias("customer_id"))
              .join(customers.select("customer_id", "customer_state"), "customer_id").select("order_id", "customer_state"))
    lines = (items.select(F.col("order_item_order_id").alias("order_id"),
                          F.col("order_item_product_id").alias("product_id"), "order_item_subtotal")
             .join(states, "order_id")
             .groupBy("customer_state", "product_id")
             .agg(sum_cents("order_item_subtotal").alias("cents")))
    per_cell = (lines.join(product_departments(products, categories, departments), "product_id")
                .groupBy("customer_state", "department_id", "department_name")
                .agg(F.sum("cents").alias("cents")))
    state_total = F.sum("cents").over(Window.partitionBy("customer_state"))
    return per_cell.select("customer_state", "department_id", "department_name",
                           money_from_cents("cents").alias("revenue"),
                           (F.col("cents").cast("double") / state_total.cast("double")).alias("share"))


DEPARTMENT_MIX_BY_STATE_SQL = """
WITH cell AS (
  SELECT c.customer_state, d.department_id, d.department_name,
         sum(CAST(i.order_item_subtotal * 100 AS BIGINT)) AS cents
  FROM order_items i
  JOIN retail_orders o ON i.order_item_order_id = o.order_id
  JOIN customers c ON c.customer_id = o.order_customer_id
  JOIN products p ON p.product_id = i.order_item_product_id
  JOIN categories g ON g.category_id = p.product_category_id
  JOIN departments d ON d.department_id = g.category_department_id
  GROUP BY 1, 2, 3)
SELECT customer_state, department_id, department_name, CAST(cents / 100 AS DECIMAL(28,2)) AS revenue,
       CAST(cents AS DOUBLE) / CAST(sum(cents) OVER (PARTITION BY customer_state) AS DOUBLE) AS share
FROM cell
"""


def department_mix_by_state_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return department_mix_by_state(t.orders, t.items, t.customers, t.products, t.categories, t.departments)
