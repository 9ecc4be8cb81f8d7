"""Tables that reports read instead of joining the shop's tables themselves: wide sales by month, and orders
and lines stored side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_from_cents, order_day, order_month, sum_cents
from cartwheel.session import work_dir
from cartwheel.sources.catalog import create_database, quote_ident
from cartwheel.tables import Retail


def wide_sales(t: Retail) -> DataFrame:
    """Every order line with what is known of its order, customer, product, category and department.

    No line drops out: behind a broken link all columns are null, but the id that leads nowhere is kept.  Orders meet
    their customers before the lines, so the lines, the largest table, are shuffled once, by order.
    """
    buyers = t.customers.select(F.col("customer_id").alias("buyer"), "customer_city", "customer_state")
    orders = (t.orders.select("order_id", order_day("order_date").alias("order_day"), order_month("order_date").alias("month"), "order_status", F.col("order_customer_id").alias("customer_id"))
              .join(buyers, F.col("customer_id") == F.col("buyer"), "left").drop("buyer"))
    categories = (t.categories.select(F.col("category_id").alias("category"), "category_name", F.col("category_department_id").alias("department_id"))
                  .join(t.departments, "department_id", "left"))
    products = (t.products.select("product_id", "product_name", F.col("product_category_id").alias("category_id"))
                .join(categories, F.col("category_id") == F.col("category"), "left"))
    lines = t.items.select("order_item_id", F.col("order_item_order_id").alias("order_id"), F.col("order_item_product_id").alias("product_id"),
                           F.col("order_item_quantity").alias("quantity"), F.col("order_item_subtotal").alias("subtotal"))
    return (lines.join(orders, "order_id", "left").join(products, "product_id", "left")
            .select("order_item_id", "order_id", "order_day", "month", "order_status", "customer_id", "customer_city", "customer_state",
                    "product_id", "product_name", "category_id", "category_name", "department_id", "department_name", "quantity", "subtotal"))


WIDE_SALES_SQL = """
SELECT i.order_item_id, i.order_item_order_id AS order_id, CAST(o.order_date[1:10] AS DATE) AS order_day, o.order_date[1:7] AS month,
       o.order_status, o.order_customer_id AS customer_id, c.customer_city, c.customer_state, i.order_item_product_id AS product_id,
       p.product_name, p.product_category_id AS category_id, g.category_name, g.category_department_id AS department_id,
       d.department_name, i.order_item_quantity AS quantity, i.order_item_subtotal AS subtotal
FROM order_items i
LEFT JOIN retail_orders o ON o.order_id = i.order_item_order_id
LEFT JOIN customers c ON c.customer_id = o.order_customer_id
LEFT JOIN products p ON p.product_id = i.order_item_product_id
LEFT JOIN categories g ON g.category_id = p.product_category_id
LEFT JOIN departments d ON d.department_id = g.category_department_id
"""


def build_sales_table(t: Retail, table: str) -> DataFrame:
    """Write ``wide_sales`` as the catalog table ``table``, replacing an earlier one, and return it.

    The table is divided by month, so a report on one month reads that month only.  Before writing, rows are gathered by
    month in partitions of even size: a busy month is written by several tasks, a quiet one as a single file.
    """
    sales = wide_sales(t)
    sales.hint("rebalance", "month").write.format("parquet").mode("overwrite").partitionBy("month").saveAsTable(table)
    return sales.sparkSession.table(table).select(sales.columns)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int) -> None:
    """Write ``df`` as the catalog table ``table`` in ``buckets`` of ``key``, replacing an earlier one.  Each bucket is one sorted file."""
    (df.repartition(buckets, key).write.format("parquet").mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(table))


def store_orders_bucketed(orders: DataFrame, items: DataFrame, database: str, buckets: int = 1024) -> None:
    """Write orders and lines as catalog tables of ``database``, both in ``buckets`` of the order id, replacing earlier ones.

    Joins of the two on the order id then read matching buckets side by side and shuffle nothing.  Choose ``buckets`` so that
    one of the lines' buckets fits a task: a few hundred megabytes.
    """
    write_bucketed(orders, f"{quote_ident(database)}.retail_orders", "order_id", buckets)
    write_bucketed(items, f"{quote_ident(database)}.order_items", "order_item_order_id", buckets)


def stored_order_totals(spark: SparkSession, database: str) -> DataFrame:
    """Every order of the bucketed tables with the number and sum of its lines; copies of lines count."""
    orders, items = (spark.table(f"{quote_ident(database)}.{name}") for name in ("retail_orders", "order_items"))
    totals = items.groupBy("order_item_order_id").agg(F.count(F.lit(1)).alias("line_count"), sum_cents("order_item_subtotal").alias("cents"))
    # both sides are large; matching buckets are merged as they lie
    return (orders.join(totals.hint("merge"), F.col("order_id") == F.col("order_item_order_id"), "left")
            .select("order_id", order_day("order_date").alias("order_day"), "order_status", F.coalesce("line_count", F.lit(0)).alias("line_count"),
                    money_from_cents(F.coalesce("cents", F.lit(0))).alias("total")))


STORED_ORDER_TOTALS_SQL = """
SELECT o.order_id, CAST(o.order_date[1:10] AS DATE) AS order_day, o.order_status, count(i.order_item_id) AS line_count,
       CAST(coalesce(sum(i.order_item_subtotal), 0) AS DECIMAL(28,2)) AS total
FROM retail_orders o LEFT JOIN order_items i ON i.order_item_order_id = o.order_id
GROUP BY o.order_id, o.order_date, o.order_status
"""


def new_database(spark: SparkSession, name: str) -> str:
    """A database of its own for one run, stored in the shared work folder."""
    path = work_dir(spark, name)
    database = path.rsplit("/", 1)[1].replace("-", "_")
    create_database(spark, database, path)
    return database


def build_sales_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return build_sales_table(Retail.load(spark, folder), f"{new_database(spark, 'sales')}.sales")


def bucketed_order_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    t, database = Retail.load(spark, folder), new_database(spark, "orders")
    store_orders_bucketed(t.orders, t.items, database, buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return stored_order_totals(spark, database)
