"""Data-quality jobs over the retail tables: broken references, re-delivered lines, shared
addresses, and a clean copy of the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.orders import KNOWN_STATUSES
from cartwheel.tables import Retail

ADDRESS = ("customer_street", "customer_city", "customer_state", "customer_zipcode")


def customers_sharing_address(customers: DataFrame) -> DataFrame:
    """Addresses (all four fields non-null and exactly equal) held by two or more customers,
    with the customer count and the sorted customer ids.

    Only ids travel through the shuffle; the id list of an address is built by the final
    aggregate of that address alone.
    """
    full = customers.where(F.col("customer_street").isNotNull() & F.col("customer_city").isNotNull()
                           & F.col("customer_state").isNotNull() & F.col("customer_zipcode").isNotNull())
    return (full.groupBy(*ADDRESS)
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customer_count") >= 2))


CUSTOMERS_SHARING_ADDRESS_SQL = """
SELECT customer_street, customer_city, customer_state, customer_zipcode,
       count(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM customers
WHERE customer_street IS NOT NULL AND customer_city IS NOT NULL
  AND customer_state IS NOT NULL AND customer_zipcode IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2
"""


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with no order-line rows: an anti-join on the order id against the distinct order ids
    of the lines (deduplicated map-side, so a hot order is one row per task)."""
    line_orders = items.select(F.col("order_item_order_id").alias("order_id")).distinct()
    return orders.join(line_orders, "order_id", "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT * FROM retail_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_item_order_id = o.order_id)
"""


def orphan_order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order-line rows, copies included, whose order id matches no order."""
    return items.join(orders.select(F.col("order_id").alias("order_item_order_id")),
                      "order_item_order_id", "left_anti").select(*items.columns)


ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.order_id = i.order_item_order_id)
"""


def duplicate_order_lines(items: DataFrame) -> DataFrame:
    """Order-line ids that occur in more than one row, with their number of copies."""
    return (items.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


DUPLICATE_ORDER_LINES_SQL = """
SELECT order_item_id, count(*) AS copies FROM order_items GROUP BY 1 HAVING count(*) > 1
"""


def dedupe_order_lines(items: DataFrame) -> DataFrame:
    """Every distinct order-line row once.  Copies are exact, so this is one row per line id;
    ``dropDuplicates`` on the id shuffles on that key only."""
    return items.dropDuplicates(["order_item_id"])


DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_items"


def retail_integrity_check(t: Retail) -> DataFrame:
    """One row per check with its number of offending rows; all nine rows, zeros included.

    The line/order checks share one full outer join of per-order line counts with the orders, so
    the large tables are joined once; the product, category and customer references are checked
    with anti-joins against their (much smaller) parent tables.
    """
    per_order = t.items.groupBy(F.col("order_item_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("lines"))
    orders = t.orders.select("order_id", "order_status", F.lit(True).alias("_known"))
    both = per_order.join(orders, "order_id", "full_outer")
    status = F.col("order_status")
    order_checks = both.agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("lines"))), F.lit(0)).cast("bigint")
        .alias("line_without_order"),
        F.count_if(F.col("_known") & F.col("lines").isNull()).alias("order_without_lines"),
        F.count_if(F.col("_known") & status.isNull()).alias("order_status_null"),
        F.count_if(F.col("_known") & status.isNotNull() & ~status.isin(*KNOWN_STATUSES)).alias("order_status_unknown"))
    repeated = (t.items.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("repeated_line")))
    per_product = t.items.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("lines"))
    no_product = (per_product.join(t.products.select("product_id"), "product_id", "left_anti")
                  .agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("line_without_product")))
    no_customer = (t.orders.select(F.col("order_customer_id").alias("customer_id"))
                   .join(t.customers.select("customer_id"), "customer_id", "left_anti")
                   .agg(F.count(F.lit(1)).alias("order_without_customer")))
    no_category = (t.products.select(F.col("product_category_id").alias("category_id"))
                   .join(t.categories.select("category_id"), "category_id", "left_anti")
                   .agg(F.count(F.lit(1)).alias("product_without_category")))
    no_department = (t.categories.select(F.col("category_department_id").alias("department_id"))
                     .join(t.departments.select("department_id"), "department_id", "left_anti")
                     .agg(F.count(F.lit(1)).alias("category_without_department")))

    def rows(df: DataFrame) -> DataFrame:
        cols = df.columns
        stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("violations"))
                                     for c in cols]))
        return df.select(stacked)

    out = rows(order_checks)
    for part in (repeated, no_product, no_customer, no_category, no_department):
        out = out.unionByName(rows(part))
    return out


RETAIL_INTEGRITY_CHECK_SQL = """
SELECT 'line_without_order' AS check_name,
       (SELECT count(*) FROM order_items i WHERE i.order_item_order_id NOT IN (SELECT order_id FROM retail_orders))
         AS violations
UNION ALL SELECT 'line_without_product',
       (SELECT count(*) FROM order_items i WHERE i.order_item_product_id NOT IN (SELECT product_id FROM products))
UNION ALL SELECT 'repeated_line',
       (SELECT count(*) - count(DISTINCT order_item_id) FROM order_items)
UNION ALL SELECT 'order_without_customer',
       (SELECT count(*) FROM retail_orders o WHERE o.order_customer_id NOT IN (SELECT customer_id FROM customers))
UNION ALL SELECT 'order_without_lines',
       (SELECT count(*) FROM retail_orders o WHERE o.order_id NOT IN (SELECT order_item_order_id FROM order_items))
UNION ALL SELECT 'order_status_null', (SELECT count(*) FROM retail_orders WHERE order_status IS NULL)
UNION ALL SELECT 'order_status_unknown',
       (SELECT count(*) FROM retail_orders WHERE order_status IS NOT NULL AND order_status NOT IN
          ('COMPLETE', 'CLOSED', 'PENDING_PAYMENT', 'PROCESSING', 'PENDING', 'ON_HOLD',
           'PAYMENT_REVIEW', 'CANCELED', 'SUSPECTED_FRAUD'))
UNION ALL SELECT 'product_without_category',
       (SELECT count(*) FROM products p WHERE p.product_category_id NOT IN (SELECT category_id FROM categories))
UNION ALL SELECT 'category_without_department',
       (SELECT count(*) FROM categories c WHERE c.category_department_id NOT IN (SELECT department_id FROM departments))
"""


def write_clean_order_lines(items: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Write the de-duplicated order lines as Parquet at ``path`` (registered as the external
    catalog table ``table`` when one is named) and return the written rows."""
    writer = dedupe_order_lines(items).write.mode("errorifexists").format("parquet")
    if table:
        writer.option("path", path).saveAsTable(table)
        return items.sparkSession.table(table)
    writer.save(path)
    return items.sparkSession.read.parquet(path)


# Jobs over a folder of Parquet tables -------------------------------------------------------

def customers_sharing_address_job(spark: SparkSession, folder: str) -> DataFrame:
    return customers_sharing_address(Retail.load(spark, folder).customers)


def orders_without_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return orders_without_lines(t.orders, t.items)


def orphan_order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return orphan_order_lines(t.items, t.orders)


def duplicate_order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_order_lines(Retail.load(spark, folder).items)


def dedupe_order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    from cartwheel.session import work_dir
    items = Retail.load(spark, folder).items
    path = work_dir(spark, "order_items_clean")
    return write_clean_order_lines(items, path, "order_items_clean_" + path.rsplit("-", 1)[1])


def retail_integrity_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return retail_integrity_check(Retail.load(spark, folder))
