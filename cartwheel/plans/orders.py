"""Order-level analytics: order values, statuses, daily volume statistics and outliers,
customer lifetime figures and orders entered out of date order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_from_cents, order_day, order_month, ratio, to_cents
from cartwheel.operators.bands import outside_band
from cartwheel.operators.ranking import top_k
from cartwheel.plans.common import matched_orders, order_days, order_totals, product_totals
from cartwheel.tables import Retail

# Statuses the shop's order system writes; anything else is a data-entry variant.
KNOWN_STATUSES = ("COMPLETE", "CLOSED", "PENDING_PAYMENT", "PROCESSING", "PENDING", "ON_HOLD",
                  "PAYMENT_REVIEW", "CANCELED", "SUSPECTED_FRAUD")


# Order values -------------------------------------------------------------------------------

def average_order_value(items: DataFrame) -> DataFrame:
    """Revenue over the number of distinct orders that have lines, from the lines alone.

    Lines are first reduced to one row per order id, so the distinct count is a plain count and
    the global aggregate reads one row per order.
    """
    per_order = order_totals(items)
    agg = per_order.agg(F.coalesce(money_from_cents(F.sum("order_cents")), F.lit(0).cast("decimal(28,2)")).alias("revenue"),
                        F.count(F.lit(1)).alias("order_count"))
    return agg.select("revenue", "order_count", ratio("revenue", "order_count").alias("average"))


AVERAGE_ORDER_VALUE_SQL = """
SELECT CAST(coalesce(sum(order_item_subtotal), 0) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT order_item_order_id) AS order_count,
       CAST(coalesce(sum(order_item_subtotal), 0) AS DOUBLE)
         / nullif(count(DISTINCT order_item_order_id), 0) AS average
FROM order_items
"""


def average_item_cost_per_order(items: DataFrame, k: int | None = 20) -> DataFrame:
    """The k orders whose lines have the highest mean subtotal (not weighted by quantity).

    Ranking uses the exact decimal quotient sum/count; the reported average is a double.
    """
    per_order = order_totals(items)
    exact_mean = F.col("order_cents").cast("decimal(20,0)") / F.col("line_count").cast("decimal(20,0)")  # to 18 decimals
    ranked = per_order.select("order_id", exact_mean.alias("_mean"),
                              ratio("order_total", "line_count").alias("average"))
    return top_k(ranked, k, [F.col("_mean").desc(), "order_id"]).select("order_id", "average")


AVERAGE_ITEM_COST_PER_ORDER_SQL = """
SELECT order_item_order_id AS order_id,
       CAST(CAST(sum(order_item_subtotal) AS DECIMAL(28,2)) AS DOUBLE) / count(*) AS average
FROM order_items
GROUP BY order_item_order_id
ORDER BY CAST(sum(order_item_subtotal) AS DECIMAL(38,2)) / CAST(count(*) AS DECIMAL(38,0)) DESC, order_id
LIMIT 20
"""


def most_expensive_product(products: DataFrame) -> DataFrame:
    """Every product at the highest catalogue price, all ties kept.

    The maximum is a scalar subquery evaluated once and used as a constant filter, which the
    Parquet reader can also use to skip row groups.
    """
    top_price = products.agg(F.max("product_price")).scalar()
    return (products.where(F.col("product_price") == top_price)
            .select("product_id", "product_name", "product_price"))


MOST_EXPENSIVE_PRODUCT_SQL = """
SELECT product_id, product_name, product_price
FROM products WHERE product_price = (SELECT max(product_price) FROM products)
"""


def most_expensive_product_last(products: DataFrame) -> DataFrame:
    """The single most expensive product; a price tie goes to the largest product id."""
    return top_k(products.select("product_id", "product_name", "product_price"), 1,
                 [F.col("product_price").desc(), F.col("product_id").desc()])


MOST_EXPENSIVE_PRODUCT_LAST_SQL = """
SELECT product_id, product_name, product_price
FROM products WHERE product_price IS NOT NULL
ORDER BY product_price DESC, product_id DESC LIMIT 1
"""


def order_value_buckets(orders: DataFrame, items: DataFrame, width: str = "50.00") -> DataFrame:
    """Orders with lines and their revenue in bands of ``width`` of the order total."""
    w = F.lit(width).cast("decimal(28,2)")
    totals = order_totals(items).join(orders.select("order_id"), "order_id", "left_semi")
    bucket = (F.floor(F.col("order_total") / w) * w).cast("decimal(28,2)")
    return (totals.groupBy(bucket.alias("bucket_low"))
            .agg(F.count(F.lit(1)).alias("order_count"), money_from_cents(F.sum("order_cents")).alias("revenue")))


ORDER_VALUE_BUCKETS_SQL = """
WITH totals AS (
  SELECT i.order_item_order_id AS order_id, sum(i.order_item_subtotal) AS total
  FROM order_items i WHERE i.order_item_order_id IN (SELECT order_id FROM retail_orders)
  GROUP BY 1)
SELECT CAST(floor(total / 50) * 50 AS DECIMAL(28,2)) AS bucket_low, count(*) AS order_count,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue
FROM totals GROUP BY 1
"""


# Statuses -------------------------------------------------------------------------------------

def order_count_by_status(orders: DataFrame) -> DataFrame:
    """Orders per status exactly as stored (case and blanks kept; nulls form one row)."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))


ORDER_COUNT_BY_STATUS_SQL = """
SELECT order_status, count(*) AS order_count FROM retail_orders GROUP BY order_status
"""


def status_by_month(orders: DataFrame) -> DataFrame:
    """Orders per month (yyyy-MM) and status as stored."""
    return (orders.groupBy(order_month("order_date").alias("month"), "order_status")
            .agg(F.count(F.lit(1)).alias("order_count")))


STATUS_BY_MONTH_SQL = """
SELECT substr(order_date, 1, 7) AS month, order_status, count(*) AS order_count
FROM retail_orders GROUP BY 1, 2
"""


# Daily volume -------------------------------------------------------------------------------

def daily_volume(orders: DataFrame, items: DataFrame, unit: str = "lines") -> DataFrame:
    """One row per day with matched lines: order_date and volume.

    ``unit="lines"`` counts matched order-line rows; ``unit="orders"`` counts distinct orders
    that have lines.  Days without lines are absent, not zero.
    """
    if unit not in ("lines", "orders"):
        raise ValueError("unit must be 'lines' or 'orders'")
    measure = F.sum("line_count") if unit == "lines" else F.count(F.lit(1))
    return matched_orders(orders, items).groupBy("order_date").agg(measure.alias("volume"))


def busiest_days(orders: DataFrame, items: DataFrame, unit: str = "lines", k: int = 5) -> DataFrame:
    """The k days with the greatest volume; earlier day first on ties."""
    return top_k(daily_volume(orders, items, unit), k, [F.col("volume").desc(), "order_date"])


BUSIEST_DAYS_SQL = """
SELECT CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date, count(*) AS volume
FROM order_items i JOIN retail_orders o ON i.order_item_order_id = o.order_id
GROUP BY 1 ORDER BY volume DESC, order_date LIMIT 5
"""

BUSIEST_DAYS_BY_ORDERS_SQL = """
SELECT CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date, count(DISTINCT o.order_id) AS volume
FROM order_items i JOIN retail_orders o ON i.order_item_order_id = o.order_id
GROUP BY 1 ORDER BY volume DESC, order_date LIMIT 5
"""


def volume_stats(volumes: DataFrame) -> DataFrame:
    """Mean, population standard deviation, min and max of a ``volume`` column, one row.

    The deviation comes from exact integer moments: n, the sum and the sum of squares are exact
    decimals, and sqrt((n*S2 - S1^2) / n^2) rounds only at the end, so the result does not depend
    on row order or partitioning.  All four are null when there are no rows.
    """
    dec = "decimal(38,0)"
    m = volumes.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.col("volume").cast(dec)).alias("s1"),
                    F.sum(F.col("volume").cast(dec) * F.col("volume").cast(dec)).alias("s2"),
                    F.min("volume").alias("min_volume"),
                    F.max("volume").alias("max_volume"))
    n = F.col("n")
    numerator = n.cast(dec) * F.col("s2") - F.col("s1") * F.col("s1")
    return m.select(
        ratio("s1", "n").alias("mean"),
        F.sqrt(ratio(numerator, n.cast("double") * n.cast("double"))).alias("stddev"),
        F.col("min_volume").cast("bigint").alias("min_volume"),
        F.col("max_volume").cast("bigint").alias("max_volume"))


def daily_volume_stats(orders: DataFrame, items: DataFrame, unit: str = "lines") -> DataFrame:
    """Statistics of the daily volume over the days that have lines."""
    return volume_stats(daily_volume(orders, items, unit))


DAILY_VOLUME_STATS_SQL = """
WITH v AS (
  SELECT CAST(substr(o.order_date, 1, 10) AS DATE) AS d, count(*) AS volume
  FROM order_items i JOIN retail_orders o ON i.order_item_order_id = o.order_id GROUP BY 1),
m AS (
  SELECT count(*) AS n, CAST(sum(volume) AS HUGEINT) AS s1, CAST(sum(volume * volume) AS HUGEINT) AS s2,
         min(volume) AS mn, max(volume) AS mx FROM v)
SELECT CAST(s1 AS DOUBLE) / nullif(n, 0) AS mean,
       sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / nullif(CAST(n AS DOUBLE) * CAST(n AS DOUBLE), 0)) AS stddev,
       mn AS min_volume, mx AS max_volume
FROM m
"""

# Days at least z deviations from the mean: a margin of 1e-9 keeps a day lying on a bound.
OUTLIER_MARGIN = 1e-9


def volume_outliers(volumes: DataFrame, z: float = 2.0) -> DataFrame:
    """Rows whose volume is at least ``z`` population deviations from the mean, either side.

    The bounds are scalar subqueries over the statistics row.  With a zero deviation every row
    lies on both bounds and qualifies.
    """
    stats = volume_stats(volumes)
    high = stats.select(F.col("mean") + F.lit(z) * F.col("stddev")).scalar()
    low = stats.select(F.col("mean") - F.lit(z) * F.col("stddev")).scalar()
    return outside_band(volumes, "volume", low, high, OUTLIER_MARGIN)


def daily_volume_outliers(orders: DataFrame, items: DataFrame, unit: str = "lines", z: float = 2.0) -> DataFrame:
    """Days whose volume lies at least ``z`` deviations from the daily mean; all of them."""
    return volume_outliers(daily_volume(orders, items, unit), z).select("order_date", "volume")


DAILY_VOLUME_OUTLIERS_SQL = """
WITH v AS (
  SELECT CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date, count(*) AS volume
  FROM order_items i JOIN retail_orders o ON i.order_item_order_id = o.order_id GROUP BY 1),
m AS (
  SELECT count(*) AS n, CAST(sum(volume) AS HUGEINT) AS s1, CAST(sum(volume * volume) AS HUGEINT) AS s2 FROM v),
s AS (
  SELECT CAST(s1 AS DOUBLE) / n AS mean,
         sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE))) AS sd FROM m)
SELECT v.order_date, v.volume FROM v, s
WHERE v.volume >= s.mean + 2 * s.sd - 1e-9 OR v.volume <= s.mean - 2 * s.sd + 1e-9
"""


def daily_volume_report(volumes: DataFrame, z: float = 2.0) -> DataFrame:
    """The report lines: 'mean<TAB>m', 'stddev<TAB>s' (six decimals), then 'yyyy-MM-dd<TAB>volume'
    for every outlier day in date order.  Columns line_no (from 1) and line.

    ``volumes`` is one row per day (order_date, volume); the outlier window orders at most one
    row per calendar day.
    """
    stats = volume_stats(volumes)
    head = stats.select(
        F.inline(F.array(
            F.struct(F.lit(1).alias("line_no"), F.concat(F.lit("mean\t"), F.format_string("%.6f", "mean")).alias("line")),
            F.struct(F.lit(2).alias("line_no"), F.concat(F.lit("stddev\t"), F.format_string("%.6f", "stddev")).alias("line")),
        ))).where(F.col("line").isNotNull())
    outliers = volume_outliers(volumes, z)
    w = Window.orderBy("order_date")
    days = outliers.select(
        (F.row_number().over(w) + F.lit(2)).cast("int").alias("line_no"),
        F.concat(F.date_format("order_date", "yyyy-MM-dd"), F.lit("\t"), F.col("volume").cast("string")).alias("line"))
    return head.unionByName(days)


DAILY_VOLUME_REPORT_SQL = """
WITH v AS (
  SELECT CAST(substr(o.order_date, 1, 10) AS DATE) AS order_date, count(*) AS volume
  FROM order_items i JOIN retail_orders o ON i.order_item_order_id = o.order_id GROUP BY 1),
m AS (
  SELECT count(*) AS n, CAST(sum(volume) AS HUGEINT) AS s1, CAST(sum(volume * volume) AS HUGEINT) AS s2 FROM v),
s AS (
  SELECT CAST(s1 AS DOUBLE) / n AS mean,
         sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / (CAST(n AS DOUBLE) * CAST(n AS DOUBLE))) AS sd FROM m WHERE n > 0),
o AS (
  SELECT v.order_date, v.volume FROM v, s
  WHERE v.volume >= s.mean + 2 * s.sd - 1e-9 OR v.volume <= s.mean - 2 * s.sd + 1e-9)
SELECT 1 AS line_no, 'mean' || chr(9) || printf('%.6f', mean) AS line FROM s
UNION ALL
SELECT 2, 'stddev' || chr(9) || printf('%.6f', sd) FROM s
UNION ALL
SELECT CAST(2 + row_number() OVER (ORDER BY order_date) AS INTEGER),
       strftime(order_date, '%Y-%m-%d') || chr(9) || CAST(volume AS VARCHAR) FROM o
"""


def save_report(lines: DataFrame, path: str) -> None:
    """Write report lines as a text folder in ``line_no`` order.

    A sort before the write range-partitions the lines, and part files are numbered in range
    order, so reading the folder's files in name order gives the lines in order.
    """
    lines.orderBy("line_no").select("line").write.mode("errorifexists").text(path)


# Customers ----------------------------------------------------------------------------------

def repeat_customer_share(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Buyers with at least one order that has lines, those with two or more, and the share."""
    line_orders = items.select(F.col("order_item_order_id").alias("order_id")).distinct()
    counting = orders.select("order_id", "order_customer_id").join(line_orders, "order_id", "left_semi")
    per_customer = counting.groupBy("order_customer_id").agg(F.count(F.lit(1)).alias("orders"))
    agg = per_customer.agg(F.count(F.lit(1)).alias("buyers"),
                           F.count_if(F.col("orders") >= 2).alias("repeat_buyers"))
    return agg.select("buyers", "repeat_buyers", ratio("repeat_buyers", "buyers").alias("share"))


REPEAT_CUSTOMER_SHARE_SQL = """
WITH per_customer AS (
  SELECT o.order_customer_id, count(*) AS n FROM retail_orders o
  WHERE o.order_id IN (SELECT order_item_order_id FROM order_items)
  GROUP BY 1)
SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / nullif(count(*), 0) AS share
FROM per_customer
"""


def customer_lifetime_spend(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: orders (any status, with or without lines), lines, spend, first and last day.

    Lines are summed per order and left-joined to the orders, then summed per customer, and the
    customer table is left-joined last so that customers without orders stay with zeros.
    """
    per_order = order_days(orders).join(order_totals(items), "order_id", "left")
    per_customer = (per_order.groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.count(F.lit(1)).alias("order_count"),
                         F.sum("line_count").alias("line_count"),
                         money_from_cents(F.sum("order_cents")).alias("total_spend"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date")))
    zero = F.lit(0).cast("decimal(28,2)")
    return (customers.select("customer_id").join(per_customer, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
                    F.coalesce("line_count", F.lit(0).cast("bigint")).alias("line_count"),
                    F.coalesce("total_spend", zero).alias("total_spend"),
                    "first_order_date", "last_order_date"))


CUSTOMER_LIFETIME_SPEND_SQL = """
WITH per_order AS (
  SELECT o.order_id, o.order_customer_id, CAST(substr(o.order_date, 1, 10) AS DATE) AS d,
         (SELECT count(*) FROM order_items i WHERE i.order_item_order_id = o.order_id) AS lines,
         (SELECT sum(i.order_item_subtotal) FROM order_items i WHERE i.order_item_order_id = o.order_id) AS spend
  FROM retail_orders o)
SELECT c.customer_id, count(p.order_id) AS order_count,
       CAST(coalesce(sum(p.lines), 0) AS BIGINT) AS line_count,
       CAST(coalesce(sum(p.spend), 0) AS DECIMAL(28,2)) AS total_spend,
       min(p.d) AS first_order_date, max(p.d) AS last_order_date
FROM customers c LEFT JOIN per_order p ON p.order_customer_id = c.customer_id
GROUP BY c.customer_id
"""


def product_sales_summary(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, lines and distinct orders per product id in the lines, with its name."""
    return (product_totals(items)
            .join(products.select("product_id", "product_name"), "product_id", "left")
            .select("product_id", "product_name", "units", "revenue", "line_count", "order_count"))


PRODUCT_SALES_SUMMARY_SQL = """
SELECT i.order_item_product_id AS product_id, p.product_name,
       CAST(sum(i.order_item_quantity) AS BIGINT) AS units,
       CAST(sum(i.order_item_subtotal) AS DECIMAL(28,2)) AS revenue,
       count(*) AS line_count, count(DISTINCT i.order_item_order_id) AS order_count
FROM order_items i LEFT JOIN products p ON i.order_item_product_id = p.product_id
GROUP BY 1, 2
"""


# Orders entered out of date order --------------------------------------------------------------

def late_entered_orders(orders: DataFrame) -> DataFrame:
    """Orders entered after orders of later days: some smaller order id has a strictly later day.

    Works from the per-day table (one row per calendar day, so its size is bounded by the calendar,
    not by the data): ``first_id`` is the smallest order id of each day.

    * An order (id i, day d) is late when some later day's ``first_id`` is below i: an equi-join on
      the day against the per-day suffix minimum of ``first_id``.
    * Its latest earlier day is the latest day whose ``first_id`` is below i.  The per-day table,
      sorted by ``first_id``, cuts the id line into intervals, each carrying the running maximum
      day; a late order falls in exactly one interval.  The lookup is an equi-join on a coarse id
      bucket (intervals are listed under every bucket they touch, about two rows per day) followed
      by the interval test, so it never compares an order with every day.

    Both per-day tables are broadcast, since the calendar bounds them; the orders are not shuffled.
    """
    days = orders.select("order_id", order_day("order_date").alias("order_date"))
    first = days.groupBy("order_date").agg(F.min("order_id").alias("first_id"))

    later = Window.orderBy(F.col("order_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_first = first.select("order_date", F.min("first_id").over(later).alias("later_first_id"))
    late = (days.join(F.broadcast(later_first), "order_date")
            .where(F.col("order_id") > F.col("later_first_id"))
            .select("order_id", "order_date"))

    by_id = Window.orderBy("first_id")
    intervals = first.select(
        F.col("first_id").alias("lo"),
        F.lead("first_id").over(by_id).alias("hi"),
        F.max("order_date").over(by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("latest_earlier_date"))
    bounds = first.agg(F.min("first_id").alias("lo"), F.max("first_id").alias("hi"), F.count(F.lit(1)).alias("n"))
    width = bounds.select(F.greatest(F.lit(1), F.floor((F.col("hi") - F.col("lo")) / F.col("n")) + 1)).scalar()
    last_bucket = bounds.select(F.floor(F.col("hi") / width)).scalar()

    buckets = intervals.select(
        "lo", "hi", "latest_earlier_date",
        F.explode(F.sequence(F.floor(F.col("lo") / width),
                             F.floor(F.coalesce(F.col("hi"), F.col("lo")) / width))).alias("bucket"))
    probe = late.withColumn("bucket", F.least(F.floor(F.col("order_id") / width), last_bucket))
    return (probe.join(F.broadcast(buckets), "bucket")
            .where((F.col("order_id") > F.col("lo")) & (F.col("hi").isNull() | (F.col("order_id") <= F.col("hi"))))
            .select("order_id", "order_date", "latest_earlier_date"))


LATE_ENTERED_ORDERS_SQL = """
WITH d AS (SELECT order_id, CAST(substr(order_date, 1, 10) AS DATE) AS order_date FROM retail_orders),
r AS (SELECT order_id, order_date,
             max(order_date) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS latest_earlier_date
      FROM d)
SELECT order_id, order_date, latest_earlier_date FROM r WHERE latest_earlier_date > order_date
"""


# Jobs over a folder of Parquet tables -------------------------------------------------------

def average_order_value_job(spark: SparkSession, folder: str) -> DataFrame:
    return average_order_value(Retail.load(spark, folder).items)


def average_item_cost_per_order_job(spark: SparkSession, folder: str) -> DataFrame:
    return average_item_cost_per_order(Retail.load(spark, folder).items)


def most_expensive_product_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_expensive_product(Retail.load(spark, folder).products)


def most_expensive_product_last_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_expensive_product_last(Retail.load(spark, folder).products)


def order_value_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return order_value_buckets(t.orders, t.items)


def order_count_by_status_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_count_by_status(Retail.load(spark, folder).orders)


def status_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return status_by_month(Retail.load(spark, folder).orders)


def busiest_days_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return busiest_days(t.orders, t.items, "lines")


def busiest_days_by_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return busiest_days(t.orders, t.items, "orders")


def daily_volume_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return daily_volume_stats(t.orders, t.items)


def daily_volume_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return daily_volume_outliers(t.orders, t.items)


def daily_volume_report_to(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Compute the daily line report, save it as a text folder at ``out_path``, return its lines.

    The per-day volumes (one row per day) are checkpointed to the shared checkpoint folder, so the
    statistics, the outlier filter and the write read them instead of re-joining the tables.
    """
    t = Retail.load(spark, folder)
    volumes = daily_volume(t.orders, t.items, "lines").checkpoint(eager=True)
    lines = daily_volume_report(volumes)
    save_report(lines, out_path)
    return lines


def daily_volume_report_job(spark: SparkSession, folder: str) -> DataFrame:
    from cartwheel.session import work_dir
    return daily_volume_report_to(spark, folder, work_dir(spark, "daily_volume_report"))


def repeat_customer_share_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return repeat_customer_share(t.orders, t.items)


def customer_lifetime_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return customer_lifetime_spend(t.customers, t.orders, t.items)


def product_sales_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return product_sales_summary(t.items, t.products)


def late_entered_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_entered_orders(Retail.load(spark, folder).orders)


# Discounts and cohorts ------------------------------------------------------------------------

def discounted_order_lines(items: DataFrame) -> DataFrame:
    """Per product id in the lines: lines, discounted lines (subtotal differs from quantity times
    the line's unit price) and the exact discount given, the list value minus the subtotal."""
    cents = (F.col("order_item_quantity").cast("bigint") * to_cents("order_item_product_price")
             - to_cents("order_item_subtotal"))
    return (items.groupBy(F.col("order_item_product_id").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(cents != 0).alias("discounted_lines"),
                 money_from_cents(F.sum(cents.cast("decimal(20,0)"))).alias("discount")))


DISCOUNTED_ORDER_LINES_SQL = """
SELECT order_item_product_id AS product_id, count(*) AS line_count,
       count(*) FILTER (WHERE order_item_subtotal <> order_item_quantity * order_item_product_price)
         AS discounted_lines,
       CAST(sum(order_item_quantity * order_item_product_price - order_item_subtotal) AS DECIMAL(28,2)) AS discount
FROM order_items GROUP BY 1
"""


def monthly_buyer_cohorts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Buyers grouped by the month of their first order with lines (cohort), and how many of each
    cohort bought in every later month: cohort_month, month, buyers, cohort_size and share.

    Each customer's active months are collected into a set (bounded by the calendar, and combined
    on every task before the shuffle); its smallest element is the cohort.  Cohort sizes come from
    a window over the cohort's cells, at most one row per month.
    """
    months = (matched_orders(orders, items)
              .groupBy("order_customer_id")
              .agg(F.collect_set(F.date_format("order_date", "yyyy-MM")).alias("months")))
    cells = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
             .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("buyers")))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("buyers"))).over(
        Window.partitionBy("cohort_month"))
    return (cells.withColumn("cohort_size", size)
            .select("cohort_month", "month", "buyers", "cohort_size",
                    ratio("buyers", "cohort_size").alias("share")))


MONTHLY_BUYER_COHORTS_SQL = """
WITH activity AS (
  SELECT DISTINCT o.order_customer_id AS c, substr(o.order_date, 1, 7) AS month
  FROM retail_orders o WHERE o.order_id IN (SELECT order_item_order_id FROM order_items)),
first AS (SELECT c, min(month) AS cohort_month FROM activity GROUP BY c),
cells AS (SELECT f.cohort_month, a.month, count(*) AS buyers FROM activity a JOIN first f ON a.c = f.c GROUP BY 1, 2)
SELECT x.cohort_month, x.month, x.buyers, s.buyers AS cohort_size,
       CAST(x.buyers AS DOUBLE) / s.buyers AS share
FROM cells x JOIN cells s ON s.cohort_month = x.cohort_month AND s.month = s.cohort_month
"""


def discounted_order_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return discounted_order_lines(Retail.load(spark, folder).items)


def monthly_buyer_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return monthly_buyer_cohorts(t.orders, t.items)


def product_price_drift(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id in the lines: its catalogue price (null when the product is unknown), the
    lines, the lines whose unit price differs from the catalogue price, and the lowest and highest
    unit price seen on a line.  Lines are aggregated per (product, unit price) first, so the join
    with the catalogue carries one row per price a product was sold at."""
    per_price = (items.groupBy(F.col("order_item_product_id").alias("product_id"),
                               F.col("order_item_product_price").alias("price"))
                 .agg(F.count(F.lit(1)).alias("lines")))
    joined = per_price.join(products.select("product_id", "product_price"), "product_id", "left")
    return (joined.groupBy("product_id")
            .agg(F.first("product_price").alias("catalogue_price"),
                 F.sum("lines").alias("line_count"),
                 F.coalesce(F.sum(F.when(F.col("price") != F.col("product_price"), F.col("lines"))),
                            F.lit(0)).cast("bigint").alias("off_price_lines"),
                 F.min("price").alias("min_line_price"),
                 F.max("price").alias("max_line_price")))


PRODUCT_PRICE_DRIFT_SQL = """
SELECT i.order_item_product_id AS product_id, any_value(p.product_price) AS catalogue_price,
       count(*) AS line_count,
       count(*) FILTER (WHERE i.order_item_product_price <> p.product_price) AS off_price_lines,
       min(i.order_item_product_price) AS min_line_price, max(i.order_item_product_price) AS max_line_price
FROM order_items i LEFT JOIN products p ON p.product_id = i.order_item_product_id
GROUP BY 1
"""


def product_price_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return product_price_drift(t.items, t.products)


def lapsed_customers(customers: DataFrame, orders: DataFrame, items: DataFrame, days: int = 90) -> DataFrame:
    """Known customers whose last order with lines is more than ``days`` days before the latest
    order day with lines in the data, with that last day, the gap, their orders with lines and
    their spend: a win-back mailing list.

    Per-customer figures come from one aggregate over the orders that have lines; they are kept in
    the checkpoint folder, and the latest day is the maximum of theirs.
    """
    per_customer = (matched_orders(orders, items).groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.max("order_date").alias("last_order_date"),
                         F.count(F.lit(1)).alias("order_count"),
                         money_from_cents(F.sum("order_cents")).alias("total_spend"))
                    .checkpoint())
    latest = per_customer.agg(F.max("last_order_date")).scalar()
    gap = F.datediff(latest, F.col("last_order_date"))
    return (per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")
            .where(gap > days)
            .select("customer_id", "last_order_date", gap.alias("days_since"), "order_count", "total_spend"))


LAPSED_CUSTOMERS_SQL = """
WITH m AS (
  SELECT o.order_customer_id AS customer_id, CAST(substr(o.order_date, 1, 10) AS DATE) AS d, o.order_id,
         sum(i.order_item_subtotal) AS total
  FROM retail_orders o JOIN order_items i ON i.order_item_order_id = o.order_id
  GROUP BY 1, 2, 3),
latest AS (SELECT max(d) AS d FROM m),
per_customer AS (
  SELECT customer_id, max(d) AS last_order_date, count(*) AS order_count,
         CAST(sum(total) AS DECIMAL(28,2)) AS total_spend
  FROM m GROUP BY 1)
SELECT p.customer_id, p.last_order_date, CAST(date_diff('day', p.last_order_date, l.d) AS INTEGER) AS days_since,
       p.order_count, p.total_spend
FROM per_customer p, latest l
WHERE p.customer_id IN (SELECT customer_id FROM customers) AND date_diff('day', p.last_order_date, l.d) > 90
"""


def lapsed_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return lapsed_customers(t.customers, t.orders, t.items)
