"""Approximate aggregates: distinct counts by HyperLogLog sketches and quantiles by a
Greenwald-Khanna summary.  Both are mergeable sketches, so they aggregate partially on every task
and merge after the shuffle; memory per group is bounded, whatever the group's size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.common import matched_orders, order_totals
from cartwheel.tables import Movies, Retail

# log2 of the number of HyperLogLog buckets.  2^14 buckets give a relative standard error near
# 0.8%, so a 5% error is six standard errors away.  While a group holds few distinct values the
# sketch keeps their hash coupons in a list, so small counts are exact rather than estimated
# from sparse registers.
DISTINCT_LG_K = 14

# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = DISTINCT_LG_K):
    """Estimated number of distinct values of ``col`` in a group, as a bigint."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint")


def approx_distinct_customers_per_day(orders: DataFrame, items: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct buying customers per day (orders with lines only)."""
    return (matched_orders(orders, items)
            .groupBy("order_date")
            .agg(approx_distinct("order_customer_id", lg_k).alias("customers")))


def approx_distinct_raters_per_movie(ratings: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct users per rated movie."""
    return ratings.groupBy("movie_id").agg(approx_distinct("user_id", lg_k).alias("raters"))


def approx_order_value_quantiles(orders: DataFrame, items: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the totals of orders that have lines.

    Each returned value is an actual order total; null when there are no such orders.
    """
    totals = order_totals(items).join(orders.select("order_id"), "order_id", "left_semi")
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    return (totals.agg(q.alias("q"))
            .select(*[F.col("q")[i].cast("decimal(28,2)").alias(name)
                      for i, name in enumerate(("q50", "q90", "q99"))]))


def approx_distinct_customers_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return approx_distinct_customers_per_day(t.orders, t.items)


def approx_distinct_raters_per_movie_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_raters_per_movie(Movies.load(spark, folder).ratings)


def approx_order_value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return approx_order_value_quantiles(t.orders, t.items)
