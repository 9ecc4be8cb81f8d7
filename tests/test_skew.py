"""Hot keys: one order holds a third of all lines, one customer a third of all orders, one movie a
third of all ratings.  Results must still equal the reference SQL, and the plans must combine
lines per key on every task before they shuffle."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import baskets, fraud, movies, orders, quality, revenue
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

TABLES = ("departments", "categories", "products", "customers", "retail_orders", "order_items", "ratings",
          "users", "movies", "messages")


@pytest.fixture(scope="module")
def skewed(spark, scratch_dir):
    src = data_dir("sf0.01")
    out = os.path.join(scratch_dir, f"skewed-{uuid.uuid4().hex[:8]}")
    for name in TABLES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "order_items":
            hot = F.col("order_item_id") % 3 == 0
            df = df.withColumn("order_item_order_id", F.when(hot, F.lit(7)).otherwise(F.col("order_item_order_id")))
        elif name == "retail_orders":
            hot = F.col("order_id") % 3 == 0
            df = df.withColumn("order_customer_id", F.when(hot, F.lit(11)).otherwise(F.col("order_customer_id")))
        elif name == "ratings":
            df = df.withColumn("movie_id", F.when(F.col("user_id") % 3 == 0, F.lit(5)).otherwise(F.col("movie_id")))
        df.write.parquet(f"{out}/{name}.parquet")
    return out


CASES = [
    (revenue, "revenue_by_day"), (revenue, "top_customer_days"), (revenue, "revenue_by_customer_state"),
    (revenue, "top_orders_per_customer_day"), (revenue, "monthly_revenue_by_department"),
    (orders, "customer_lifetime_spend"), (orders, "average_item_cost_per_order"), (orders, "order_value_buckets"),
    (orders, "daily_volume_outliers"), (fraud, "fraud_top_customers"), (quality, "retail_integrity_check"),
    (quality, "orphan_order_lines"), (movies, "movie_rating_summary"), (movies, "user_rating_activity"),
    (baskets, "product_pair_affinity"),
]


@pytest.mark.parametrize("mod,name", CASES, ids=[c[1] for c in CASES])
def test_hot_keys_keep_results_exact(spark, skewed, mod, name):
    got = rows_of_spark(getattr(mod, f"{name}_job")(spark, skewed))
    want = rows_of_duck(duck(skewed), getattr(mod, f"{name.upper()}_SQL"))
    assert_same_rows(got, want)


def test_order_lines_combine_before_the_shuffle(spark):
    folder = data_dir("sf0.001")
    for job in (revenue.revenue_by_day_job, revenue.top_customer_days_job, fraud.fraud_top_customers_job,
                revenue.revenue_by_category_job, movies.movie_rating_summary_job):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "partial_sum" in plan
