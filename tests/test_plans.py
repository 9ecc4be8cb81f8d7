"""Physical plans: no Python evaluation or pairwise joins in the analytics, filters and column
pruning reach the Parquet scan, top-k without a global sort."""

from __future__ import annotations

import pytest

from cartwheel.plans import fraud, messages, movies, orders, quality, revenue, tokens
from tests.helpers import data_dir

JOBS = [getattr(mod, name) for mod in (revenue, orders, fraud, quality, tokens, messages, movies)
        for name in sorted(vars(mod)) if name.endswith("_job") and not name.startswith(
            ("daily_volume_report", "dedupe_order_lines", "customer_field_frequency"))]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_pairwise_joins(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_status_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(fraud.fraud_top_customers_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,SUSPECTED_FRAUD)" in plan
    assert "ReadSchema: struct<order_item_order_id:bigint,order_item_subtotal:decimal(18,2)>" in plan


def test_top_k_takes_ordered_rows_without_a_global_sort(spark):
    plan = plan_of(revenue.top_customer_days_job(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job,schemas", [
    (revenue.revenue_by_day_job, ["struct<order_item_order_id:bigint,order_item_subtotal:decimal(18,2)>",
                                  "struct<order_id:bigint,order_date:string>"]),
    (revenue.revenue_by_category_job, ["struct<order_item_product_id:bigint,order_item_subtotal:decimal(18,2)>",
                                       "struct<product_id:bigint,product_category_id:bigint>",
                                       "struct<category_id:bigint,category_name:string>"]),
    (movies.movie_rating_summary_job, ["struct<user_id:bigint,movie_id:bigint,rating:int>",
                                       "struct<movie_id:bigint,title:string>"]),
    (orders.order_count_by_status_job, ["struct<order_status:string>"]),
], ids=["revenue_by_day", "revenue_by_category", "movie_rating_summary", "order_count_by_status"])
def test_scans_read_only_the_columns_they_need(spark, job, schemas):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    read = [line.split("ReadSchema: ")[1].strip() for line in plan.splitlines() if "ReadSchema: " in line]
    assert sorted(set(read)) == sorted(set(schemas))
