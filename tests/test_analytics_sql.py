"""Every analytics job equals its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from cartwheel.plans import fraud, messages, movies, orders, quality, revenue, tokens
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

MODULES = (revenue, orders, fraud, quality, tokens, messages, movies)

# Jobs that write files are checked in their own tests.
WRITERS = {"daily_volume_report", "dedupe_order_lines", "customer_field_frequency"}


def _cases():
    for mod in MODULES:
        for const in sorted(vars(mod)):
            if const.endswith("_SQL"):
                name = const[:-4].lower()
                if name not in WRITERS:
                    yield pytest.param(mod, name, getattr(mod, const), id=name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name,sql", list(_cases()))
def test_job_equals_reference_sql(spark, mod, name, sql, scale):
    folder = data_dir(scale)
    got = rows_of_spark(getattr(mod, f"{name}_job")(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert_same_rows(got, want)


def test_ordered_outputs_follow_their_order(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    for job, sql in [(revenue.revenue_by_day_job, revenue.REVENUE_BY_DAY_SQL),
                     (revenue.revenue_by_category_job, revenue.REVENUE_BY_CATEGORY_SQL),
                     (revenue.top_customer_days_job, revenue.TOP_CUSTOMER_DAYS_SQL),
                     (fraud.fraud_top_customers_job, fraud.FRAUD_TOP_CUSTOMERS_SQL),
                     (orders.busiest_days_job, orders.BUSIEST_DAYS_SQL)]:
        assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(con, sql), ordered=True)
