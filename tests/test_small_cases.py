"""Hand-made cases for the semantics that are easy to get wrong.

Every row here (names, addresses, orders) is made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import fraud, messages, movies, orders, quality, revenue, tokens
from cartwheel.tables import SCHEMAS

D = Decimal


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def order(i, day, customer, status="COMPLETE"):
    return (i, f"{day} 00:00:00.0", customer, status)


def line(i, order_id, product, qty, subtotal):
    return (i, order_id, product, qty, D(subtotal), D(subtotal))


def customer(i, first="Ann", last="Lee", street="1 Main St", city="Springfield", state="TX", zipcode="01234"):
    return (i, first, last, "XXXXXXXXX", "XXXXXXXXX", street, city, state, zipcode)


def test_fraud_report_credits_the_buyer_not_the_product(spark):
    # product 7 on a flagged line must not be taken for customer 7
    cust = frame(spark, "customers", [customer(1, "Buyer"), customer(7, "Bystander")])
    ords = frame(spark, "retail_orders", [order(10, "2022-01-01", 1, "SUSPECTED_FRAUD"),
                                          order(11, "2022-01-01", 7, "suspected_fraud"),
                                          order(12, "2022-01-02", 7, None)])
    items = frame(spark, "order_items", [line(1, 10, 7, 1, "10.00"), line(2, 10, 8, 3, "5.00"),
                                         line(3, 11, 9, 1, "99.00")])
    rows = fraud.fraud_top_customers(ords, items, cust).collect()
    assert [(r.customer_id, r.customer_fname, r.total, r.line_count) for r in rows] == [(1, "Buyer", D("15.00"), 2)]


def test_fraud_share_counts_orders_without_lines_and_handles_empty(spark):
    ords = frame(spark, "retail_orders", [order(1, "2022-01-01", 1, "SUSPECTED_FRAUD"), order(2, "2022-01-01", 1),
                                          order(3, "2022-01-01", 1, "SUSPECTED_FRAUD "), order(4, "2022-01-01", 1, None)])
    r = fraud.fraud_order_share(ords).first()
    assert (r.flagged_orders, r.total_orders, r.fraction, r.percent) == (1, 4, 0.25, 25.0)
    empty = fraud.fraud_order_share(ords.limit(0)).first()
    assert (empty.flagged_orders, empty.total_orders, empty.fraction, empty.percent) == (0, 0, None, None)


def test_average_item_cost_groups_by_order_not_line(spark):
    items = frame(spark, "order_items", [line(1, 100, 1, 1, "10.00"), line(2, 100, 2, 1, "30.00"),
                                         line(3, 200, 3, 1, "25.00")])
    rows = orders.average_item_cost_per_order(items).collect()
    assert [(r.order_id, r.average) for r in rows] == [(200, 25.0), (100, 20.0)]


def test_average_item_cost_exact_ties_go_to_smaller_order(spark):
    # 0.30 / 3 equals 0.10 / 1 exactly, though not as doubles
    items = frame(spark, "order_items", [line(1, 9, 1, 1, "0.10"), line(2, 9, 1, 1, "0.10"), line(3, 9, 1, 1, "0.10"),
                                         line(4, 5, 1, 1, "0.10")])
    assert [r.order_id for r in orders.average_item_cost_per_order(items).collect()] == [5, 9]


def test_volume_units_lines_and_orders(spark):
    ords = frame(spark, "retail_orders", [order(1, "2022-01-01", 1), order(2, "2022-01-01", 2)])
    items = frame(spark, "order_items", [line(1, 1, 1, 1, "10.00"), line(2, 1, 2, 1, "30.00"), line(3, 2, 3, 1, "25.00")])
    assert orders.daily_volume(ords, items, "lines").first().volume == 3
    assert orders.daily_volume(ords, items, "orders").first().volume == 2


def _volumes(spark, counts):
    return spark.createDataFrame([(f"2022-01-{i + 1:02d}", c) for i, c in enumerate(counts)],
                                 "order_date string, volume bigint").withColumn("order_date", F.to_date("order_date"))


def test_outlier_on_the_bound_counts_and_sample_deviation_is_not_used(spark):
    vols = _volumes(spark, [1, 1, 1, 1, 6])
    stats = orders.volume_stats(vols).first()
    assert stats.mean == 2.0 and stats.stddev == 2.0
    assert [r.volume for r in orders.volume_outliers(vols).collect()] == [6]


def test_zero_deviation_makes_every_day_an_outlier(spark):
    vols = _volumes(spark, [4, 4, 4])
    assert orders.volume_outliers(vols).count() == 3


def test_stats_of_no_days_are_null(spark):
    stats = orders.volume_stats(_volumes(spark, [1]).limit(0)).first()
    assert tuple(stats) == (None, None, None, None)


def test_money_sums_are_exact_under_any_partitioning(spark):
    rows = [line(i, 1, 1, 1, "0.10" if i % 2 else "0.20") for i in range(1, 1001)]
    ords = frame(spark, "retail_orders", [order(1, "2022-01-01", 1)])
    for parts in (1, 3, 7):
        items = frame(spark, "order_items", rows).repartition(parts)
        assert revenue.revenue_by_day(ords, items).first().revenue == D("150.00")


def test_orders_without_lines_stay_out_of_revenue_and_in_status_counts(spark):
    ords = frame(spark, "retail_orders", [order(1, "2022-01-01", 1), order(2, "2022-01-02", 1, "PENDING")])
    items = frame(spark, "order_items", [line(1, 1, 1, 1, "5.00"), line(2, 3, 1, 1, "7.00")])
    assert [r.order_date.isoformat() for r in revenue.revenue_by_day(ords, items).collect()] == ["2022-01-01"]
    aov = orders.average_order_value(items).first()
    assert (aov.revenue, aov.order_count, aov.average) == (D("12.00"), 2, 6.0)
    assert orders.order_count_by_status(ords).count() == 2
    assert [r.order_id for r in quality.orders_without_lines(ords, items).collect()] == [2]
    assert [r.order_item_id for r in quality.orphan_order_lines(items, ords).collect()] == [2]


def test_average_order_value_of_no_lines(spark):
    items = frame(spark, "order_items", [])
    r = orders.average_order_value(items).first()
    assert (r.revenue, r.order_count, r.average) == (D("0.00"), 0, None)


def test_customer_days_merge_orders_but_not_namesakes(spark):
    cust = frame(spark, "customers", [customer(1, "Sam", "Poe"), customer(2, "Sam", "Poe")])
    ords = frame(spark, "retail_orders", [order(1, "2022-01-01", 1), order(2, "2022-01-01", 1),
                                          order(3, "2022-01-01", 2), order(4, "2022-01-01", 99)])
    items = frame(spark, "order_items", [line(1, 1, 1, 1, "10.00"), line(2, 2, 1, 1, "15.00"),
                                         line(3, 3, 1, 1, "20.00"), line(4, 4, 1, 1, "500.00")])
    rows = revenue.top_customer_days(ords, items, cust).collect()
    assert [(r.customer_id, r.total) for r in rows] == [(1, D("25.00")), (2, D("20.00"))]


def test_most_expensive_product_keeps_ties_and_last_takes_largest_id(spark):
    prods = spark.createDataFrame([(1, 1, "a", "", D("9.99"), "u"), (2, 1, "b", "", D("9.99"), "u"),
                                   (3, 1, "c", None, D("1.00"), "u")], SCHEMAS["products"])
    assert sorted(r.product_id for r in orders.most_expensive_product(prods).collect()) == [1, 2]
    assert [r.product_id for r in orders.most_expensive_product_last(prods).collect()] == [2]
    assert orders.most_expensive_product(prods.limit(0)).count() == 0
    assert orders.most_expensive_product_last(prods.limit(0)).count() == 0


def test_tokens_keep_empty_and_trailing_fields(spark):
    lines = spark.createDataFrame([("a\t\tb\t",), ("a\t \t\t",)], "value string")
    got = {r.token: r.frequency for r in tokens.token_frequency(lines).collect()}
    assert got == {"a": 2, "": 4, "b": 1, " ": 1}


def test_message_words_split_on_ascii_white_space_only(spark):
    # made-up messages for the test
    msgs = spark.createDataFrame([("u", " Rain rain,\train x \n", 1), ("u", None, 2), (None, "Rain", 86400)],
                                 SCHEMAS["messages"])
    got = {r.word: r.frequency for r in tokens.message_word_frequency(msgs).collect()}
    assert got == {"Rain": 2, "rain,": 1, "rain x": 1}
    per_day = {(r.username, r.day.isoformat()): r.message_count for r in messages.messages_per_user_day(msgs).collect()}
    assert per_day == {("u", "1970-01-01"): 2, (None, "1970-01-02"): 1}


def test_shared_addresses_need_all_four_fields(spark):
    cust = frame(spark, "customers", [customer(3), customer(1), customer(2, zipcode=None), customer(4, city="springfield"),
                                      customer(5, street="9 Elm"), customer(6, street="9 Elm")])
    rows = sorted((r.customer_street, r.customer_count, r.customer_ids)
                  for r in quality.customers_sharing_address(cust).collect())
    assert rows == [("1 Main St", 2, [1, 3]), ("9 Elm", 2, [5, 6])]


def test_late_entered_orders_against_brute_force(spark):
    days = ["2022-01-05", "2022-01-01", "2022-01-03", "2022-01-02", "2022-01-07", "2022-01-06", "2022-01-06",
            "2022-01-04", "2022-01-09", "2022-01-08"]
    ords = frame(spark, "retail_orders", [order(10 * (i + 1), d, 1) for i, d in enumerate(days)])
    want = []
    for i, d in enumerate(days):
        earlier = max(days[:i], default=None)
        if earlier is not None and earlier > d:
            want.append((10 * (i + 1), d, earlier))
    got = sorted((r.order_id, r.order_date.isoformat(), r.latest_earlier_date.isoformat())
                 for r in orders.late_entered_orders(ords).collect())
    assert got == want


def test_genres_count_once_per_movie(spark):
    mv = spark.createDataFrame([(1, "A (1990)", ["Drama", "Drama", "Crime"]), (2, "B (1991)", None),
                                (3, "C (1992)", []), (4, "D (1993)", ["Drama", None])], SCHEMAS["movies"])
    got = {r.genre: r.movie_count for r in movies.genre_counts(mv).collect()}
    assert got == {"Drama": 2, "Crime": 1}
    ratings = spark.createDataFrame([(1, 1, 4, "1"), (2, 1, 2, None), (3, 4, 5, "2"), (3, 2, 1, "3")],
                                    SCHEMAS["ratings"])
    by_genre = {r.genre: (r.rating_count, r.mean_rating) for r in movies.ratings_by_genre(ratings, mv).collect()}
    assert by_genre == {"Drama": (3, 11 / 3), "Crime": (2, 3.0)}


def test_integrity_check_reports_all_nine_checks(spark):
    ords = frame(spark, "retail_orders", [order(1, "2022-01-01", 1, "CLOSED"), order(2, "2022-01-01", 5, None),
                                          order(3, "2022-01-01", 1, "closed")])
    items = frame(spark, "order_items", [line(1, 1, 1, 1, "1.00"), line(1, 1, 1, 1, "1.00"), line(2, 9, 2, 1, "1.00")])
    prods = spark.createDataFrame([(1, 1, "p", "", D("1.00"), "u"), (3, 7, "q", "", D("1.00"), "u")],
                                  SCHEMAS["products"])
    cats = spark.createDataFrame([(1, 1, "c"), (2, 9, "d")], SCHEMAS["categories"])
    depts = spark.createDataFrame([(1, "Home")], SCHEMAS["departments"])
    cust = frame(spark, "customers", [customer(1)])
    from cartwheel.tables import Retail
    t = Retail(depts, cats, prods, cust, ords, items)
    got = {r.check_name: r.violations for r in quality.retail_integrity_check(t).collect()}
    assert got == {"line_without_order": 1, "line_without_product": 1, "repeated_line": 1,
                   "order_without_customer": 1, "order_without_lines": 2, "order_status_null": 1,
                   "order_status_unknown": 1, "product_without_category": 1, "category_without_department": 1}


def test_command_line_runner_writes_a_job_result(spark, scratch_dir):
    import os
    import uuid

    from cartwheel.__main__ import main
    from cartwheel.session import RECOMMENDED_CONF
    from tests.helpers import data_dir

    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF if k.startswith("spark.sql.")}
    out = os.path.join(scratch_dir, f"cli-{uuid.uuid4().hex[:8]}")
    try:
        main(["orders.order_count_by_status", data_dir("sf0.001"), out])
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert spark.read.parquet(out).count() == orders.order_count_by_status_job(spark, data_dir("sf0.001")).count()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_of_the_largest_amounts_stay_exact(spark, ansi):
    from cartwheel.plans.orders import average_order_value
    largest = Decimal(10) ** (SCHEMAS["order_items"]["order_item_subtotal"].dataType.precision - 2) - Decimal("0.01")
    items = spark.createDataFrame([(i, 1, 1, 1, largest, largest) for i in range(12)], SCHEMAS["order_items"])
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert average_order_value(items).first()["revenue"] == 12 * largest
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
