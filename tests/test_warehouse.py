"""Forecasts, wide and bucketed tables, merges and comparisons.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import baskets, demand, fraud, movies, warehouse
from cartwheel.plans.revenue import revenue_by_day
from cartwheel.sources.compare import compare_tables, in_differing_ranges
from cartwheel.sources.versioned import VersionedTable
from cartwheel.tables import SCHEMAS, Retail
from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from tests.test_small_cases import customer, frame, line, order


def fresh(root, name):
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:8]}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_tables_equal_their_reference(spark, scale):
    folder, con = data_dir(scale), duck(data_dir(scale))
    sales = warehouse.build_sales_table_job(spark, folder)
    assert_same_rows(rows_of_spark(sales), rows_of_duck(con, warehouse.WIDE_SALES_SQL))
    totals = warehouse.bucketed_order_tables_job(spark, folder)
    assert_same_rows(rows_of_spark(totals), rows_of_duck(con, warehouse.STORED_ORDER_TOTALS_SQL))
    t = Retail.load(spark, folder)
    days = dict(revenue_by_day(t.orders, t.items).select("order_date", "revenue").collect())
    assert days == dict(sales.where("order_day is not null").groupBy("order_day").agg(F.sum("subtotal").cast("decimal(28,2)")).collect())


def test_sales_table_keeps_lines_behind_broken_links_and_is_replaced(spark):
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in SCHEMAS}
    t = Retail(empty["departments"], frame(spark, "categories", [(5, 77, "Toys")]), frame(spark, "products", [(1, 5, "Ball", None, Decimal(1), "i")]),
               empty["customers"], frame(spark, "retail_orders", [order(10, "2022-03-04", 9)]), frame(spark, "order_items", [line(1, 10, 1, 2, "3.00"), line(2, 11, 8, 1, "4.00"), line(2, 11, 8, 1, "4.00")]))
    name = f"{warehouse.new_database(spark, 'sales_test')}.sales"
    for _ in range(2):
        got = warehouse.build_sales_table(t, name)
    day = dt.date(2022, 3, 4)
    assert sorted(map(tuple, got.collect())) == [
        (1, 10, day, "2022-03", "COMPLETE", 9, None, None, 1, "Ball", 5, "Toys", 77, None, 2, Decimal("3.00")),
        *[(2, 11, *[None] * 6, 8, *[None] * 5, 1, Decimal("4.00"))] * 2]
    plan = got.where("month = '2022-03'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert got.where("month = '2022-03'").count() == 1


def test_bucketed_tables_join_without_a_shuffle(spark):
    totals = warehouse.bucketed_order_tables_job(spark, data_dir("sf0.001"))
    assert "Exchange" not in totals._jdf.queryExecution().executedPlan().toString()


def test_forecast_beats_the_mean_and_sees_no_later_order(spark):
    t = Retail.load(spark, data_dir("sf0.1"))
    got = demand.forecast_product_demand(t.orders, t.items).checkpoint()
    past = demand.weekly_units(t.orders, t.items).where("week_start < '2022-09-05'").groupBy("product_id").agg((F.sum("units") / 79).alias("mean"))
    error = lambda name: F.sqrt(F.avg((F.col("units") - F.col(name)) ** 2))
    own, baseline = got.join(past, "product_id").agg(error("forecast"), error("mean")).first()
    assert own < 0.7 * baseline
    small = Retail.load(spark, data_dir("sf0.001"))
    changed = small.orders.where("order_date < '2022-09-05'").union(frame(spark, "retail_orders", [order(-1, "2022-12-01", 1)]))
    lines = small.items.union(frame(spark, "order_items", [line(-1, -1, 365, 10_000, "1.00")]))
    forecasts = lambda df: sorted(df.select("product_id", "week_start", F.round("forecast", 9)).collect())
    assert forecasts(demand.forecast_product_demand(small.orders, small.items)) == forecasts(demand.forecast_product_demand(changed, lines))


def test_forecast_without_a_year_of_history(spark):
    orders = frame(spark, "retail_orders", [order(1, "2022-08-24", 1), order(2, "2022-09-07", 1)])
    items = frame(spark, "order_items", [line(1, 1, 7, 4, "1.00"), line(2, 2, 7, 3, "1.00"), line(3, 2, 8, 3, "1.00")])
    got = demand.forecast_product_demand(orders, items, weeks=2).orderBy("week_start").collect()
    assert [tuple(r) for r in got] == [(7, dt.date(2022, 9, 5), 3, 2.0), (7, dt.date(2022, 9, 12), 0, 2.0)]
    assert demand.forecast_product_demand(orders.limit(0), items).count() == 0


def test_similar_movies_with_a_user_who_rated_everything(spark, monkeypatch):
    monkeypatch.setattr(movies, "PAIRED_MOVIES", 7)  # so that several users' movies are dealt to blocks
    r = random.Random(3)
    rows = [(u, m, r.randint(1, 5), "1") for u in range(40) for m in range(60) if u == 0 or r.random() < 0.7]
    got = movies.similar_movies(frame(spark, "ratings", rows + rows[:50]), frame(spark, "movies", [(1, "One", [])]), k=60, min_common=5)
    score = {}
    for u, m, x, _ in rows:
        score.setdefault(u, {})[m] = x
    apart = {u: {m: x - sum(s.values()) / len(s) for m, x in s.items()} for u, s in score.items()}
    want = {}
    for a in range(60):
        for b in range(60):
            both = [(d[a], d[b]) for d in apart.values() if a in d and b in d]
            like = round(sum(x * y for x, y in both) / (sum(x * x for x, _ in both) * sum(y * y for _, y in both)) ** 0.5, 6) if a != b else 0
            if like > 0:
                want[a, b] = (like, len(both))
    assert {(x.movie_id, x.similar_movie_id): (x.similarity, x.common_raters) for x in got.collect()} == want


def test_sessions_end_after_the_gap(spark):
    times = ["100", "86500", "172901", "259301", "259301", None, "12x", "-5", ""]
    rows = [(1, i % 2, 1 + i % 5, t) for i, t in enumerate(times)] + [(2, 1, 5, "86500")]
    got = sorted(tuple(r) for r in movies.rating_sessions(frame(spark, "ratings", rows)).collect())
    assert got == [(1, 100, 86500, 2, 2, 1.5), (1, 172901, 259301, 3, 2, 4.0), (2, 86500, 86500, 1, 1, 5.0)]


def test_linked_customers_at_one_crowded_address(spark):
    people = [customer(i, street="Hot St" if i % 3 == 0 else None if i % 3 == 1 else f"{i} St") for i in range(300)]
    orders = [order(1, "2022-01-01", 3, "SUSPECTED_FRAUD"), order(2, "2022-01-01", 3, "SUSPECTED_FRAUD"), order(3, "2022-01-01", 6, "SUSPECTED_FRAUD"),
              order(4, "2022-01-01", 9, "suspected_fraud"), order(5, "2022-01-01", 4, "SUSPECTED_FRAUD"), order(6, "2022-01-01", 999, "SUSPECTED_FRAUD")]
    got = fraud.fraud_linked_customers(frame(spark, "retail_orders", orders), frame(spark, "customers", people))
    assert sorted(map(tuple, got.collect())) == [(i, 2, 3) for i in range(0, 300, 3) if i not in (3, 6)]


def test_purchase_sequences_equal_trying_every_pattern(spark):
    r, bought = random.Random(5), {}
    rows, lines = [], []
    for n in range(260):
        buyer, day = r.randint(1, 30), r.randint(1, 9)
        rows.append(order(n, f"2022-01-0{day}", buyer))
        for p in r.sample(range(1, 6), r.randint(1, 2)):
            lines.append(line(len(lines), n, p, 1, "1.00"))
            bought.setdefault(buyer, {}).setdefault(day, set()).add(p)

    def grow(pattern):
        """Supported patterns that begin with ``pattern``."""
        for basket in [frozenset(p for p in range(1, 6) if bits >> p & 1) for bits in range(2, 64, 2)]:
            longer = pattern + (basket,)
            n = sum(holds(days, longer) for days in bought.values())
            if n >= 12:
                yield longer, n
                yield from grow(longer)

    def holds(days, pattern):
        rest = iter(sorted(days))
        return all(any(s <= days[d] for d in rest) for s in pattern)

    want = {tuple(tuple(sorted(s)) for s in p): n for p, n in grow(()) if len(p) > 1}
    got = baskets.purchase_sequences(frame(spark, "retail_orders", rows), frame(spark, "order_items", lines), min_support=0.4, least=5)
    assert len(want) > 20
    assert {tuple(map(tuple, p)): n for p, n in got.collect()} == want
    assert baskets.purchase_sequences(frame(spark, "retail_orders", []), frame(spark, "order_items", lines)).count() == 0


def test_comparison_counts_rows_as_often_as_they_occur(spark, scratch_dir):
    make = lambda rows: spark.createDataFrame(rows, "id long, side string, tags array<string>")
    source = make([(1, "a", ["x"])] * 3 + [(2, None, None), (3, "é", []), (4, "same", None)])
    copy = make([(1, "a", ["x"]), (2, "", None), (3, "é", []), (4, "same", None), (4, "same", None)])
    path = fresh(scratch_dir, "differences")
    got = compare_tables({"one": (source, copy), "same": (copy, copy), "none": (source.limit(0), copy.limit(0))}, path)
    assert sorted(map(tuple, got.collect())) == [("none", 0, 0, 0, 0), ("one", 6, 5, 4, 3), ("same", 5, 5, 0, 0)]
    found = spark.read.parquet(f"{path}/one").select("side", "times", "row.id", "row.side").collect()
    assert Counter(map(tuple, found)) == Counter([("missing", 2, 1, "a"), ("missing", 1, 2, None), ("missing", 1, 3, "é"), ("extra", 1, 2, ""), ("extra", 1, 3, "é"), ("extra", 1, 4, "same")])
    with pytest.raises(ValueError, match="different columns"):
        compare_tables({"x": (source, copy.drop("tags"))}, path)


def test_a_large_comparison_takes_only_the_rows_of_differing_key_ranges(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("cartwheel.sources.compare.ROWS_PER_TASK", 10)
    make = lambda rows: spark.createDataFrame(rows, "id long, a string, b string")
    same = [(i, f"a{i}", None) for i in range(-1000, 1000)] + [(5, "twice", "")] * 2
    source = make(same + [(2001, "x", None), (2002, "1", "2"), (2003, "1", "1"), (2100, "lost", "")] + [(2200, "hot", "")] * 300 + [(None, "no key", None)] * 2)
    copy = make(same + [(2001, None, "x"), (2002, "1", "1"), (2003, "1", "2"), (2300, "new", "")] + [(2200, "hot", "")] * 299 + [(None, "no key", None)])
    left = in_differing_ranges(source, copy, 2308)
    assert [df.where("id < 1000").count() for df in left] == [0, 0]
    assert [df.where("id IS NULL").count() for df in left] == [2, 1]
    path = fresh(scratch_dir, "ranges")
    assert list(map(tuple, compare_tables({"t": (source, copy), "same": (source, source)}, path).collect())) == [("t", 2308, 2306, 6, 4), ("same", 2308, 2308, 0, 0)]
    found = spark.read.parquet(f"{path}/t").select("side", "times", "row.id", "row.a", "row.b").collect()
    assert Counter(map(tuple, found)) == Counter([
        ("missing", 1, 2001, "x", None), ("extra", 1, 2001, None, "x"), ("missing", 1, 2002, "1", "2"), ("extra", 1, 2002, "1", "1"),
        ("missing", 1, 2003, "1", "1"), ("extra", 1, 2003, "1", "2"), ("missing", 1, 2100, "lost", ""), ("extra", 1, 2300, "new", ""),
        ("missing", 1, 2200, "hot", ""), ("missing", 1, None, "no key", None)])
    # without a whole number in the first column, or with nested ones, all rows are compared
    words, lists = spark.createDataFrame([(str(i), i) for i in range(50)], "id string, n int"), spark.createDataFrame([(1, [None, "a"])] * 20, "id int, tags array<string>")
    turned = spark.createDataFrame([(1, ["a", None])] * 20, lists.schema)
    got = compare_tables({"words": (words, words.where("n > 0")), "lists": (lists, turned)}, fresh(scratch_dir, "whole")).collect()
    assert list(map(tuple, got)) == [("words", 50, 49, 1, 0), ("lists", 20, 20, 20, 20)]


def test_merges_keep_the_highest_version(spark, scratch_dir):
    schema = spark.createDataFrame([], "id long, state string, version int").schema
    table = VersionedTable(spark, fresh(scratch_dir, "merged"), schema, "id", width=10)
    rows = lambda: sorted(map(tuple, table.read().collect()))
    merge = lambda *changes: table.merge(spark.createDataFrame(list(changes), schema))
    assert rows() == []
    merge((1, "new", 0), (25, "new", 0), (-3, "new", 0))
    merge((1, None, 2), (1, None, 2), (2, "early", 2))
    merge((1, "late", 1), (2, "late", 1), (3, "first", 1))
    want = [(-3, "new", 0), (1, None, 2), (2, "early", 2), (3, "first", 1), (25, "new", 0)]
    assert rows() == want
    merge((1, "late", 1), (2, "late", 1), (3, "first", 1))
    merge()
    assert rows() == want
    # a batch that was stopped leaves files without the mark of a finished write
    stopped = f"{table.root}/batch=000000099"
    spark.createDataFrame([(1, "half", 9)], schema).write.parquet(f"{stopped}/part=0")
    assert rows() == want
    merge((1, "done", 9))
    assert rows() == [(-3, "new", 0), (1, "done", 9), *want[2:]]
    # ranges without a change are not written again
    assert not any("part=2" in path for path in map(str, os.listdir(f"{table.root}/batch=000000100")))


def test_a_large_comparison_is_split_into_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("cartwheel.sources.compare.ROWS_PER_TASK", 10)
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        source, path = spark.range(1000), f"{scratch_dir}/large-comparison"
        assert [tuple(r) for r in compare_tables({"t": (source, source.limit(0))}, path).collect()] == [("t", 1000, 0, 1000, 0)]
        assert len(spark.read.parquet(f"{path}/t").inputFiles()) > 50
        assert spark.conf.get("spark.sql.shuffle.partitions") == before["spark.sql.shuffle.partitions"]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before["spark.sql.adaptive.coalescePartitions.enabled"])
