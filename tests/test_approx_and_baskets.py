"""Approximate aggregates against exact answers, and basket mining against brute force."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from cartwheel.plans import approx, baskets, tokens
from cartwheel.plans.common import order_totals
from cartwheel.tables import Movies, Retail, SCHEMAS, read_table
from tests.helpers import data_dir


def test_distinct_estimates_within_five_percent(spark):
    folder = data_dir("sf0.01")
    t, m = Retail.load(spark, folder), Movies.load(spark, folder)
    est = {r.movie_id: r.raters for r in approx.approx_distinct_raters_per_movie(m.ratings).collect()}
    exact = {r.movie_id: r.n for r in m.ratings.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    est = {r.order_date: r.customers for r in approx.approx_distinct_customers_per_day(t.orders, t.items).collect()}
    joined = t.items.join(t.orders, t.items.order_item_order_id == t.orders.order_id)
    exact = {r.d: r.n for r in joined.groupBy(F.to_date(F.substring("order_date", 1, 10)).alias("d"))
             .agg(F.count_distinct("order_customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_order_totals_of_nearly_the_right_rank(spark):
    t = Retail.load(spark, data_dir("sf0.01"))
    q = approx.approx_order_value_quantiles(t.orders, t.items).first()
    totals = sorted(r.order_total for r in order_totals(t.items).join(t.orders.select("order_id"), "order_id",
                                                                    "left_semi").collect())
    n = len(totals)
    for p, v in ((0.5, q.q50), (0.9, q.q90), (0.99, q.q99)):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(totals) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
    empty = approx.approx_order_value_quantiles(t.orders.limit(0), t.items).first()
    assert tuple(empty) == (None, None, None)


def test_top_words_match_exact_counts(spark):
    msgs = read_table(spark, data_dir("sf0.01"), "messages")
    exact = {r.word: r.frequency for r in tokens.message_word_frequency(msgs).collect()}
    top = tokens.approx_top_message_words(msgs).collect()
    assert len(top) == 20 and all(exact[r.word] == r.frequency for r in top)
    assert min(r.frequency for r in top) >= sorted(exact.values(), reverse=True)[19]


def small_items(spark):
    # baskets of distinct products per order, with a repeated line and an order id absent elsewhere
    orders = {1: [1, 2, 3], 2: [1, 2], 3: [2, 3, 3], 4: [1, 2, 3, 4], 5: [4], 6: [1, 3], 7: [2, 3]}
    rows, i = [], 0
    for o, prods in orders.items():
        for p in prods:
            i += 1
            rows.append((i, o, p, 1, Decimal("1.00"), Decimal("1.00")))
    return spark.createDataFrame(rows, SCHEMAS["order_items"]), {o: set(p) for o, p in orders.items()}


def test_frequent_itemsets_against_brute_force(spark):
    items, bask = small_items(spark)
    for support in (0.3, 0.5):
        want = {}
        universe = sorted(set().union(*bask.values()))
        for size in range(1, len(universe) + 1):
            for combo in itertools.combinations(universe, size):
                s = sum(1 for b in bask.values() if set(combo) <= b)
                if s and s * 1.0 >= support * len(bask) - 1e-12:
                    want[combo] = s
        got = {tuple(r.items): r.support for r in baskets.frequent_product_itemsets(items, support).collect()}
        assert got == want


def test_pair_affinity_against_brute_force(spark, monkeypatch):
    items, bask = small_items(spark)
    together = Counter(p for b in bask.values() for p in itertools.combinations(sorted(b), 2))
    count = Counter(p for b in bask.values() for p in b)
    for k, common in ((3, 64), (3, 3), (1000, 64)):  # few common products leave too few pairs to prune by
        monkeypatch.setattr(baskets, "COMMON_PRODUCTS", common)
        want = sorted(together.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        got = baskets.product_pair_affinity(items, k=k).collect()
        assert sorted(((r.product_a, r.product_b), r.together) for r in got) == sorted(want)
        for r in got:
            assert math.isclose(r.lift, r.together * len(bask) / (count[r.product_a] * count[r.product_b]))
