"""Market-basket analysis over the order lines.

A basket is the set of distinct product ids of one order id in the lines (quantities and
re-delivered copies do not matter).  Baskets are first reduced to distinct (order, product) rows,
so the work per basket depends on the number of distinct products in it, never on its line count.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import order_day, ratio
from cartwheel.operators.ranking import top_k
from cartwheel.tables import Retail


def basket_items(items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) rows of the order lines."""
    return (items.select(F.col("order_item_order_id").alias("order_id"),
                         F.col("order_item_product_id").alias("product_id"))
            .distinct())


def frequent_product_itemsets(items: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every product set contained in at least ``min_support`` of the baskets, with its support.

    Mining is Spark's parallel FP-Growth.  The support threshold is an integer number of baskets,
    ceil(min_support * B); it is handed to FP-Growth as a fraction that lands half a basket below
    that integer, so floating-point rounding of ``min_support * B`` cannot move the cut.  Counting B
    is one scalar action.
    """
    baskets = (basket_items(items).groupBy("order_id")
               .agg(F.collect_list("product_id").alias("items")))
    n = baskets.count()
    if n == 0:
        return items.sparkSession.createDataFrame([], "items array<bigint>, support bigint")
    # Exact rational arithmetic: the threshold written as 0.01 means exactly one hundredth.
    min_count = max(1, math.ceil(Fraction(str(min_support)) * n))
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").cast("array<bigint>").alias("items"),
                                     F.col("freq").cast("bigint").alias("support"))


FREQUENT_PRODUCT_ITEMSETS_SQL = """
WITH b AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_items),
n AS (SELECT count(DISTINCT o) AS baskets FROM b),
s1 AS (SELECT [p] AS items, count(*) AS support FROM b GROUP BY p),
f1 AS (SELECT * FROM s1 WHERE support * 100 >= (SELECT baskets FROM n)),
b1 AS (SELECT b.* FROM b WHERE [p] IN (SELECT items FROM f1)),
s2 AS (SELECT [x.p, y.p] AS items, count(*) AS support FROM b1 x JOIN b1 y ON x.o = y.o AND x.p < y.p GROUP BY 1),
f2 AS (SELECT * FROM s2 WHERE support * 100 >= (SELECT baskets FROM n)),
s3 AS (SELECT [x.p, y.p, z.p] AS items, count(*) AS support
       FROM b1 x JOIN b1 y ON x.o = y.o AND x.p < y.p JOIN b1 z ON z.o = x.o AND y.p < z.p
       WHERE [x.p, y.p] IN (SELECT items FROM f2) GROUP BY 1),
f3 AS (SELECT * FROM s3 WHERE support * 100 >= (SELECT baskets FROM n))
SELECT items, support FROM f1 UNION ALL SELECT items, support FROM f2 UNION ALL SELECT items, support FROM f3
"""


#: Products among which the least count of a top pair is looked for.
COMMON_PRODUCTS = 64


def product_pairs(b: DataFrame) -> DataFrame:
    """In how many baskets each pair of products is found together."""
    return (b.select("order_id", F.col("product_id").alias("product_a"))
            .join(b.select("order_id", F.col("product_id").alias("product_b")), "order_id")
            .where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("together")))


def product_pair_affinity(items: DataFrame, k: int = 100) -> DataFrame:
    """The k product pairs found together in the most baskets, with their lift.

    ``lift = together * B / (count(a) * count(b))``.  A pair is found in no more baskets than either
    of its products.  So the pairs of the few most common products are counted first, and products in
    fewer baskets than the k-th of these pairs are left out before all others are paired; with
    fewer than k such pairs, none is left out.  The pair counts aggregate partially before the
    shuffle, and only the top k rows meet B and the counts of their products.
    """
    b = basket_items(items)
    order = [F.col("together").desc(), "product_a", "product_b"]
    counts = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    common = top_k(counts, COMMON_PRODUCTS, [F.col("n").desc(), "product_id"]).select("product_id")
    least = (top_k(product_pairs(b.join(F.broadcast(common), "product_id", "left_semi")), k, order)
             .agg(F.when(F.count(F.lit(1)) == k, F.min("together")).otherwise(0)).scalar())
    frequent = counts.where(F.col("n") >= least).select("product_id")
    best = top_k(product_pairs(b.join(frequent, "product_id", "left_semi")), k, order)
    total = b.agg(F.count_distinct("order_id")).scalar()
    scored = (best.join(counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
              .join(counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b"))
    lift = ratio(F.col("together") * total, F.col("n_a") * F.col("n_b"))
    return scored.select("product_a", "product_b", "together", lift.alias("lift"))


PRODUCT_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_items),
n AS (SELECT count(DISTINCT o) AS baskets FROM b),
c AS (SELECT p, count(*) AS cnt FROM b GROUP BY p),
pairs AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS together
          FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY 1, 2
          ORDER BY together DESC, product_a, product_b LIMIT 100)
SELECT product_a, product_b, together,
       CAST(together * (SELECT baskets FROM n) AS DOUBLE) / CAST(ca.cnt * cb.cnt AS DOUBLE) AS lift
FROM pairs JOIN c ca ON ca.p = product_a JOIN c cb ON cb.p = product_b
"""


#: The longest patterns that are looked for; longer than any customer's purchases.
LONGEST_PATTERN = 1000


def purchase_sequences(orders: DataFrame, items: DataFrame, min_support: float = 0.02, least: int = 5) -> DataFrame:
    """What customers buy after what: every list of two or more product sets that at least ``least`` customers, and
    a share of ``min_support`` of all buying ones, bought in this order on successive days, others between them allowed.

    A basket holds the distinct products of one customer and day.  Products bought by too few customers are in
    no pattern and leave the baskets before these are collected.  Mining is Spark's parallel PrefixSpan.
    """
    days = orders.select(F.col("order_id"), F.col("order_customer_id").alias("customer_id"), order_day("order_date").alias("day"))
    bought = basket_items(items).join(days, "order_id").select("customer_id", "day", "product_id").distinct().checkpoint()
    n = bought.agg(F.count_distinct("customer_id")).first()[0]
    min_count = max(least, math.ceil(Fraction(str(min_support)) * n))
    buyers = bought.select("customer_id", "product_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    common = buyers.where(F.col("n") >= min_count).select("product_id")
    baskets = bought.join(common, "product_id", "left_semi").groupBy("customer_id", "day").agg(F.sort_array(F.collect_list("product_id")).alias("basket"))
    histories = (baskets.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("day", "basket")))["basket"].alias("sequence")).checkpoint())
    kept = histories.count()
    if kept < min_count:
        return items.sparkSession.createDataFrame([], "pattern array<array<bigint>>, support bigint")
    found = PrefixSpan(minSupport=(min_count - 0.5) / kept, maxPatternLength=LONGEST_PATTERN).findFrequentSequentialPatterns(histories)
    return found.where(F.size("sequence") > 1).select(F.transform("sequence", lambda s: F.sort_array(s)).alias("pattern"), F.col("freq").alias("support"))


def frequent_product_itemsets_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_product_itemsets(Retail.load(spark, folder).items)


def product_pair_affinity_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_pair_affinity(Retail.load(spark, folder).items)


def purchase_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return purchase_sequences(t.orders, t.items)
