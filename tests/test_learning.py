"""Quality of the learned jobs on held-out data, and the shape of their output."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cartwheel.plans import learning
from cartwheel.tables import Movies, Retail
from tests.helpers import data_dir


def test_rating_prediction_beats_the_mean(spark):
    m = Movies.load(spark, data_dir("sf0.01"))
    out = learning.rating_prediction(m.ratings).cache()
    ts = F.col("timestamp").cast("bigint")
    train = m.ratings.where(ts < learning.RATING_CUTOFF)
    mean = train.agg(F.avg("rating")).first()[0]
    baseline = out.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    limit = 0.97 if train.count() >= 100_000 else 1.02
    assert learning.rmse(out) <= limit * baseline
    assert out.where((F.col("prediction") < 1) | (F.col("prediction") > 5)).count() == 0
    test_rows = (m.ratings.where(ts >= learning.RATING_CUTOFF)
                 .join(train.select("user_id").distinct(), "user_id", "left_semi")
                 .join(train.select("movie_id").distinct(), "movie_id", "left_semi"))
    assert out.count() == test_rows.count()


def test_fraud_scores_rank_flagged_orders_first(spark):
    t = Retail.load(spark, data_dir("sf0.01"))
    out = learning.fraud_order_classifier(t.orders, t.items, t.customers).cache()
    assert out.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    scored = t.orders.where(F.col("order_status").isNotNull() & (F.substring("order_date", 1, 10) >= "2022-09-01"))
    assert out.count() == scored.count() == out.select("order_id").distinct().count()
    if out.where("label = 1").count() >= 50:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
            out.withColumn("label", F.col("label").cast("double")))
        assert auc >= 0.65


def test_recommendations_are_ten_unrated_movies_per_user(spark):
    m = Movies.load(spark, data_dir("sf0.001"))
    out = learning.movie_recommendations(m.ratings, m.movies).cache()
    per_user = out.groupBy("user_id").agg(F.count("*").alias("n"), F.count_distinct("movie_id").alias("d"))
    assert per_user.where((F.col("n") != 10) | (F.col("d") != 10)).count() == 0
    assert per_user.count() == m.ratings.select("user_id").distinct().count()
    assert out.join(m.ratings, ["user_id", "movie_id"], "left_semi").count() == 0


def test_segments_cover_every_customer_once(spark):
    t = Retail.load(spark, data_dir("sf0.01"))
    out = learning.customer_segments(t.customers, t.orders, t.items).cache()
    assert out.count() == t.customers.count() == out.select("customer_id").distinct().count()
    names = {r.segment for r in out.select("segment").distinct().collect()}
    assert names <= set(learning.SEGMENT_NAMES) | {"no purchases"} and len(names) >= 4


def test_recommendations_take_ids_beyond_32_bits_and_heavy_raters(spark):
    from cartwheel.plans.learning import movie_recommendations
    big = 1 << 40
    ratings = spark.createDataFrame([(big + u, big + m, 1 + (u * m) % 5, "1") for u in range(20) for m in range(60) if u == 0 and m < 45 or (u + m) % 4 == 0],
                                    "user_id long, movie_id long, rating int, timestamp string")
    movies = ratings.selectExpr("movie_id", "'t' AS title").distinct()
    got = movie_recommendations(ratings, movies, k=5).select("user_id", "movie_id").collect()
    assert len(got) == 100 and min(r.user_id for r in got) == big
    assert not {tuple(r) for r in got} & {(r.user_id, r.movie_id) for r in ratings.collect()}


def test_best_unrated_movies_of_many_blocks_equal_a_full_comparison(spark):
    users = [(u, [float(u % 3), 1.0]) for u in range(11)]
    movies = [(m, [float(m % 4), float(m % 2)]) for m in range(13)]  # equal scores are frequent
    rated = [(u, m) for u in range(11) for m in range(13) if (u * m) % 3 == 1 or u == 5 and m > 1]
    factors = "id int, features array<float>"
    got = learning.best_unrated(spark.createDataFrame(users, factors), spark.createDataFrame(movies, factors),
                                spark.createDataFrame(rated, "user int, item int"),
                                spark.createDataFrame([(m, 100 - m) for m in range(13)], "item int, movie_id long"),
                                k=4, users_per_block=3, items_per_block=5).collect()
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = {u: sorted((-score(f, g), 100 - m) for m, g in movies if (u, m) not in rated)[:4] for u, f in users}
    with_ratings = {u // 3 for u, _ in rated}
    assert with_ratings == {0, 1, 2, 3} and len(want[5]) == 2
    assert {r.user: [(b.loss, b.movie_id) for b in r.best] for r in got} == want
