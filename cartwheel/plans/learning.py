"""Learned jobs: rating prediction, fraud scoring, movie recommendations and customer segments.

Models are fitted with Spark's own distributed algorithms (aggregations, ``pyspark.ml``); nothing is
collected to the driver beyond scalars and fitted model coefficients.  Iterative fits checkpoint
their intermediate tables to the shared checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import money_from_cents, order_day, text_epoch_seconds
from cartwheel.plans.common import order_totals
from cartwheel.tables import Movies, Retail

# 2022-09-01 00:00:00 UTC: ratings before it train the model, ratings from it on are predicted.
RATING_CUTOFF = 1661990400
# Orders of days before this one train the fraud model; later orders are scored.
FRAUD_CUTOFF = "2022-09-01"
FRAUD_STATUS = "SUSPECTED_FRAUD"


# Rating prediction -------------------------------------------------------------------------

def fit_rating_biases(train: DataFrame, iterations: int = 2, user_reg: float = 5.0,
                      movie_reg: float = 10.0) -> tuple:
    """Global mean and regularised per-movie and per-user offsets, fitted by alternating
    least squares on ``rating ~ mean + movie offset + user offset``.

    Each half-step is one join of the training rows with the other side's offsets and one
    aggregation; the offset tables are checkpointed so the lineage stays one step deep.
    """
    mean = train.agg(F.avg(F.col("rating").cast("double"))).first()[0] or 0.0
    rows = train.select("user_id", "movie_id", F.col("rating").cast("double").alias("r"))
    user_bias = None
    for _ in range(iterations):
        movie_bias = ((rows.join(user_bias, "user_id") if user_bias else rows.withColumn("bu", F.lit(0.0)))
                      .groupBy("movie_id")
                      .agg((F.sum(F.col("r") - mean - F.col("bu")) / (F.count(F.lit(1)) + movie_reg)).alias("bm"))
                      .checkpoint())
        user_bias = (rows.join(movie_bias, "movie_id")
                     .groupBy("user_id")
                     .agg((F.sum(F.col("r") - mean - F.col("bm")) / (F.count(F.lit(1)) + user_reg)).alias("bu"))
                     .checkpoint())
    return mean, user_bias, movie_bias


def rating_prediction(ratings: DataFrame, cutoff: int = RATING_CUTOFF) -> DataFrame:
    """Predict every later rating whose user and movie both occur in training.

    Training rows have a timestamp below ``cutoff``, test rows at or after it; rows with a null
    timestamp are in neither, and repeated rows stay repeated.  The prediction is the fitted
    mean plus offsets, clipped to the rating scale 1..5.
    """
    ts = text_epoch_seconds("timestamp")
    train = ratings.where(ts < cutoff)
    test = ratings.where(ts >= cutoff)
    mean, user_bias, movie_bias = fit_rating_biases(train)
    scored = test.join(user_bias, "user_id").join(movie_bias, "movie_id")
    prediction = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.lit(mean) + F.col("bu") + F.col("bm")))
    return scored.select("user_id", "movie_id", "timestamp", "rating", prediction.alias("prediction"))


def rmse(df: DataFrame, truth: str = "rating", guess: str = "prediction") -> float:
    """Root mean squared error of ``guess`` against ``truth`` (one aggregate action)."""
    return df.agg(F.sqrt(F.avg(F.pow(F.col(truth) - F.col(guess), 2)))).first()[0]


# Fraud scoring -----------------------------------------------------------------------------

def fraud_features(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order with a non-null status: label and features known before the order's day.

    * the order's own lines: count and total (0 when it has none);
    * whether its customer is known;
    * its customer's orders and flagged orders on earlier days, from a running sum over the
      customer's days (one row per customer and day, so a customer's window is bounded by the
      calendar, not by its number of orders).
    """
    labelled = (orders.where(F.col("order_status").isNotNull())
                .select("order_id", "order_customer_id", order_day("order_date").alias("order_date"),
                        (F.col("order_status") == F.lit(FRAUD_STATUS)).cast("int").alias("label")))
    per_day = (labelled.groupBy("order_customer_id", "order_date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("flagged")))
    before = Window.partitionBy("order_customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    history = per_day.select("order_customer_id", "order_date",
                             F.coalesce(F.sum("n").over(before), F.lit(0)).alias("prior_orders"),
                             F.coalesce(F.sum("flagged").over(before), F.lit(0)).alias("prior_flagged"))
    lines = order_totals(items)
    known = customers.select(F.col("customer_id").alias("order_customer_id"), F.lit(1.0).alias("known_customer"))
    return (labelled.join(history, ["order_customer_id", "order_date"])
            .join(lines, "order_id", "left")
            .join(known, "order_customer_id", "left")
            .select("order_id", "order_date", "label",
                    F.log1p(F.col("prior_orders").cast("double")).alias("log_prior_orders"),
                    F.log1p(F.col("prior_flagged").cast("double")).alias("log_prior_flagged"),
                    ((F.col("prior_flagged") + F.lit(0.04)) / (F.col("prior_orders") + F.lit(1.0))).alias("prior_rate"),
                    F.log1p(F.coalesce(F.col("line_count"), F.lit(0)).cast("double")).alias("log_lines"),
                    F.log1p(F.coalesce(F.col("order_total"), F.lit(0)).cast("double")).alias("log_total"),
                    F.coalesce(F.col("known_customer"), F.lit(0.0)).alias("known_customer")))


FRAUD_FEATURES = ["log_prior_orders", "log_prior_flagged", "prior_rate", "log_lines", "log_total", "known_customer"]


def fraud_order_classifier(orders: DataFrame, items: DataFrame, customers: DataFrame,
                           cutoff: str = FRAUD_CUTOFF) -> DataFrame:
    """Score orders from ``cutoff`` on for suspected fraud with a logistic regression fitted on
    the orders of earlier days.  Output: order_id, label and score in [0, 1]."""
    # one feature row per order, written once to the checkpoint folder so that fitting and
    # scoring do not each recompute the joins and the history window
    feats = fraud_features(orders, items, customers).checkpoint()
    day = F.to_date(F.lit(cutoff))
    train = feats.where(F.col("order_date") < day)
    score = feats.where(F.col("order_date") >= day)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FRAUD_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.001),
    ]).fit(train)
    return model.transform(score).select("order_id", F.col("label").cast("int").alias("label"),
                                         vector_to_array("probability")[1].alias("score"))


# Movie recommendations -----------------------------------------------------------------------

def numbered(rows: DataFrame, name: str, number: str, buckets: int = 1024) -> DataFrame:
    """The distinct non-null values of column ``name``, each with an integer ``number`` of its own.  Values
    are numbered within hash buckets, so the largest number stays near their count."""
    kinds = rows.select(name).where(F.col(name).isNotNull()).distinct().withColumn("bucket", F.pmod(F.xxhash64(name), F.lit(buckets)))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(name)) - 1
    return kinds.select(name, (place * buckets + F.col("bucket")).cast("int").alias(number))


def _unrated_of_blocks(k: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Score the users and movies of each row and keep the ``k`` best unrated movies of every user."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            people, place = np.unique(row.users, return_index=True)
            ids, column = np.unique(row.movie_ids, return_index=True)  # equal scores go by movie id
            scores = np.zeros((len(people), len(ids)), np.float32)
            for a, b in zip(row.user_features.reshape(len(people), -1)[place].T, row.item_features.reshape(len(ids), -1)[column].T):
                scores += np.multiply.outer(a, b)  # added up in this order, they equal the model's own predictions
            numbers = row.items[column]
            by_number = np.argsort(numbers)
            at = np.minimum(np.searchsorted(numbers, row.rated_items, sorter=by_number), len(ids) - 1)
            here = numbers[by_number[at]] == row.rated_items
            scores[np.searchsorted(people, row.rated_users[here]), by_number[at[here]]] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k, None] if k < len(ids) else -np.inf
            who, what = np.nonzero((scores >= least) & (scores > -np.inf))
            best = np.lexsort((what, -scores[who, what], who))
            who, what = who[best], what[best]
            first = np.searchsorted(who, np.arange(len(people) + 1))
            kept = [slice(lo, min(lo + k, hi)) for lo, hi in zip(first[:-1], first[1:])]
            losses, chosen = -scores[who, what], ids[what]
            yield pd.DataFrame({"user": people, "loss": [losses[s] for s in kept], "movie_id": [chosen[s] for s in kept]})


def best_unrated(user_factors: DataFrame, item_factors: DataFrame, pairs: DataFrame, items: DataFrame, k: int,
                 users_per_block: int = 512, items_per_block: int = 16384) -> DataFrame:
    """Per ``user`` an array ``best`` of the ``k`` movies with the highest scores among those that ``pairs`` does not hold,
    each with its ``loss`` (the negative score) and ``movie_id``.

    Blocks of users meet blocks of movies, so that scores are products of small matrices.  A user's rated movies
    are left out there, and only k movies of each block are shuffled.
    """
    people = (user_factors.groupBy(F.expr(f"id DIV {users_per_block}").alias("block"))
              .agg(F.collect_list(F.struct("id", "features")).alias("u")))
    rated = (pairs.groupBy(F.expr(f"user DIV {users_per_block}").alias("block"))
             .agg(F.collect_list(F.struct("user", "item")).alias("r")))
    movies = (item_factors.join(items, F.col("id") == F.col("item"))
              .groupBy(F.expr(f"id DIV {items_per_block}")).agg(F.collect_list(F.struct("id", "movie_id", "features")).alias("i")))
    blocks = people.join(rated, "block").crossJoin(movies).select(
        F.col("u.id").alias("users"), F.flatten("u.features").alias("user_features"),
        F.col("r.user").alias("rated_users"), F.col("r.item").alias("rated_items"),
        F.col("i.id").alias("items"), F.col("i.movie_id").alias("movie_ids"), F.flatten("i.features").alias("item_features"))
    best = blocks.mapInPandas(partial(_unrated_of_blocks, k), "user int, loss array<float>, movie_id array<bigint>")
    return (best.groupBy("user").agg(F.flatten(F.collect_list(F.arrays_zip("loss", "movie_id"))).alias("all"))
            .select("user", F.slice(F.array_sort("all"), 1, k).alias("best")))


def movie_recommendations(ratings: DataFrame, movies: DataFrame, k: int = 10, rank: int = 12,
                          max_iter: int = 10, reg: float = 0.1) -> DataFrame:
    """Ten movies each user has not rated, ranked by a matrix-factorisation model (ALS) learned
    from all ratings (a user's repeated ratings of a movie are averaged).

    The model takes 32-bit ids only, so users and movies are numbered first.
    """
    means = ratings.groupBy("user_id", "movie_id").agg(F.avg(F.col("rating").cast("double")).alias("rating"))
    users, items = numbered(ratings, "user_id", "user").checkpoint(), numbered(ratings, "movie_id", "item").checkpoint()
    pairs = means.join(users, "user_id").join(items, "movie_id").select("user", "item", "rating").checkpoint()
    model = ALS(userCol="user", itemCol="item", ratingCol="rating", rank=rank, maxIter=max_iter,
                regParam=reg, coldStartStrategy="drop", seed=7).fit(pairs)
    best = (best_unrated(model.userFactors, model.itemFactors, pairs, items, k).join(users, "user")
            .select("user_id", F.posexplode("best").alias("place", "movie"))
            .select("user_id", (F.col("place") + 1).alias("rank"), "movie.movie_id", (-F.col("movie.loss").cast("double")).alias("score")))
    return (best.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("user_id", "rank", "movie_id", "title", "score"))


# Customer segments ---------------------------------------------------------------------------

SEGMENT_NAMES = ["low value", "occasional", "regular", "top"]


def customer_segments(customers: DataFrame, orders: DataFrame, items: DataFrame, k: int = 4) -> DataFrame:
    """Segments of customers by order frequency, spend and order value (k-means on standardised
    log features), named by the rank of their mean spend; customers without orders with lines
    form the segment 'no purchases'."""
    per_order = order_totals(items).join(orders.select("order_id", "order_customer_id"), "order_id")
    per_customer = (per_order.groupBy(F.col("order_customer_id").alias("customer_id"))
                    .agg(F.count(F.lit(1)).alias("order_count"),
                         money_from_cents(F.sum("order_cents")).alias("total_spend"))
                    .checkpoint())
    buyers = (customers.select("customer_id").join(per_customer, "customer_id")
              .withColumn("average_order_value", (F.col("total_spend") / F.col("order_count")).cast("double"))
              .withColumn("f_orders", F.log1p(F.col("order_count").cast("double")))
              .withColumn("f_spend", F.log1p(F.col("total_spend").cast("double")))
              .withColumn("f_value", F.log1p(F.col("average_order_value"))))
    buyers = buyers.checkpoint()  # read by every step of the fit
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["f_orders", "f_spend", "f_value"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=11),
    ]).fit(buyers)
    clustered = model.transform(buyers)
    order_of = (clustered.groupBy("cluster").agg(F.avg("f_spend").alias("m"))
                .withColumn("spend_rank", F.row_number().over(Window.orderBy("m")) - 1))
    names = F.element_at(F.array(*[F.lit(n) for n in SEGMENT_NAMES]), F.least(F.col("spend_rank") + 1, F.lit(len(SEGMENT_NAMES))))
    named = clustered.join(F.broadcast(order_of), "cluster").select(
        "customer_id", "order_count", "total_spend", "average_order_value", names.alias("segment"))
    idle = (customers.select("customer_id").join(per_customer, "customer_id", "left_anti")
            .select("customer_id", F.lit(0).cast("bigint").alias("order_count"),
                    F.lit(0).cast("decimal(28,2)").alias("total_spend"),
                    F.lit(None).cast("double").alias("average_order_value"), F.lit("no purchases").alias("segment")))
    return named.unionByName(idle)


# Jobs over a folder of Parquet tables -------------------------------------------------------

def rating_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_prediction(Movies.load(spark, folder).ratings)


def fraud_order_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return fraud_order_classifier(t.orders, t.items, t.customers)


def movie_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Movies.load(spark, folder)
    return movie_recommendations(t.ratings, t.movies)


def customer_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Retail.load(spark, folder)
    return customer_segments(t.customers, t.orders, t.items)
