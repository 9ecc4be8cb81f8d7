"""Movie-rating analytics.

Ratings are aggregated per movie or per user before anything is joined, so the (large, skewed)
ratings table meets the movie and user tables one row per key.  Means are exact sums divided by
counts, as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.columns import ratio, text_epoch_seconds
from cartwheel.operators.ranking import top_k
from cartwheel.tables import Movies


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Per movie: rating_count, rating_sum and rater_count (distinct users).

    Distinct raters come from a (movie, user) aggregate, so the second level is a plain count and
    a hot movie is pre-aggregated on every task before the shuffle.
    """
    per_pair = (ratings.groupBy("movie_id", "user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("s")))
    return (per_pair.groupBy("movie_id")
            .agg(F.sum("n").alias("rating_count"), F.sum("s").alias("rating_sum"),
                 F.count(F.lit(1)).alias("rater_count")))


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: number of ratings, mean rating, distinct raters and title (null if unknown)."""
    return (movie_totals(ratings)
            .join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("movie_id", "title", "rating_count",
                    ratio("rating_sum", "rating_count").alias("mean_rating"), "rater_count"))


MOVIE_RATING_SUMMARY_SQL = """
SELECT r.movie_id, m.title, count(*) AS rating_count,
       CAST(sum(r.rating) AS DOUBLE) / count(*) AS mean_rating, count(DISTINCT r.user_id) AS rater_count
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
GROUP BY r.movie_id, m.title
"""


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_ratings: int = 20, k: int = 10) -> DataFrame:
    """The k movies with the highest mean rating among those with at least ``min_ratings`` rows.

    Means are compared exactly as sum/count (a decimal quotient), then by more ratings, then by
    the smaller movie id.
    """
    per_movie = (ratings.groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("rating_count"), F.sum(F.col("rating").cast("bigint")).alias("s"))
                 .where(F.col("rating_count") >= min_ratings))
    exact = F.col("s").cast("decimal(20,0)") / F.col("rating_count").cast("decimal(20,0)")
    best = top_k(per_movie.withColumn("_exact", exact), k,
                 [F.col("_exact").desc(), F.col("rating_count").desc(), "movie_id"])
    return (best.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("movie_id", "title", "rating_count", ratio("s", "rating_count").alias("mean_rating")))


TOP_RATED_MOVIES_SQL = """
WITH per_movie AS (
  SELECT movie_id, count(*) AS rating_count, sum(rating) AS s FROM ratings GROUP BY 1 HAVING count(*) >= 20)
SELECT p.movie_id, m.title, p.rating_count, CAST(p.s AS DOUBLE) / p.rating_count AS mean_rating
FROM per_movie p LEFT JOIN movies m ON p.movie_id = m.movie_id
ORDER BY CAST(p.s AS DECIMAL(38,18)) / p.rating_count DESC, p.rating_count DESC, p.movie_id
LIMIT 10
"""


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and distinct non-null genre (exact strings)."""
    return (movies.select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"))
            .where(F.col("genre").isNotNull()))


def genre_counts(movies: DataFrame) -> DataFrame:
    """Movies listed under each genre; a genre repeated within a movie counts once."""
    return movie_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))


GENRE_COUNTS_SQL = """
SELECT genre, count(DISTINCT movie_id) AS movie_count
FROM (SELECT movie_id, unnest(genres) AS genre FROM movies)
WHERE genre IS NOT NULL GROUP BY genre
"""


def ratings_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and mean rating per genre; a rating counts once for each genre of its movie."""
    per_movie = (ratings.groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("s")))
    return (per_movie.join(movie_genres(movies), "movie_id")
            .groupBy("genre")
            .agg(F.sum("n").alias("rating_count"), F.sum("s").alias("s"))
            .select("genre", "rating_count", ratio("s", "rating_count").alias("mean_rating")))


RATINGS_BY_GENRE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(genres) AS genre FROM movies)
           WHERE genre IS NOT NULL)
SELECT g.genre, count(*) AS rating_count, CAST(sum(r.rating) AS DOUBLE) / count(*) AS mean_rating
FROM ratings r JOIN g ON r.movie_id = g.movie_id
GROUP BY g.genre
"""


def ratings_by_demographic(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings, mean rating and distinct raters per gender and age band (age rounded down to a
    multiple of ten) of the rating users; ratings of unknown users drop out."""
    per_user = (ratings.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("s")))
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (per_user.join(users.select("user_id", "gender", band.alias("age_band")), "user_id")
            .groupBy("gender", "age_band")
            .agg(F.sum("n").alias("rating_count"), F.sum("s").alias("s"), F.count(F.lit(1)).alias("user_count"))
            .select("gender", "age_band", "rating_count", ratio("s", "rating_count").alias("mean_rating"),
                    "user_count"))


RATINGS_BY_DEMOGRAPHIC_SQL = """
SELECT u.gender, CAST(floor(u.age / 10) * 10 AS INTEGER) AS age_band, count(*) AS rating_count,
       CAST(sum(r.rating) AS DOUBLE) / count(*) AS mean_rating, count(DISTINCT r.user_id) AS user_count
FROM ratings r JOIN users u ON r.user_id = u.user_id
GROUP BY 1, 2
"""


def user_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per rating user: ratings, mean rating, distinct movies, first and last rating time (epoch
    seconds; null timestamps ignored)."""
    ts = text_epoch_seconds("timestamp")
    per_pair = (ratings.groupBy("user_id", "movie_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("s"),
                     F.min(ts).alias("first"), F.max(ts).alias("last")))
    return (per_pair.groupBy("user_id")
            .agg(F.sum("n").alias("rating_count"), F.sum("s").alias("s"), F.count(F.lit(1)).alias("movie_count"),
                 F.min("first").alias("first_rated"), F.max("last").alias("last_rated"))
            .select("user_id", "rating_count", ratio("s", "rating_count").alias("mean_rating"), "movie_count",
                    "first_rated", "last_rated"))


USER_RATING_ACTIVITY_SQL = """
SELECT user_id, count(*) AS rating_count, CAST(sum(rating) AS DOUBLE) / count(*) AS mean_rating,
       count(DISTINCT movie_id) AS movie_count,
       min(CAST(timestamp AS BIGINT)) AS first_rated, max(CAST(timestamp AS BIGINT)) AS last_rated
FROM ratings GROUP BY user_id
"""


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """How often each rating value is given, and its share of all rows.

    The total is a scalar subquery (one number), so the share needs neither a join nor a
    single-partition window.
    """
    total = ratings.agg(F.count(F.lit(1))).scalar()
    return (ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count"))
            .select("rating", "rating_count", ratio(F.col("rating_count"), total).alias("share")))


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS rating_count,
       CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM ratings) AS DOUBLE) AS share
FROM ratings GROUP BY rating
"""


#: Movies of one user that are paired with others of the same user in one task.
PAIRED_MOVIES = 256


def rating_deviations(ratings: DataFrame) -> DataFrame:
    """Per user and movie the user's mean rating of it, less the mean of that over all movies the user rated."""
    scores = ratings.groupBy("user_id", "movie_id").agg((F.sum("rating") / F.count("rating")).alias("score"))
    means = scores.groupBy("user_id").agg(F.avg("score").alias("mean"), F.count(F.lit(1)).alias("movies"))
    apart = F.col("score") - F.col("mean")
    # what rounding leaves of two equal numbers is no deviation
    return scores.join(means, "user_id").select("user_id", "movie_id", "movies", F.when(F.abs(apart) > 1e-9, apart).otherwise(0.0).alias("deviation"))


def similar_movies(ratings: DataFrame, movies: DataFrame, k: int = 10, min_common: int = 20) -> DataFrame:
    """Per movie the ``k`` movies that the same users rate most alike: the cosine of the two movies' deviations over the users
    who rated both, at least ``min_common``.

    Each user's movies are paired.  The movies of a user who rated many are dealt to blocks, and every two blocks
    meet in a task of their own, so one heavy rater is shared by many tasks.  Pairs are summed on every task
    before they are shuffled.  Movies with fewer than ``min_common`` raters can have no partner and stay out.
    """
    rated = rating_deviations(ratings)
    enough = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_common).select("movie_id")
    blocks = F.ceil(F.col("movies") / PAIRED_MOVIES).cast("int")
    rated = (rated.join(enough, "movie_id", "left_semi")
             .withColumn("own", F.pmod(F.xxhash64("movie_id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    one = rated.select("user_id", F.col("own").alias("one"), F.col("other").alias("two"), F.col("movie_id").alias("a"), F.col("deviation").alias("x"))
    two = rated.select("user_id", F.col("other").alias("one"), F.col("own").alias("two"), F.col("movie_id").alias("b"), F.col("deviation").alias("y"))
    pairs = (one.join(two, ["user_id", "one", "two"]).where(F.col("a") < F.col("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_raters"), F.sum(F.col("x") * F.col("y")).alias("xy"),
                                    F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("y") * F.col("y")).alias("yy"))
             .where((F.col("common_raters") >= min_common) & (F.col("xx") * F.col("yy") > 0))
             .withColumn("similarity", F.round(F.col("xy") / F.sqrt(F.col("xx") * F.col("yy")), 6)).where(F.col("similarity") > 0))
    both = pairs.select(F.inline(F.array(*[F.struct(F.col(m).alias("movie_id"), F.col(s).alias("similar_movie_id"), "similarity", "common_raters")
                                           for m, s in (("a", "b"), ("b", "a"))])))
    best = Window.partitionBy("movie_id").orderBy(F.col("similarity").desc(), "similar_movie_id")
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(movies.select(F.col("movie_id").alias("similar_movie_id"), F.col("title").alias("similar_title")), "similar_movie_id", "left")
            .select("movie_id", "rank", "similar_movie_id", "similar_title", "similarity", "common_raters"))


SIMILAR_MOVIES_SQL = """
WITH s AS (SELECT user_id, movie_id, sum(rating) / count(rating) AS score FROM ratings GROUP BY ALL),
d AS (SELECT user_id, movie_id, score - avg(score) OVER (PARTITION BY user_id) AS v FROM s),
e AS (SELECT user_id, movie_id, CASE WHEN abs(v) > 1e-9 THEN v ELSE 0 END AS v FROM d),
p AS (SELECT x.movie_id, y.movie_id AS similar_movie_id, count(*) AS common_raters, sum(x.v * y.v) AS xy, sum(x.v * x.v) * sum(y.v * y.v) AS n
      FROM e x JOIN e y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY ALL HAVING count(*) >= 20),
r AS (SELECT *, round(xy / sqrt(n), 6) AS similarity FROM p WHERE n > 0),
t AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS rank FROM r WHERE similarity > 0)
SELECT t.movie_id, rank, similar_movie_id, m.title AS similar_title, similarity, common_raters
FROM t LEFT JOIN movies m ON m.movie_id = similar_movie_id WHERE rank <= 10
"""

DAY_SECONDS = 86_400


def rating_sessions(ratings: DataFrame, gap: int = DAY_SECONDS) -> DataFrame:
    """Each user's ratings in sessions, which end when the next rating comes more than ``gap`` seconds later.

    Ratings within one stretch of ``gap`` seconds of the clock always share a session.  So ratings are summed per user
    and stretch first, and only stretches are put in order; a user's window is bounded by the calendar.  Ratings
    whose time is null or no whole number are left out.
    """
    time = F.when(F.col("timestamp").rlike("^[0-9]+$"), F.col("timestamp").try_cast("bigint")).alias("time")
    rows = ratings.select("user_id", "movie_id", "rating", time).where(F.col("time").isNotNull())
    summed = (rows.groupBy("user_id", F.floor(F.col("time") / gap).alias("stretch"), "movie_id")
              .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("rated")))
    stretches = summed.groupBy("user_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("stretch")
    before = F.lag("last").over(order)
    opened = stretches.withColumn("opens", F.when(before.isNull() | (F.col("first") - before > gap), F.col("first")))
    sessions = opened.select("user_id", "stretch", F.last("opens", ignorenulls=True).over(order).alias("session_start"))
    per_movie = (summed.join(sessions, ["user_id", "stretch"]).groupBy("user_id", "session_start", "movie_id")
                 .agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("rated").alias("rated")))
    return (per_movie.groupBy("user_id", "session_start")
            .agg(F.max("last").alias("session_end"), F.sum("n").alias("rating_count"), F.count("movie_id").alias("movie_count"), ratio(F.sum("s"), F.sum("rated")).alias("mean_rating")))


RATING_SESSIONS_SQL = """
WITH r AS (SELECT user_id, movie_id, rating, CAST(timestamp AS BIGINT) AS t FROM ratings WHERE regexp_full_match(timestamp, '[0-9]+')),
o AS (SELECT *, coalesce(t - lag(t) OVER w > 86400, true) AS opens FROM r WINDOW w AS (PARTITION BY user_id ORDER BY t)),
s AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
       CAST(sum(rating) AS DOUBLE) / count(rating) AS mean_rating
FROM s GROUP BY user_id, session
"""


# Jobs over a folder of Parquet tables -------------------------------------------------------

def movie_rating_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Movies.load(spark, folder)
    return movie_rating_summary(t.ratings, t.movies)


def top_rated_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Movies.load(spark, folder)
    return top_rated_movies(t.ratings, t.movies)


def genre_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_counts(Movies.load(spark, folder).movies)


def ratings_by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Movies.load(spark, folder)
    return ratings_by_genre(t.ratings, t.movies)


def ratings_by_demographic_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Movies.load(spark, folder)
    return ratings_by_demographic(t.ratings, t.users)


def user_rating_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_rating_activity(Movies.load(spark, folder).ratings)


def rating_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_distribution(Movies.load(spark, folder).ratings)


def rating_drift_by_month(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and mean rating per genre and calendar month (UTC) of the rating time, to see
    whether tastes move over time.  Ratings without a time are left out; a rating counts once for
    each distinct genre of its movie.  Ratings are summed per (movie, month) before the genres
    are joined."""
    month = F.date_format(F.timestamp_seconds(text_epoch_seconds("timestamp")), "yyyy-MM")
    per_movie_month = (ratings.where(F.col("timestamp").isNotNull())
                       .groupBy("movie_id", month.alias("month"))
                       .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("s")))
    return (per_movie_month.join(movie_genres(movies), "movie_id")
            .groupBy("genre", "month")
            .agg(F.sum("n").alias("rating_count"), F.sum("s").alias("s"))
            .select("genre", "month", "rating_count", ratio("s", "rating_count").alias("mean_rating")))


RATING_DRIFT_BY_MONTH_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(genres) AS genre FROM movies)
           WHERE genre IS NOT NULL)
SELECT g.genre, strftime(make_timestamp(CAST(r.timestamp AS BIGINT) * 1000000), '%Y-%m') AS month,
       count(*) AS rating_count, CAST(sum(r.rating) AS DOUBLE) / count(*) AS mean_rating
FROM ratings r JOIN g ON r.movie_id = g.movie_id
WHERE r.timestamp IS NOT NULL
GROUP BY 1, 2
"""


def rating_drift_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Movies.load(spark, folder)
    return rating_drift_by_month(t.ratings, t.movies)


def similar_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Movies.load(spark, folder)
    return similar_movies(t.ratings, t.movies)


def rating_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_sessions(Movies.load(spark, folder).ratings)
