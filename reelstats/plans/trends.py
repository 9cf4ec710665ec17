"""How rating activity develops over time: genre shares, user retention, rating drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import epoch_month, movie_genre_set
from reelstats.operators.skew import lookup_join
from reelstats.sources.tables import Catalog


def genre_share_by_month(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each genre's share of the month's rating rows.

    Counted rows are ratings with a non-null value on a catalogued movie;
    month is the first day of the UTC month of the rating.  A row counts in
    every distinct non-empty genre of its movie (the placeholder is not a
    genre), so a month's shares can add up to more than 1.  Rows are first
    counted per (movie, month), so the catalog join sees one row per movie
    and month.  Columns: month, genre, rating_count, share.
    """
    per_movie_month = (ratings.filter(F.col("rating").isNotNull())
                       .groupBy("movieId", epoch_month("timestamp").alias("month"))
                       .agg(F.count(F.lit(1)).alias("n")))
    genre_sets = movies.select("movieId", F.coalesce(movie_genre_set("genres"),
                                                     F.array().cast("array<string>")).alias("g"))
    # One NULL entry per (movie, month) carries the month total next to its genres,
    # so totals and genre counts come out of a single aggregation.
    counted = (per_movie_month.join(genre_sets, "movieId")
               .select("month", "n", F.explode(F.concat(F.array(F.lit(None).cast("string")), "g"))
                       .alias("genre"))
               .groupBy("month", "genre").agg(F.sum("n").alias("rating_count")))
    total = F.sum(F.when(F.col("genre").isNull(), F.col("rating_count"))).over(Window.partitionBy("month"))
    return (counted.withColumn("total", total)
            .filter(F.col("genre").isNotNull())
            .select("month", "genre", "rating_count",
                    (F.col("rating_count") / F.col("total").cast("double")).alias("share")))


GENRE_SHARE_BY_MONTH_SQL = """
WITH r AS (SELECT movieId,
                  CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS DATE) AS month
           FROM ratings WHERE rating IS NOT NULL AND movieId IN (SELECT movieId FROM movies)),
t AS (SELECT month, count(*) AS total FROM r GROUP BY month),
g AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies),
c AS (SELECT r.month, g.genre, count(*) AS rating_count FROM r JOIN g USING (movieId)
      WHERE g.genre <> '' AND g.genre <> '(no genres listed)' GROUP BY 1, 2)
SELECT c.month, c.genre, c.rating_count, CAST(c.rating_count AS DOUBLE) / t.total AS share
FROM c JOIN t USING (month)
"""


def user_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Users grouped by the month of their first rating, and how many rate again later.

    Every rating row is activity.  For each cohort (first-rating month) and
    each number of months since it: active_users, the cohort's users with a
    rating in that month; cohort_size; retention = active_users / cohort_size.
    Activity is reduced to distinct (user, month) pairs first, so a heavy
    user contributes at most one row per month, and the first month comes
    from a window over those pairs (at most one row per month per user).
    """
    active = (ratings.select("userId", epoch_month("timestamp").alias("month")).distinct()
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy("userId"))))
    since = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month")).cast("int")
    counts = (active.groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Every user is active in the cohort month, so month 0 gives the cohort size.
    size = F.sum(F.when(F.col("months_since") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "active_users", "cohort_size",
                    (F.col("active_users") / F.col("cohort_size").cast("double")).alias("retention")))


USER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT userId,
                  CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS DATE) AS month
           FROM ratings),
f AS (SELECT userId, min(month) AS cohort_month FROM a GROUP BY userId),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
x AS (SELECT f.cohort_month,
             CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month) AS INTEGER)
               AS months_since,
             count(*) AS active_users
      FROM a JOIN f USING (userId) GROUP BY 1, 2)
SELECT x.cohort_month, x.months_since, x.active_users, s.cohort_size,
       CAST(x.active_users AS DOUBLE) / s.cohort_size AS retention
FROM x JOIN s USING (cohort_month)
"""


SECONDS_PER_YEAR = 365 * 86400


def movie_rating_drift(ratings: DataFrame, movies: DataFrame, min_count: int = 20,
                       period: int = 5 * SECONDS_PER_YEAR) -> DataFrame:
    """How a movie's mean rating moves after its first five years of ratings.

    For each catalogued movie, its non-null ratings split at ``period``
    seconds after its first rating: early ratings before, late ratings from
    then on.  Movies with at least ``min_count`` ratings in both periods get
    one row: movieId, title, early_count, early_avg, late_count, late_avg,
    drift (late_avg - early_avg).  The first-rating time per movie reaches
    the rating rows through a size-checked lookup join, so a movie holding a
    large share of the ratings is still spread over many tasks.
    """
    rated = (ratings.filter(F.col("rating").isNotNull())
             .select("movieId", "rating", "timestamp")
             .join(movies.select("movieId"), "movieId", "left_semi"))
    first = rated.groupBy("movieId").agg(F.min("timestamp").alias("first_ts"))
    early = F.col("timestamp") < F.col("first_ts") + F.lit(period)
    stats = (lookup_join(rated, first, "movieId", "inner")
             .groupBy("movieId")
             .agg(F.count(F.when(early, F.lit(1))).alias("early_count"),
                  F.avg(F.when(early, F.col("rating"))).alias("early_avg"),
                  F.count(F.when(~early, F.lit(1))).alias("late_count"),
                  F.avg(F.when(~early, F.col("rating"))).alias("late_avg")))
    return (stats.filter((F.col("early_count") >= F.lit(min_count)) & (F.col("late_count") >= F.lit(min_count)))
            .join(movies.select("movieId", "title"), "movieId")
            .select("movieId", "title", "early_count", "early_avg", "late_count", "late_avg",
                    (F.col("late_avg") - F.col("early_avg")).alias("drift")))


MOVIE_RATING_DRIFT_SQL = """
WITH r AS (SELECT movieId, rating, timestamp FROM ratings
           WHERE rating IS NOT NULL AND movieId IN (SELECT movieId FROM movies)),
f AS (SELECT movieId, min(timestamp) AS first_ts FROM r GROUP BY movieId),
p AS (SELECT r.movieId,
             count(*) FILTER (WHERE r.timestamp < f.first_ts + 157680000) AS early_count,
             avg(r.rating) FILTER (WHERE r.timestamp < f.first_ts + 157680000) AS early_avg,
             count(*) FILTER (WHERE r.timestamp >= f.first_ts + 157680000) AS late_count,
             avg(r.rating) FILTER (WHERE r.timestamp >= f.first_ts + 157680000) AS late_avg
      FROM r JOIN f USING (movieId) GROUP BY r.movieId)
SELECT p.movieId, m.title, early_count, early_avg, late_count, late_avg, late_avg - early_avg AS drift
FROM p JOIN movies m USING (movieId)
WHERE early_count >= 20 AND late_count >= 20
"""


def run_genre_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return genre_share_by_month(c.ratings, c.movies)


def run_user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_cohort_retention(Catalog(spark, data_dir).ratings)


def run_movie_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return movie_rating_drift(c.ratings, c.movies)
