"""The rating feed over time: what was known before each rating, and sudden floods of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import SECONDS_PER_DAY
from reelstats.operators.skew import frequent_keys, lookup_join
from reelstats.plans.ratings import RATING_COLUMNS, dedup_ratings
from reelstats.sources.tables import Catalog
from reelstats.sources.workspace import shared_root


def _readable_ratings(ratings: DataFrame) -> DataFrame:
    """The feed without re-deliveries and null ratings, checkpointed because several steps read it."""
    shared_root(ratings.sparkSession)   # makes sure a checkpoint folder is set
    return dedup_ratings(ratings.where(F.col("rating").isNotNull())).checkpoint(eager=True)


def _with_record(rows: DataFrame, feed: DataFrame, key: str, prefix: str) -> DataFrame:
    """``rows`` with count and mean of the ratings in ``feed`` that have the same ``key`` and an earlier time.

    Rows are shuffled once, by their key.  Only a key that holds at least 1% of
    the feed is cut into days, so that its rows are spread over many tasks; what
    it had before each day comes from daily totals, of which there are at most
    a hundred times the days of the feed.
    """
    hot = frequent_keys(feed, key)
    day = F.when(F.col(key).isin(hot), F.floor(F.col("timestamp") / SECONDS_PER_DAY)) if hot else F.lit(None).cast("long")
    earlier = Window.partitionBy(key, "_day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    timed = F.when(F.col("timestamp").isNotNull(), F.col("rating"))
    count, total = F.count(timed).over(earlier), F.coalesce(F.sum(timed).over(earlier), F.lit(0.0))
    out = rows.withColumn("_day", day).withColumn("_count", count).withColumn("_sum", total)
    if hot:
        before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        days = (feed.withColumn("_day", day).where(F.col("_day").isNotNull()).groupBy(key, "_day")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
                .select(key, "_day", F.sum("n").over(before).alias("_n"), F.sum("total").over(before).alias("_total")))
        out = (out.join(F.broadcast(days), [key, "_day"], "left")
               .withColumn("_count", F.col("_count") + F.coalesce("_n", F.lit(0)))
               .withColumn("_sum", F.col("_sum") + F.coalesce("_total", F.lit(0.0))))
    return out.select(*rows.columns, F.col("_count").alias(f"{prefix}_prior_count"),
                      F.try_divide("_sum", F.col("_count").cast("double")).alias(f"{prefix}_prior_avg"))


def ratings_with_history(ratings: DataFrame) -> DataFrame:
    """Every distinct readable rating with its user's and its movie's record just before it.

    The record is the number and the mean of the ratings with a smaller timestamp,
    so that a model trained on it sees nothing of the future.  Ratings of the same
    second don't count for each other.  A mean over nothing is null; a rating
    without a timestamp has no record and belongs to none.
    """
    feed = _readable_ratings(ratings)
    return _with_record(_with_record(feed, feed, "userId", "user"), feed, "movieId", "movie").select(
        *RATING_COLUMNS, "user_prior_count", "user_prior_avg", "movie_prior_count", "movie_prior_avg")


RATINGS_WITH_HISTORY_SQL = """
WITH feed AS (SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings WHERE rating IS NOT NULL)
SELECT *, count(*) OVER u AS user_prior_count, avg(rating) OVER u AS user_prior_avg,
       count(*) OVER m AS movie_prior_count, avg(rating) OVER m AS movie_prior_avg
FROM feed
WINDOW u AS (PARTITION BY userId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movieId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def rating_surges(ratings: DataFrame, factor: float = 10, min_count: int = 20) -> DataFrame:
    """Unbroken runs of days on which a movie got far more ratings than usual.

    A surge day has at least ``min_count`` ratings of the movie and ``factor``
    times its daily mean between its first and last rating.  ``one_movie_share``
    is the part of a surge's ratings by users who rated nothing else, which is
    high in campaigns; ``surge_avg`` and ``other_avg`` compare the ratings in the
    surge with those outside all surges of the movie.

    Ratings are counted per movie and day first.  Only those of surge days meet
    the table of users, counted per user.
    """
    feed = (_readable_ratings(ratings).where(F.col("timestamp").isNotNull())
            .withColumn("day", F.floor(F.col("timestamp") / SECONDS_PER_DAY).cast("int")))
    daily = feed.groupBy("movieId", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    whole = daily.groupBy("movieId").agg(
        F.sum("n").alias("all_n"), F.sum("total").alias("all_total"), (F.max("day") - F.min("day") + 1).alias("days"))
    busy = daily.join(whole, "movieId").where(
        (F.col("n") >= min_count) & (F.col("n") * F.col("days") >= F.col("all_n") * F.lit(factor)))
    by_day = Window.partitionBy("movieId").orderBy("day")
    run = Window.partitionBy("movieId", "run")
    busy = (busy.withColumn("run", F.col("day") - F.row_number().over(by_day))
            .withColumn("start", F.min("day").over(run)).drop("run").checkpoint(eager=True))
    quiet = busy.groupBy("movieId").agg(
        F.try_divide(F.first("all_total") - F.sum("total"), (F.first("all_n") - F.sum("n")).cast("double")).alias("other_avg"))

    once = (feed.groupBy("userId").agg(F.min("movieId").alias("low"), F.max("movieId").alias("high"))
            .where("low = high").select("userId", F.lit(True).alias("once")))
    raters = (feed.join(busy.select("movieId", "day", "start"), ["movieId", "day"])
              .groupBy("userId", "movieId", "start").agg(F.count(F.lit(1)).alias("n")))
    single = lookup_join(raters, once, "userId").groupBy("movieId", "start").agg(F.sum("n").alias("single"))
    surges = busy.groupBy("movieId", "start").agg(
        F.max("day").alias("end"), F.sum("n").alias("rating_count"), F.sum("total").alias("total"))
    return (surges.join(single, ["movieId", "start"], "left").join(quiet, "movieId").select(
        "movieId", F.date_from_unix_date("start").alias("start_day"), F.date_from_unix_date("end").alias("end_day"),
        "rating_count", (F.coalesce("single", F.lit(0)) / F.col("rating_count")).alias("one_movie_share"),
        (F.col("total") / F.col("rating_count")).alias("surge_avg"), "other_avg"))


RATING_SURGES_SQL = """
WITH feed AS (SELECT DISTINCT userId, movieId, rating, timestamp, timestamp // 86400 AS day
              FROM ratings WHERE rating IS NOT NULL),
marked AS (SELECT *, min(movieId) OVER (PARTITION BY userId) = max(movieId) OVER (PARTITION BY userId) AS once FROM feed),
whole AS (SELECT movieId, count(*) AS n, max(day) - min(day) + 1 AS days FROM feed GROUP BY movieId),
busy AS (SELECT movieId, day, day - row_number() OVER (PARTITION BY movieId ORDER BY day) AS run
         FROM (SELECT movieId, day, count(*) AS n FROM feed GROUP BY ALL) d JOIN whole w USING (movieId)
         WHERE d.n >= 20 AND d.n * w.days >= 10 * w.n),
other AS (SELECT movieId, avg(rating) AS other_avg FROM feed ANTI JOIN busy USING (movieId, day) GROUP BY movieId)
SELECT movieId, DATE '1970-01-01' + CAST(min(day) AS INT) AS start_day, DATE '1970-01-01' + CAST(max(day) AS INT) AS end_day,
       count(*) AS rating_count, avg(CAST(once AS INT)) AS one_movie_share, avg(rating) AS surge_avg,
       any_value(other_avg) AS other_avg
FROM marked JOIN busy USING (movieId, day) LEFT JOIN other USING (movieId) GROUP BY movieId, run
"""


def run_ratings_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_with_history(Catalog(spark, data_dir).ratings)


def run_rating_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_surges(Catalog(spark, data_dir).ratings)
