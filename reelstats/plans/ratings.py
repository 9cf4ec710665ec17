"""Analyses of the rating feed: per movie, per user, per period, and its hygiene.

The feed is the largest table and is skewed (one movie may hold a large share
of all rows; user activity is heavy-tailed).  The analyses therefore reduce
rating rows per movie or per (movie, period) with partial aggregation before
any join to the catalog, and route the few row-level joins through
:func:`reelstats.operators.skew.lookup_join`, which broadcasts a catalog
of checked size or else salts the hot movies of a shuffle join.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.columns import (
    SECONDS_PER_DAY, epoch_month, epoch_year, has_release_year, movie_genre_set, release_year)
from reelstats.operators.ranking import top_k_per_group, top_n
from reelstats.operators.sessions import session_summary
from reelstats.operators.skew import lookup_join
from reelstats.plans.relational import rating_counts
from reelstats.plans.shared import clean_movie_genres, exact_movie_genres, mean_of, movie_rating_totals
from reelstats.sources.tables import SCHEMAS, Catalog
from reelstats.sources.workspace import run_folder

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]


# -- per movie -----------------------------------------------------------------

def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogued movie: count, distinct raters, mean, min and max of its non-null ratings."""
    stats = (ratings.filter(F.col("rating").isNotNull())
             .groupBy("movieId")
             .agg(F.count(F.lit(1)).alias("rating_count"),
                  F.count_distinct("userId").alias("user_count"),
                  F.avg("rating").alias("avg_rating"),
                  F.min("rating").alias("min_rating"),
                  F.max("rating").alias("max_rating")))
    return (movies.select("movieId", "title").join(stats, "movieId", "left")
            .select("movieId", "title",
                    F.coalesce("rating_count", F.lit(0)).alias("rating_count"),
                    F.coalesce("user_count", F.lit(0)).alias("user_count"),
                    "avg_rating", "min_rating", "max_rating"))


MOVIE_RATING_STATS_SQL = """
SELECT m.movieId, m.title, coalesce(s.rating_count, 0) AS rating_count,
       coalesce(s.user_count, 0) AS user_count, s.avg_rating, s.min_rating, s.max_rating
FROM movies m LEFT JOIN (
  SELECT movieId, count(*) AS rating_count, count(DISTINCT userId) AS user_count,
         avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY movieId) s USING (movieId)
"""


def top_rated_movies(ratings: DataFrame, movies: DataFrame, n: int = 20,
                     min_count: int = 50) -> DataFrame:
    """The ``n`` best-rated catalogued movies with at least ``min_count`` ratings.

    Ranked by mean descending, then rating count descending, then movieId.
    """
    per_movie = movie_rating_totals(ratings.select("movieId", "rating"))
    order = [F.desc("avg_rating"), F.desc("rating_count"), F.asc("movieId")]
    qualified = (per_movie.filter(F.col("rating_count") >= F.lit(min_count))
                 .join(movies.select("movieId", "title"), "movieId")
                 .select("movieId", "title", "rating_count", mean_of().alias("avg_rating")))
    best = top_n(qualified, order, n)
    # Ranking n rows in one partition: bounded by the parameter.
    return (best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
                .select("rank", "movieId", "title", "rating_count", "avg_rating"))


TOP_RATED_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, movieId) AS INTEGER) AS rank,
       movieId, title, rating_count, avg_rating
FROM (SELECT m.movieId, m.title, count(*) AS rating_count, avg(r.rating) AS avg_rating
      FROM ratings r JOIN movies m USING (movieId) WHERE r.rating IS NOT NULL
      GROUP BY m.movieId, m.title HAVING count(*) >= 50)
ORDER BY rank LIMIT 20
"""


def release_year_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating volume, movies rated and mean rating by the rated movie's release year."""
    per_movie = movie_rating_totals(ratings.select("movieId", "rating"))
    years = (movies.filter(has_release_year("title"))
             .select("movieId", release_year("title").alias("release_year")))
    return (per_movie.filter(F.col("rating_count") > 0)
            .join(years, "movieId")
            .groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 F.sum("rating_count").alias("rating_count"),
                 F.sum("rating_sum").alias("rating_sum"))
            .select("release_year", "movie_count", "rating_count", mean_of().alias("avg_rating"))
            .orderBy("release_year"))


RELEASE_YEAR_RATING_SQL = r"""
SELECT CAST(regexp_extract(m.title, '\((\d{4})\)', 1) AS INTEGER) AS release_year,
       count(DISTINCT r.movieId) AS movie_count, count(*) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r JOIN movies m USING (movieId)
WHERE r.rating IS NOT NULL AND regexp_matches(m.title, '\(\d{4}\)')
GROUP BY 1 ORDER BY 1
"""


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-rated movies of each genre, ties by movieId."""
    counts = rating_counts(ratings)
    genres = (movies.select("movieId", "title", "genres")
              .join(counts, "movieId")
              .select("movieId", "title", "rating_count",
                      F.explode(movie_genre_set("genres")).alias("genre")))
    ranked = top_k_per_group(genres, ["genre"], [F.desc("rating_count"), F.asc("movieId")], k)
    return ranked.select("genre", "rank", "movieId", "title", "rating_count")


TOP_MOVIES_PER_GENRE_SQL = """
WITH c AS (SELECT movieId, count(*) AS rating_count FROM ratings GROUP BY movieId),
g AS (SELECT DISTINCT movieId, title, unnest(string_split(genres, '|')) AS genre FROM movies),
j AS (SELECT g.genre, c.movieId, g.title, c.rating_count FROM c JOIN g USING (movieId)
      WHERE g.genre <> '' AND g.genre <> '(no genres listed)'),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating_count DESC, movieId) AS rk FROM j)
SELECT genre, CAST(rk AS INTEGER) AS rank, movieId, title, rating_count FROM r WHERE rk <= 5
"""


# -- per period ----------------------------------------------------------------

def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per stored rating value, NULL included, in ascending value order."""
    return (ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count"))
            .orderBy(F.asc_nulls_first("rating")))


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS rating_count FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST
"""


def ratings_per_month(ratings: DataFrame) -> DataFrame:
    """Rows, distinct raters and mean rating per UTC calendar month of the rating time."""
    return (ratings.groupBy(epoch_month("timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("rating_count"),
                 F.count_distinct("userId").alias("user_count"),
                 F.avg("rating").alias("avg_rating"))
            .orderBy("month"))


RATINGS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS rating_count, count(DISTINCT userId) AS user_count, avg(rating) AS avg_rating
FROM ratings GROUP BY 1 ORDER BY 1
"""


def genre_rating_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating count and mean per (UTC year of the rating, genre)."""
    per_movie_year = movie_rating_totals(
        ratings.select("movieId", "rating", epoch_year("timestamp").alias("year")), "year")
    return (per_movie_year.join(exact_movie_genres(movies), "movieId")
            .groupBy("year", "genre")
            .agg(F.sum("rating_count").alias("rating_count"),
                 F.sum("rating_sum").alias("rating_sum"))
            .filter(F.col("rating_count") > 0)
            .select("year", "genre", "rating_count", mean_of().alias("avg_rating")))


GENRE_RATING_BY_YEAR_SQL = """
SELECT CAST(year(DATE '1970-01-01' + CAST(floor(r.timestamp / 86400) AS INTEGER)) AS INTEGER) AS year,
       g.genre, count(*) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r
JOIN (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies) g USING (movieId)
WHERE r.rating IS NOT NULL GROUP BY 1, 2
"""


#: Ratings for each task that adds up the windows of :func:`trending_movies_weekly`.
WINDOW_TASK_ROWS = 250_000


def trending_movies_weekly(ratings: DataFrame, top: int = 3, days: int = 7) -> DataFrame:
    """Top movies of every ``days``-day window of event time, one window per UTC midnight.

    Ratings are first counted per (day, movie); each daily count then feeds
    the ``days`` windows that contain its day, so the expansion works on the
    daily totals, not on rating rows.  The totals are dealt out by movie first,
    to more tasks the more ratings there are: each task adds up the windows of
    its own movies, and only its best ``top`` of a window leave it.
    """
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(ratings.count() / WINDOW_TASK_ROWS))
    daily = (ratings.groupBy(F.floor(F.col("timestamp") / F.lit(SECONDS_PER_DAY)).cast("int").alias("day"),
                             "movieId")
             .agg(F.count(F.lit(1)).alias("n")))
    windows = (daily.repartition(tasks, "movieId").select("movieId", "n", F.explode(
                   F.sequence(F.col("day") - F.lit(days - 1), F.col("day"))).alias("start"))
               .groupBy("start", "movieId").agg(F.sum("n").alias("rating_count")))
    ranked = top_k_per_group(windows, ["start"], [F.desc("rating_count"), F.asc("movieId")], top)
    return ranked.select(F.date_from_unix_date("start").alias("window_start"),
                         "rank", "movieId", "rating_count")


TRENDING_MOVIES_WEEKLY_SQL = """
WITH d AS (SELECT CAST(floor(timestamp / 86400) AS INTEGER) AS day, movieId, count(*) AS n
           FROM ratings GROUP BY 1, 2),
w AS (SELECT s.start, d.movieId, sum(d.n) AS rating_count
      FROM d, LATERAL (SELECT unnest(range(d.day - 6, d.day + 1)) AS start) s GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY start ORDER BY rating_count DESC, movieId) AS rk FROM w)
SELECT DATE '1970-01-01' + CAST(start AS INTEGER) AS window_start, CAST(rk AS INTEGER) AS rank,
       movieId, CAST(rating_count AS BIGINT) AS rating_count
FROM r WHERE rk <= 3
"""


# -- per user ------------------------------------------------------------------

def user_genre_preferences(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's rating count and mean rating per genre.

    Rating rows meet the genres of their movie through a size-checked lookup
    join (broadcast when the catalog is small, salted for hot movies
    otherwise); the (user, genre) totals are then aggregated partially before
    their shuffle.  Reducing per (user,
    movie) first would cost a shuffle of the whole feed for almost no
    reduction, since a user rarely rates a movie twice.
    """
    rated = ratings.filter(F.col("rating").isNotNull()).select("userId", "movieId", "rating")
    joined = lookup_join(rated, clean_movie_genres(movies), "movieId", "inner")
    return (joined.groupBy("userId", "genre")
            .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating")))


USER_GENRE_PREFERENCES_SQL = """
WITH g AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT r.userId, g.genre, count(*) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r JOIN g USING (movieId)
WHERE r.rating IS NOT NULL AND g.genre <> '' AND g.genre <> '(no genres listed)'
GROUP BY 1, 2
"""


def user_activity(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per user: ratings and tags given, movies rated, mean rating, first and last rating time."""
    rated = (ratings.groupBy("userId")
             .agg(F.count(F.lit(1)).alias("rating_count"),
                  F.count_distinct("movieId").alias("movie_count"),
                  F.avg("rating").alias("avg_rating"),
                  F.min("timestamp").alias("first_rating_ts"),
                  F.max("timestamp").alias("last_rating_ts")))
    tagged = tags.groupBy("userId").agg(F.count(F.lit(1)).alias("tag_count"))
    return (rated.join(tagged, "userId", "full")
            .select("userId",
                    F.coalesce("rating_count", F.lit(0)).alias("rating_count"),
                    F.coalesce("movie_count", F.lit(0)).alias("movie_count"),
                    "avg_rating", "first_rating_ts", "last_rating_ts",
                    F.coalesce("tag_count", F.lit(0)).alias("tag_count")))


USER_ACTIVITY_SQL = """
WITH r AS (SELECT userId, count(*) AS rating_count, count(DISTINCT movieId) AS movie_count,
                  avg(rating) AS avg_rating, min(timestamp) AS first_rating_ts, max(timestamp) AS last_rating_ts
           FROM ratings GROUP BY userId),
t AS (SELECT userId, count(*) AS tag_count FROM tags GROUP BY userId)
SELECT coalesce(r.userId, t.userId) AS userId, coalesce(r.rating_count, 0) AS rating_count,
       coalesce(r.movie_count, 0) AS movie_count, r.avg_rating, r.first_rating_ts, r.last_rating_ts,
       coalesce(t.tag_count, 0) AS tag_count
FROM r FULL OUTER JOIN t ON r.userId = t.userId
"""


def rating_sessions(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    """Each user's rating sessions: runs with at most ``gap`` seconds between ratings."""
    s = session_summary(ratings.select("userId", "movieId", "timestamp"),
                        "userId", "timestamp", gap, item="movieId")
    return s.select("userId", "session_start", "session_end",
                    F.col("event_count").alias("rating_count"),
                    F.col("item_count").alias("movie_count"))


RATING_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT userId, timestamp FROM ratings),
o AS (SELECT userId, timestamp, lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) AS prev FROM t),
s AS (SELECT userId, timestamp,
             sum(CASE WHEN prev IS NULL OR timestamp - prev > 1800 THEN 1 ELSE 0 END)
               OVER (PARTITION BY userId ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT r.userId, min(r.timestamp) AS session_start, max(r.timestamp) AS session_end,
       count(*) AS rating_count, count(DISTINCT r.movieId) AS movie_count
FROM ratings r JOIN s USING (userId, timestamp) GROUP BY r.userId, s.sid
"""


# -- feed hygiene ----------------------------------------------------------------

def dedup_ratings(ratings: DataFrame) -> DataFrame:
    """The feed without exact re-deliveries (NULL ratings compare equal)."""
    return ratings.select(*RATING_COLUMNS).distinct()


DEDUP_RATINGS_SQL = "SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings"


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Current rating per (user, movie): greatest timestamp wins, then greatest rating.

    Judged by event time, so late arrivals are placed correctly.  ``max`` of a
    (timestamp, rating) struct is a partial aggregate, so re-ratings of one
    pair are reduced before the shuffle.
    """
    return (ratings.filter(F.col("rating").isNotNull())
            .groupBy("userId", "movieId")
            .agg(F.max(F.struct("timestamp", "rating")).alias("_w"))
            .select("userId", "movieId", F.col("_w.rating").alias("rating"),
                    F.col("_w.timestamp").alias("timestamp")))


LATEST_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL) WHERE rn = 1
"""


def write_current_ratings(current: DataFrame, folder: str) -> None:
    """Write a current-ratings table (one row per user and movie) as Parquet."""
    current.select(*RATING_COLUMNS).write.mode("overwrite").parquet(folder)


def check_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with ``reason``: the first failed check, or NULL when valid.

    Checks in order: 'null_rating', 'off_scale' (outside 0.5..5.0 or not a
    multiple of 0.5), 'unknown_movie' (movieId not in the catalog).
    """
    rows = ratings.select(*RATING_COLUMNS)
    known = movies.select("movieId").distinct().withColumn("_known", F.lit(True))
    joined = lookup_join(rows, known, "movieId", "left")
    r = F.col("rating")
    on_scale = (r >= 0.5) & (r <= 5.0) & (r * 2 == F.floor(r * 2))
    reason = (F.when(r.isNull(), F.lit("null_rating"))
               .when(~on_scale, F.lit("off_scale"))
               .when(F.col("_known").isNull(), F.lit("unknown_movie")))
    return joined.select(*RATING_COLUMNS, reason.alias("reason"))


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The rating rows passing every check, unchanged."""
    return check_ratings(ratings, movies).filter(F.col("reason").isNull()).select(*RATING_COLUMNS)


def rating_rejects(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The rating rows failing a check, with the first failed check as ``reason``."""
    return check_ratings(ratings, movies).filter(F.col("reason").isNotNull())


VALIDATE_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp FROM ratings
WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)
  AND movieId IN (SELECT movieId FROM movies)
"""

RATING_REJECTS_SQL = """
SELECT * FROM (
  SELECT userId, movieId, rating, timestamp,
         CASE WHEN rating IS NULL THEN 'null_rating'
              WHEN NOT (rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)) THEN 'off_scale'
              WHEN movieId NOT IN (SELECT movieId FROM movies) THEN 'unknown_movie' END AS reason
  FROM ratings) WHERE reason IS NOT NULL
"""


def write_checked_ratings(ratings: DataFrame, movies: DataFrame, folder: str) -> tuple[str, str]:
    """Check the feed once and write the clean table and the quarantine table.

    One job writes both, partitioned by outcome: ``folder/outcome=valid`` holds
    the valid rows, ``folder/outcome=rejected`` the rejected rows with their
    reason.  Returns the two table paths.
    """
    checked = check_ratings(ratings, movies).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))
    checked.write.mode("overwrite").partitionBy("outcome").parquet(folder)
    return f"{folder}/outcome=valid", f"{folder}/outcome=rejected"


def read_checked(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    """Rows of one outcome of a folder written by :func:`write_checked_ratings`."""
    schema = T.StructType(SCHEMAS["ratings"].fields + [
        T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())])
    return spark.read.schema(schema).parquet(folder).filter(F.col("outcome") == F.lit(outcome))


def sample_ratings(ratings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample: each row kept independently with ``fraction``.

    A row of a Parquet table is chosen by a hash of its file name, its position
    there and the seed, so the sample is the same however Spark splits the files.
    Rows from elsewhere have no such position; their sample is repeatable only
    while they arrive in the same partitions.
    """
    try:
        placed = ratings.select("*", F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)).alias("_draw"))
    except AnalysisException:
        return ratings.sample(withReplacement=False, fraction=fraction, seed=seed)
    draws = 1 << 40
    return placed.where(F.pmod("_draw", F.lit(draws)) < F.lit(int(fraction * draws))).drop("_draw")


# -- rating habits ---------------------------------------------------------------

#: Half stars can be given since 2003-02-18 00:00 UTC.
HALF_STARS_SINCE = 1_045_526_400


def half_star_shift(ratings: DataFrame) -> DataFrame:
    """Users who rated before and after half stars became possible, with both habits.

    Per period: counted rows, mean rating and the share of whole-star ratings.
    Rows with a NULL rating are ignored.  One partial aggregation per user.
    """
    after = F.col("timestamp") >= F.lit(HALF_STARS_SINCE)
    whole = (F.col("rating") == F.floor("rating")).cast("double")
    periods = {"before": ~after, "after": after}
    return (ratings.where(F.col("rating").isNotNull()).groupBy("userId")
            .agg(*[column.alias(f"{name}_{what}") for name, inside in periods.items() for what, column in (
                ("count", F.count(F.when(inside, 1))), ("avg", F.avg(F.when(inside, F.col("rating")))),
                ("whole_share", F.avg(F.when(inside, whole))))])
            .where("before_count > 0 and after_count > 0"))


HALF_STAR_SHIFT_SQL = """
SELECT b.*, a.after_count, a.after_avg, a.after_whole_share FROM
 (SELECT userId, count(*) AS before_count, avg(rating) AS before_avg,
         avg(CAST(rating = floor(rating) AS INT)) AS before_whole_share
  FROM ratings WHERE rating IS NOT NULL AND timestamp < 1045526400 GROUP BY userId) b
 JOIN (SELECT userId, count(*) AS after_count, avg(rating) AS after_avg,
              avg(CAST(rating = floor(rating) AS INT)) AS after_whole_share
  FROM ratings WHERE rating IS NOT NULL AND timestamp >= 1045526400 GROUP BY userId) a USING (userId)
"""


# -- jobs over a data folder -------------------------------------------------

def run_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return movie_rating_stats(c.ratings, c.movies)


def run_top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return top_rated_movies(c.ratings, c.movies)


def run_release_year_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return release_year_rating(c.ratings, c.movies)


def run_top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return top_movies_per_genre(c.ratings, c.movies)


def run_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(Catalog(spark, data_dir).ratings)


def run_ratings_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_per_month(Catalog(spark, data_dir).ratings)


def run_genre_rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return genre_rating_by_year(c.ratings, c.movies)


def run_trending_movies_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_movies_weekly(Catalog(spark, data_dir).ratings)


def run_user_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return user_genre_preferences(c.ratings, c.movies)


def run_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return user_activity(c.ratings, c.tags)


def run_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_sessions(Catalog(spark, data_dir).ratings)


def run_dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_ratings(Catalog(spark, data_dir).ratings)


def run_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-wins ratings written as the current-ratings table and read back."""
    folder = run_folder(spark, "current_ratings")
    write_current_ratings(latest_ratings(Catalog(spark, data_dir).ratings), folder)
    return spark.read.schema(SCHEMAS["ratings"]).parquet(folder)


def run_validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and quarantine tables; return the clean one."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "checked_ratings")
    write_checked_ratings(c.ratings, c.movies, folder)
    return read_checked(spark, folder, "valid").select(*RATING_COLUMNS)


def run_rating_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected rating rows, without writing the valid ones anywhere."""
    c = Catalog(spark, data_dir)
    return rating_rejects(c.ratings, c.movies)


def run_half_star_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return half_star_shift(Catalog(spark, data_dir).ratings)


def run_sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_ratings(Catalog(spark, data_dir).ratings)
