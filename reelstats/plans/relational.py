"""Projections, filters, joins, aggregates and sorts over the catalog tables.

These are the relational steps the reports are made of, each usable on its
own.  Joins of rating rows to the catalog go through
:func:`reelstats.operators.skew.lookup_join`: the catalog is broadcast when a
count shows it is small, and otherwise the shuffle join salts the movies that
hold a large share of the (skewed) rating feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import (
    NO_GENRES, contains_word, genre_count, has_release_year, midnight_epoch, year_label)
from reelstats.operators.ranking import top_n
from reelstats.operators.skew import lookup_join
from reelstats.plans.reports import DEFAULT_BEGIN, DEFAULT_END, tagged_movies
from reelstats.plans.shared import mean_of, movie_rating_totals
from reelstats.sources.tables import Catalog


# -- projections and derived columns -----------------------------------------

def project_columns(ratings: DataFrame) -> DataFrame:
    """movieId and rating of every rating row, nothing dropped."""
    return ratings.select("movieId", "rating")


PROJECT_COLUMNS_SQL = "SELECT movieId, rating FROM ratings"


def derive_columns(movies: DataFrame) -> DataFrame:
    """Each movie's genre count and a constant column ``one``."""
    return (movies.select("movieId", genre_count("genres").alias("genre_count"))
            .withColumn("one", F.lit(1)))


DERIVE_COLUMNS_SQL = r"""
SELECT movieId, CAST(len(string_split(genres, '|')) AS INTEGER) AS genre_count, 1 AS one FROM movies
"""


# -- filters -------------------------------------------------------------------

def filter_regex(movies: DataFrame) -> DataFrame:
    """Movies whose title carries a '(dddd)' year anywhere."""
    return movies.filter(has_release_year("title"))


FILTER_REGEX_SQL = r"SELECT * FROM movies WHERE regexp_matches(title, '\(\d{4}\)')"


def filter_word(tags: DataFrame, word: str = "comedy") -> DataFrame:
    """Tag rows whose tag contains ``word`` as a whole word, any letter case."""
    return tags.filter(contains_word("tag", word))


FILTER_WORD_SQL = r"""
SELECT * FROM tags
WHERE regexp_matches(tag, '(?i)(^|[^\p{L}\p{Mn}\p{Nd}_])\p{Mn}*comedy($|[^\p{L}\p{Mn}\p{Nd}_])')
"""


def filter_not_contains(movies: DataFrame, text: str = NO_GENRES) -> DataFrame:
    """Movies whose genres do not contain ``text``; NULL genres are dropped too."""
    return movies.filter(~F.col("genres").contains(text))


FILTER_NOT_CONTAINS_SQL = "SELECT * FROM movies WHERE NOT contains(genres, '(no genres listed)')"


def filter_date_range(ratings: DataFrame, begin: str = DEFAULT_BEGIN, end: str = DEFAULT_END,
                      tz: str = "UTC") -> DataFrame:
    """Rating rows from midnight of ``begin`` to midnight of ``end``, both inclusive.

    The bounds become long literals, so the filter reaches the Parquet scan.
    """
    lo, hi = midnight_epoch(begin, tz), midnight_epoch(end, tz)
    return ratings.filter(F.col("timestamp").between(F.lit(lo), F.lit(hi)))


FILTER_DATE_RANGE_SQL = "SELECT * FROM ratings WHERE timestamp BETWEEN 1330905600 AND 1346025600"


# -- joins ---------------------------------------------------------------------

def join_left(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row with its movie's genres; NULL for unknown movies."""
    rows = ratings.select("userId", "movieId", "rating")
    return (lookup_join(rows, movies.select("movieId", "genres"), "movieId", "left")
            .select("movieId", "userId", "rating", "genres"))


JOIN_LEFT_SQL = """
SELECT r.movieId, r.userId, r.rating, m.genres FROM ratings r LEFT JOIN movies m USING (movieId)
"""


def join_inner(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating of a catalogued movie, paired with that movie's genres."""
    rows = ratings.select("movieId", "rating")
    return (lookup_join(rows, movies.select("movieId", "genres"), "movieId", "inner")
            .select("rating", "genres"))


JOIN_INNER_SQL = "SELECT r.rating, m.genres FROM ratings r JOIN movies m USING (movieId)"


def rating_counts(ratings: DataFrame) -> DataFrame:
    """(movieId, rating_count): rating rows per movie, every row counting."""
    return ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("rating_count"))


def most_rated(ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` movies with the most rating rows, ties by movieId."""
    return top_n(rating_counts(ratings), [F.desc("rating_count"), F.asc("movieId")], n)


def join_top_n(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Title and genres of the ``n`` most rated movies; uncatalogued ids drop out."""
    # At most n rows: the broadcast side is bounded by the parameter.
    return (F.broadcast(most_rated(ratings, n))
            .join(movies.select("movieId", "title", "genres"), "movieId")
            .select("movieId", "rating_count", "title", "genres"))


JOIN_TOP_N_SQL = """
SELECT t.movieId, t.rating_count, m.title, m.genres
FROM (SELECT movieId, count(*) AS rating_count FROM ratings
      GROUP BY movieId ORDER BY rating_count DESC, movieId LIMIT 10) t
JOIN movies m USING (movieId)
"""


# -- aggregates ----------------------------------------------------------------

def group_sum(movies: DataFrame) -> DataFrame:
    """Sum of a literal one per release-year label such as '(1995)'."""
    return (movies.filter(has_release_year("title"))
            .groupBy(year_label("title").alias("year_label"))
            .agg(F.sum(F.lit(1)).cast("long").alias("total")))


GROUP_SUM_SQL = r"""
SELECT regexp_extract(title, '\(\d{4}\)', 0) AS year_label, CAST(sum(1) AS BIGINT) AS total
FROM movies WHERE regexp_matches(title, '\(\d{4}\)') GROUP BY 1
"""


def group_count(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie, catalogued or not."""
    return rating_counts(ratings)


GROUP_COUNT_SQL = "SELECT movieId, count(*) AS rating_count FROM ratings GROUP BY movieId"


def group_avg(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per whole genres text over catalogued movies.

    A group whose ratings are all NULL is kept with a NULL mean.  Ratings are
    reduced per movie before the catalog join.
    """
    per_movie = movie_rating_totals(ratings.select("movieId", "rating"))
    return (per_movie.join(movies.select("movieId", "genres"), "movieId")
            .groupBy("genres")
            .agg(F.sum("rating_sum").alias("rating_sum"),
                 F.sum("rating_count").alias("rating_count"))
            .select("genres", mean_of().alias("avg_rating")))


GROUP_AVG_SQL = """
SELECT m.genres, avg(r.rating) AS avg_rating FROM ratings r JOIN movies m USING (movieId) GROUP BY m.genres
"""


def global_avg(ratings: DataFrame) -> DataFrame:
    """Mean of every non-null rating in the feed."""
    return ratings.agg(F.avg("rating").alias("avg_rating"))


GLOBAL_AVG_SQL = "SELECT avg(rating) AS avg_rating FROM ratings"


def global_sum(tags: DataFrame, word: str = "comedy") -> DataFrame:
    """Number of tag rows containing ``word``; NULL when none does."""
    return (tags.filter(contains_word("tag", word))
            .agg(F.sum(F.lit(1)).cast("long").alias("total")))


GLOBAL_SUM_SQL = r"""
SELECT CAST(sum(1) AS BIGINT) AS total FROM tags
WHERE regexp_matches(tag, '(?i)(^|[^\p{L}\p{Mn}\p{Nd}_])\p{Mn}*comedy($|[^\p{L}\p{Mn}\p{Nd}_])')
"""


def distinct_values(movies: DataFrame) -> DataFrame:
    """The distinct whole genres texts, NULL included."""
    return movies.select("genres").distinct()


DISTINCT_VALUES_SQL = "SELECT DISTINCT genres FROM movies"


def dedup_by_key(tags: DataFrame, word: str = "comedy") -> DataFrame:
    """The distinct movies with a tag containing ``word``."""
    return tagged_movies(tags, word)


DEDUP_BY_KEY_SQL = r"""
SELECT DISTINCT movieId FROM tags
WHERE regexp_matches(tag, '(?i)(^|[^\p{L}\p{Mn}\p{Nd}_])\p{Mn}*comedy($|[^\p{L}\p{Mn}\p{Nd}_])')
"""


# -- sorts ---------------------------------------------------------------------

def sort_asc(movies: DataFrame) -> DataFrame:
    """The catalog by title ascending in binary order, NULL first, then movieId."""
    return movies.orderBy(F.asc_nulls_first("title"), F.asc("movieId"))


SORT_ASC_SQL = "SELECT * FROM movies ORDER BY title ASC NULLS FIRST, movieId"


def sort_desc(movies: DataFrame) -> DataFrame:
    """The catalog by genres descending in binary order, NULL last, then movieId."""
    return movies.orderBy(F.desc_nulls_last("genres"), F.asc("movieId"))


SORT_DESC_SQL = "SELECT * FROM movies ORDER BY genres DESC NULLS LAST, movieId"


def top_n_movies(ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` movies with the most rating rows, catalogued or not."""
    return most_rated(ratings, n)


TOP_N_SQL = """
SELECT movieId, count(*) AS rating_count FROM ratings
GROUP BY movieId ORDER BY rating_count DESC, movieId LIMIT 10
"""


# -- jobs over a data folder -------------------------------------------------

def run_project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_columns(Catalog(spark, data_dir).ratings)


def run_derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive_columns(Catalog(spark, data_dir).movies)


def run_filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_regex(Catalog(spark, data_dir).movies)


def run_filter_word(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_word(Catalog(spark, data_dir).tags)


def run_filter_not_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_not_contains(Catalog(spark, data_dir).movies)


def run_filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_date_range(Catalog(spark, data_dir).ratings)


def run_join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return join_left(c.ratings, c.movies)


def run_join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return join_inner(c.ratings, c.movies)


def run_join_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return join_top_n(c.ratings, c.movies)


def run_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_sum(Catalog(spark, data_dir).movies)


def run_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_count(Catalog(spark, data_dir).ratings)


def run_group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return group_avg(c.ratings, c.movies)


def run_global_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_avg(Catalog(spark, data_dir).ratings)


def run_global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_sum(Catalog(spark, data_dir).tags)


def run_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_values(Catalog(spark, data_dir).movies)


def run_dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_by_key(Catalog(spark, data_dir).tags)


def run_sort_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_asc(Catalog(spark, data_dir).movies)


def run_sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_desc(Catalog(spark, data_dir).movies)


def run_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_n_movies(Catalog(spark, data_dir).ratings)
