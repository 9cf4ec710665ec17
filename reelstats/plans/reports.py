"""The seven catalog reports and the genre vocabulary.

Each report is a pure function from DataFrames to a DataFrame: it reads
nothing, writes nothing and changes no session setting.  The ``run_*``
functions load the tables of a data folder and apply the report; the batch
job that writes all seven as CSV is :func:`run_all_reports`.

The ``*_SQL`` constants state the same results in DuckDB's SQL over tables
registered under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import (
    NO_GENRES, contains_word, genre_count, genre_pieces, has_release_year,
    midnight_epoch, release_year)
from reelstats.operators.ranking import top_n
from reelstats.plans.shared import exact_movie_genres, mean_of, movie_rating_totals
from reelstats.sources.csv_sink import write_and_read_back
from reelstats.sources.tables import Catalog
from reelstats.sources.workspace import run_folder

DEFAULT_BEGIN = "03/05/2012"
DEFAULT_END = "08/27/2012"


# -- 1: releases per year ---------------------------------------------------

def releases_per_year(movies: DataFrame) -> DataFrame:
    """Movies per release year, the year being the first '(dddd)' in the title.

    'X (1984) (2001)' counts under 1984; titles without such a year are
    skipped.  Rows come in ascending year.
    """
    return (movies.filter(has_release_year("title"))
            .groupBy(release_year("title").alias("release_year"))
            .agg(F.count(F.lit(1)).alias("movie_count"))
            .orderBy("release_year"))


RELEASES_PER_YEAR_SQL = r"""
SELECT CAST(regexp_extract(title, '\((\d{4})\)', 1) AS INTEGER) AS release_year,
       count(*) AS movie_count
FROM movies WHERE regexp_matches(title, '\(\d{4}\)')
GROUP BY 1 ORDER BY 1
"""


# -- 2: average genres per movie --------------------------------------------

def avg_genres_per_movie(movies: DataFrame) -> DataFrame:
    """Mean number of genre pieces per movie; NULL genres are left out.

    Empty pieces and repeats count ('A||B' is 3, 'Drama|Drama' is 2) and the
    placeholder counts as one genre.
    """
    return movies.agg(F.avg(genre_count("genres")).alias("avg_genre_count"))


AVG_GENRES_PER_MOVIE_SQL = r"""
SELECT avg(CAST(len(string_split(genres, '|')) AS DOUBLE)) AS avg_genre_count FROM movies
"""


# -- 3: genres ranked by mean rating ----------------------------------------

def genres_by_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per genre, best first, ties by genre name.

    A rating with a non-null value on a catalogued movie counts once in each
    distinct genre piece of that movie, exactly as written.  Ratings are first
    reduced to sums and counts per movie, so the join to the catalog is
    bounded by the number of movies, not ratings.
    """
    return genre_means(movie_rating_totals(ratings.select("movieId", "rating")), movies)


def genre_means(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`genres_by_rating` from per-movie totals (movieId, rating_count, rating_sum)."""
    return (per_movie.join(exact_movie_genres(movies), "movieId")
            .groupBy("genre")
            .agg(F.sum("rating_sum").alias("rating_sum"),
                 F.sum("rating_count").alias("rating_count"))
            .filter(F.col("rating_count") > 0)
            .select("genre", mean_of().alias("avg_rating"))
            .orderBy(F.desc("avg_rating"), F.asc("genre")))


GENRES_BY_RATING_SQL = r"""
SELECT g.genre, avg(r.rating) AS avg_rating
FROM ratings r
JOIN (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies) g
  USING (movieId)
WHERE r.rating IS NOT NULL
GROUP BY g.genre
ORDER BY avg_rating DESC, g.genre
"""


# -- 4: top genre combinations ----------------------------------------------

def genre_combination_means(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per whole genres text (NULL is one group) from per-movie totals."""
    return (per_movie.join(movies.select("movieId", "genres"), "movieId")
            .groupBy("genres")
            .agg(F.sum("rating_sum").alias("rating_sum"),
                 F.sum("rating_count").alias("rating_count"))
            .filter(F.col("rating_count") > 0)
            .select("genres", mean_of().alias("avg_rating")))


def top_genre_combinations(ratings: DataFrame, movies: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` whole genres texts with the highest mean rating.

    Token order and case make different combinations; ties go to the smaller
    text, with NULL last.  The result for ``n`` is a prefix of that for n + 1.
    """
    return top_combinations(movie_rating_totals(ratings.select("movieId", "rating")), movies, n)


def top_combinations(per_movie: DataFrame, movies: DataFrame, n: int = 3) -> DataFrame:
    """:func:`top_genre_combinations` from per-movie totals."""
    return top_n(genre_combination_means(per_movie, movies),
                 [F.desc("avg_rating"), F.asc_nulls_last("genres")], n)


TOP_GENRE_COMBINATIONS_SQL = r"""
SELECT m.genres, avg(r.rating) AS avg_rating
FROM ratings r JOIN movies m USING (movieId)
WHERE r.rating IS NOT NULL
GROUP BY m.genres
ORDER BY avg_rating DESC, m.genres ASC NULLS LAST
LIMIT 3
"""


# -- 5: movies tagged with a word --------------------------------------------

def tagged_movies(tags: DataFrame, word: str = "comedy") -> DataFrame:
    """Distinct movieIds with a tag containing ``word`` as a whole word, any case."""
    return tags.filter(contains_word("tag", word)).select("movieId").distinct()


def movies_tagged_count(tags: DataFrame, word: str = "comedy") -> DataFrame:
    """Number of distinct movies carrying a tag that contains ``word``; 0 if none.

    The catalog is not consulted, so tagged movies missing from it count.
    """
    return (tags.filter(contains_word("tag", word))
            .agg(F.count_distinct("movieId").alias("movie_count")))


MOVIES_TAGGED_COUNT_SQL = r"""
SELECT count(DISTINCT movieId) AS movie_count FROM tags
WHERE regexp_matches(tag, '(?i)(^|[^\p{L}\p{Mn}\p{Nd}_])\p{Mn}*comedy($|[^\p{L}\p{Mn}\p{Nd}_])')
"""


# -- 6: movies per genre ------------------------------------------------------

def movies_per_genre(movies: DataFrame, order_by: str = "genre") -> DataFrame:
    """Occurrences of each genre piece, without the placeholder.

    A movie listing a genre twice counts twice.  Rows are ordered by genre
    name descending (binary order); ``order_by='count'`` orders by count
    descending instead, ties by genre.
    """
    counts = (movies.select(F.explode(genre_pieces("genres")).alias("genre"))
              .filter(~F.col("genre").contains(NO_GENRES))
              .groupBy("genre")
              .agg(F.count(F.lit(1)).alias("movie_count")))
    if order_by == "genre":
        return counts.orderBy(F.desc("genre"))
    if order_by == "count":
        return counts.orderBy(F.desc("movie_count"), F.asc("genre"))
    raise ValueError("order_by must be 'genre' or 'count'")


MOVIES_PER_GENRE_SQL = r"""
SELECT genre, count(*) AS movie_count
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE NOT contains(genre, '(no genres listed)')
GROUP BY genre ORDER BY genre DESC
"""


# -- 7: most rated movies in a date range ------------------------------------

def popular_movies_in_range(ratings: DataFrame, movies: DataFrame,
                            begin: str = DEFAULT_BEGIN, end: str = DEFAULT_END,
                            n: int = 10, tz: str = "UTC") -> DataFrame:
    """The ``n`` movies with the most rating rows between two dates.

    Both bounds are midnight at the start of their month/day/year date in
    ``tz``, and both are inclusive, so the end date adds only its first
    second.  Every rating row counts, whatever its value.  The top ``n`` ids
    (ties by movieId) are chosen before the catalog is consulted; ids missing
    from it are then dropped, so fewer than ``n`` rows can come back.  An
    impossible date raises ``ValueError`` before anything runs.
    """
    lo, hi = midnight_epoch(begin, tz), midnight_epoch(end, tz)
    counts = (ratings.filter(F.col("timestamp").between(F.lit(lo), F.lit(hi)))
              .groupBy("movieId")
              .agg(F.count(F.lit(1)).alias("rating_count")))
    return most_rated_with_titles(counts, movies, n)


def most_rated_with_titles(counts: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` of (movieId, rating_count), ties by movieId, then title and genres attached."""
    top = top_n(counts, [F.desc("rating_count"), F.asc("movieId")], n)
    # The top-n side holds at most n rows, so broadcasting it is always safe.
    return (F.broadcast(top).join(movies.select("movieId", "title", "genres"), "movieId")
            .select("movieId", "rating_count", "title", "genres")
            .orderBy(F.desc("rating_count"), F.asc("movieId")))


POPULAR_MOVIES_IN_RANGE_SQL = r"""
SELECT t.movieId, t.rating_count, m.title, m.genres
FROM (SELECT movieId, count(*) AS rating_count FROM ratings
      WHERE timestamp BETWEEN 1330905600 AND 1346025600
      GROUP BY movieId ORDER BY rating_count DESC, movieId LIMIT 10) t
JOIN movies m USING (movieId)
ORDER BY t.rating_count DESC, t.movieId
"""


# -- the genre vocabulary ----------------------------------------------------

def distinct_genres(movies: DataFrame) -> DataFrame:
    """Every distinct genre piece exactly as written, placeholder and '' included."""
    return movies.select(F.explode(genre_pieces("genres")).alias("genre")).distinct()


DISTINCT_GENRES_SQL = r"""
SELECT DISTINCT unnest(string_split(genres, '|')) AS genre FROM movies
"""


# -- jobs over a data folder -------------------------------------------------
#
# Each report job writes its rows as one header CSV file into its own
# question folder under a new run folder of the session's shared root, and
# returns the rows read back from that file.

def _write_report(spark: SparkSession, frame: DataFrame, number: int) -> DataFrame:
    folder = f"{run_folder(spark, 'reports')}/question_{number}"
    return write_and_read_back(spark, frame, folder, keep_order=True)


def run_releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_report(spark, releases_per_year(Catalog(spark, data_dir).movies), 1)


def run_avg_genres_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_report(spark, avg_genres_per_movie(Catalog(spark, data_dir).movies), 2)


def run_genres_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return _write_report(spark, genres_by_rating(c.ratings, c.movies), 3)


def run_top_genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return _write_report(spark, top_genre_combinations(c.ratings, c.movies, 3), 4)


def run_movies_tagged_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_report(spark, movies_tagged_count(Catalog(spark, data_dir).tags, "comedy"), 5)


def run_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_report(spark, movies_per_genre(Catalog(spark, data_dir).movies), 6)


def run_popular_movies_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return _write_report(
        spark, popular_movies_in_range(c.ratings, c.movies, DEFAULT_BEGIN, DEFAULT_END, 10), 7)


def run_distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_genres(Catalog(spark, data_dir).movies)
