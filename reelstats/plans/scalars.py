"""String, array and date functions applied to catalog columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import date_text_to_epoch, genre_count, genre_pieces, year_label
from reelstats.sources.tables import Catalog


def extract_regex(movies: DataFrame) -> DataFrame:
    """Each title's first '(dddd)' with its parentheses, '' when there is none."""
    return movies.select("movieId", year_label("title").alias("year_label"))


EXTRACT_REGEX_SQL = r"SELECT movieId, regexp_extract(title, '\(\d{4}\)', 0) AS year_label FROM movies"


def split_delimited(movies: DataFrame) -> DataFrame:
    """Genres split at '|' and rejoined with ';', empty pieces kept ('A||B' gives 'A;;B')."""
    return movies.select("movieId", F.array_join(genre_pieces("genres"), ";").alias("genre_list"))


SPLIT_DELIMITED_SQL = "SELECT movieId, array_to_string(string_split(genres, '|'), ';') AS genre_list FROM movies"


def array_length(movies: DataFrame) -> DataFrame:
    """Number of genre pieces per movie; NULL for NULL genres."""
    return movies.select("movieId", genre_count("genres").alias("genre_count"))


ARRAY_LENGTH_SQL = "SELECT movieId, CAST(len(string_split(genres, '|')) AS INTEGER) AS genre_count FROM movies"


def explode_array(movies: DataFrame) -> DataFrame:
    """One row per genre piece; movies with NULL genres give none."""
    return movies.select("movieId", F.explode(genre_pieces("genres")).alias("genre"))


EXPLODE_ARRAY_SQL = "SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies"


def explode_array_outer(movies: DataFrame) -> DataFrame:
    """One row per genre piece; a movie with NULL genres gives one NULL row."""
    return movies.select("movieId", F.explode_outer(genre_pieces("genres")).alias("genre"))


EXPLODE_ARRAY_OUTER_SQL = """
SELECT movieId, unnest(coalesce(string_split(genres, '|'), [NULL::VARCHAR])) AS genre FROM movies
"""


def dates_to_epoch(dates: DataFrame, column: str = "date_text") -> DataFrame:
    """(date_text, epoch_seconds): month/day/year texts to midnight UTC.

    Leading zeros are optional; an impossible date fails the job.
    """
    return dates.select(F.col(column).alias("date_text"),
                        date_text_to_epoch(column).alias("epoch_seconds"))


def run_extract_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_regex(Catalog(spark, data_dir).movies)


def run_split_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_delimited(Catalog(spark, data_dir).movies)


def run_array_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return array_length(Catalog(spark, data_dir).movies)


def run_explode_array(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_array(Catalog(spark, data_dir).movies)


def run_explode_array_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_array_outer(Catalog(spark, data_dir).movies)
