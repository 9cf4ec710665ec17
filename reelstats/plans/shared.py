"""Intermediate results that several analyses build on.

The main one is :func:`movie_rating_totals`: ratings reduced to one row per
movie before anything is joined to the catalog.  Spark computes it with a
partial (map-side) aggregation, so the shuffle carries one row per movie and
partition instead of every rating, and a movie holding a tenth of all ratings
no longer lands in a single join task.  Means are finished from sums and
counts, which gives the same value as averaging the rating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import genre_pieces, movie_genre_set


def movie_rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Per movie (and optional extra keys): rows, non-null ratings and their sum.

    Columns: movieId, *keys, row_count (every row), rating_count (rows with a
    non-null rating), rating_sum, rating_min, rating_max.
    """
    return (ratings.groupBy("movieId", *keys)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count("rating").alias("rating_count"),
                 F.sum("rating").alias("rating_sum"),
                 F.min("rating").alias("rating_min"),
                 F.max("rating").alias("rating_max")))


def exact_movie_genres(movies: DataFrame) -> DataFrame:
    """(movieId, genre) for each distinct piece of the genres text, as written.

    Case, spaces, the placeholder and the empty piece are genres here; NULL
    genres give no row.
    """
    return movies.select("movieId", F.explode(F.array_distinct(genre_pieces("genres"))).alias("genre"))


def clean_movie_genres(movies: DataFrame) -> DataFrame:
    """(movieId, genre) for each distinct non-empty piece other than the placeholder."""
    return movies.select("movieId", F.explode(movie_genre_set("genres")).alias("genre"))


def mean_of(total: str = "rating_sum", count: str = "rating_count") -> Column:
    """Mean from summed totals and counts; NULL when the count is 0."""
    return F.try_divide(F.col(total), F.col(count).cast("double"))
