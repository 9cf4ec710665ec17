"""Catalog entries that are the same film, and their ratings under one id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.linked_keys import linked_by_keys
from reelstats.operators.skew import lookup_join
from reelstats.plans.ratings import RATING_COLUMNS
from reelstats.sources.tables import SCHEMAS, Catalog
from reelstats.sources.workspace import run_folder


def find_films(movies: DataFrame, links: DataFrame) -> DataFrame:
    """(movieId, film_id): the smallest movieId among the entries of the same film.

    Entries are the same film when their links share an imdbId or a tmdbId,
    directly or through other catalog entries.  An imdbId never matches a tmdbId,
    and links of movies missing from the catalog are ignored.
    """
    known = movies.select("movieId").distinct()
    ids = lookup_join(links.select("movieId", "imdbId", "tmdbId"), known, "movieId")
    keys = F.array(*[F.concat(F.lit(f"{name}:"), F.col(name).cast("string")) for name in ("imdbId", "tmdbId")])
    roots = linked_by_keys(ids.select(F.col("movieId").alias("id"), F.explode(keys).alias("key")))
    return (known.join(roots.withColumnRenamed("id", "movieId"), "movieId", "left")
            .select("movieId", F.coalesce("root", "movieId").alias("film_id")))


def ratings_by_film(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """The rating feed with each catalogued movieId replaced by its film_id; all else stays."""
    moved = films.where("movieId <> film_id").select("movieId", "film_id")
    return (lookup_join(ratings.select(*RATING_COLUMNS), moved, "movieId", "left")
            .withColumn("movieId", F.coalesce("film_id", "movieId")).select(*RATING_COLUMNS))


def film_summary(films: DataFrame, film_ratings: DataFrame) -> DataFrame:
    """Per catalog movie: its film, the film's number of entries and their rating rows together."""
    sizes = films.groupBy("film_id").agg(F.count(F.lit(1)).alias("film_movie_count"))
    rated = film_ratings.groupBy(F.col("movieId").alias("film_id")).agg(F.count(F.lit(1)).alias("n"))
    totals = sizes.join(rated, "film_id", "left").select(
        "film_id", "film_movie_count", F.coalesce("n", F.lit(0)).alias("film_rating_count"))
    return films.join(totals, "film_id").select("movieId", "film_id", "film_movie_count", "film_rating_count")


def run_resolve_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rating feed by film; return the film of every catalog movie."""
    c = Catalog(spark, data_dir)
    folder = run_folder(spark, "ratings_by_film")
    films = find_films(c.movies, c.links).checkpoint(eager=True)
    ratings_by_film(c.ratings, films).write.mode("overwrite").parquet(folder)
    return film_summary(films, spark.read.schema(SCHEMAS["ratings"]).parquet(folder))


# Where no two catalog entries share an external id, every movie is its own film.
UNSHARED_FILMS_SQL = """
SELECT m.movieId, m.movieId AS film_id, CAST(1 AS BIGINT) AS film_movie_count, count(r.movieId) AS film_rating_count
FROM movies m LEFT JOIN ratings r USING (movieId) GROUP BY m.movieId
"""
