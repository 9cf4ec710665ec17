"""Analyses of the movie catalog itself: links, data quality, genres over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import (
    NO_GENRES, genre_pieces, has_release_year, movie_genre_set, release_year)
from reelstats.plans.relational import rating_counts
from reelstats.sources.tables import Catalog


def movies_with_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Every catalogued movie with its external ids (NULL without a link row)."""
    return (movies.select("movieId", "title")
            .join(links.select("movieId", "imdbId", "tmdbId"), "movieId", "left"))


MOVIES_WITH_LINKS_SQL = """
SELECT m.movieId, m.title, l.imdbId, l.tmdbId FROM movies m LEFT JOIN links l USING (movieId)
"""


def duplicate_imdb_links(links: DataFrame) -> DataFrame:
    """External film ids on two or more link rows, with their movies in ascending order."""
    return (links.groupBy("imdbId")
            .agg(F.count(F.lit(1)).alias("link_rows"),
                 F.count_distinct("movieId").alias("movie_count"),
                 F.array_sort(F.collect_set("movieId")).alias("movie_ids"))
            .filter(F.col("link_rows") >= 2)
            .select("imdbId", "movie_count", "movie_ids"))


DUPLICATE_IMDB_LINKS_SQL = """
SELECT imdbId, count(DISTINCT movieId) AS movie_count, list_sort(list(DISTINCT movieId)) AS movie_ids
FROM links GROUP BY imdbId HAVING count(*) >= 2
"""


# White space in the sense of Unicode: ASCII controls, NEL and separators.
_SPACE = r"[\t\n\x0B\f\r\x85\p{Z}]"

QUALITY_CHECKS = ["no_year", "title_untrimmed", "null_genres", "placeholder_genres",
                  "empty_genre_token", "repeated_genre_token", "unsorted_genres",
                  "no_link", "no_ratings"]


def catalog_quality_report(movies: DataFrame, links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies failing each of nine independent data-quality checks (always nine rows).

    Link and rating presence are looked up against the distinct movieIds of
    those tables, so the catalog is joined to sets no larger than itself.
    """
    linked = links.select("movieId").distinct().withColumn("_linked", F.lit(True))
    rated = ratings.select("movieId").distinct().withColumn("_rated", F.lit(True))
    pieces = genre_pieces("genres")
    flags = {
        "no_year": ~has_release_year("title"),
        "title_untrimmed": F.col("title").rlike(f"^{_SPACE}|{_SPACE}$"),
        "null_genres": F.col("genres").isNull(),
        "placeholder_genres": F.col("genres") == F.lit(NO_GENRES),
        "empty_genre_token": F.array_contains(pieces, ""),
        "repeated_genre_token": F.array_size(F.array_distinct(pieces)) < F.array_size(pieces),
        "unsorted_genres": pieces != F.array_sort(pieces),
        "no_link": F.col("_linked").isNull(),
        "no_ratings": F.col("_rated").isNull(),
    }
    checked = (movies.select("movieId", "title", "genres")
               .join(linked, "movieId", "left")
               .join(rated, "movieId", "left"))
    totals = checked.agg(*[
        F.coalesce(F.sum(F.coalesce(flags[name], F.lit(False)).cast("long")), F.lit(0)).alias(name)
        for name in QUALITY_CHECKS])
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).alias("movie_count"))
        for name in QUALITY_CHECKS])).alias("c")).select("c.check", "c.movie_count")


CATALOG_QUALITY_REPORT_SQL = r"""
WITH m AS (SELECT movieId, title, genres, string_split(genres, '|') AS p FROM movies)
SELECT 'no_year' AS "check", count(*) FILTER (WHERE NOT regexp_matches(title, '\(\d{4}\)')) AS movie_count FROM m
UNION ALL SELECT 'title_untrimmed', count(*) FILTER (WHERE regexp_matches(title, '^[\t\n\x0B\f\r\x85\p{Z}]|[\t\n\x0B\f\r\x85\p{Z}]$')) FROM m
UNION ALL SELECT 'null_genres', count(*) FILTER (WHERE genres IS NULL) FROM m
UNION ALL SELECT 'placeholder_genres', count(*) FILTER (WHERE genres = '(no genres listed)') FROM m
UNION ALL SELECT 'empty_genre_token', count(*) FILTER (WHERE list_contains(p, '')) FROM m
UNION ALL SELECT 'repeated_genre_token', count(*) FILTER (WHERE len(list_distinct(p)) < len(p)) FROM m
UNION ALL SELECT 'unsorted_genres', count(*) FILTER (WHERE list_sort(p) <> p) FROM m
UNION ALL SELECT 'no_link', count(*) FILTER (WHERE movieId NOT IN (SELECT movieId FROM links)) FROM m
UNION ALL SELECT 'no_ratings', count(*) FILTER (WHERE movieId NOT IN (SELECT movieId FROM ratings)) FROM m
"""


def movies_per_genre_decade(movies: DataFrame) -> DataFrame:
    """Movies per (release decade, genre); a genre listed twice counts once."""
    year = release_year("title")
    return (movies.filter(has_release_year("title"))
            .select((year - F.pmod(year, F.lit(10))).alias("decade"),
                    F.explode(movie_genre_set("genres")).alias("genre"))
            .groupBy("decade", "genre")
            .agg(F.count(F.lit(1)).alias("movie_count")))


MOVIES_PER_GENRE_DECADE_SQL = r"""
WITH y AS (SELECT movieId, CAST(regexp_extract(title, '\((\d{4})\)', 1) AS INTEGER) AS yr, genres
           FROM movies WHERE regexp_matches(title, '\(\d{4}\)')),
g AS (SELECT DISTINCT movieId, yr, unnest(string_split(genres, '|')) AS genre FROM y)
SELECT CAST(yr - yr % 10 AS INTEGER) AS decade, genre, count(*) AS movie_count
FROM g WHERE genre <> '' AND genre <> '(no genres listed)' GROUP BY 1, 2
"""


def genre_pairs(movies: DataFrame) -> DataFrame:
    """Movies listing each unordered pair of different genres together.

    The pairs of one movie come from its own short genre list, so the work is
    linear in the catalog; genre_a is the smaller name in binary order.
    """
    return (movies.select(F.array_sort(movie_genre_set("genres")).alias("g"))
            .filter(F.array_size("g") >= 2)
            .select(F.explode(ordered_pairs("g")).alias("p"))
            .groupBy("p.genre_a", "p.genre_b")
            .agg(F.count(F.lit(1)).alias("movie_count")))


def ordered_pairs(col: str):
    """All (g[i], g[j]) with i < j of a sorted array column, as structs."""
    g = F.col(col)
    n = F.array_size(g)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(F.slice(g, i + 1, n),
                              lambda other: F.struct(F.element_at(g, i).alias("genre_a"),
                                                     other.alias("genre_b")))))


GENRE_PAIRS_SQL = """
WITH g AS (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies),
c AS (SELECT * FROM g WHERE genre <> '' AND genre <> '(no genres listed)')
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count
FROM c a JOIN c b ON a.movieId = b.movieId AND a.genre < b.genre
GROUP BY 1, 2
"""


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movieIds missing from the catalog, with their rating rows."""
    return rating_counts(ratings).join(movies.select("movieId"), "movieId", "left_anti")


ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS rating_count FROM ratings
WHERE movieId NOT IN (SELECT movieId FROM movies) GROUP BY movieId
"""


def run_movies_with_links(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return movies_with_links(c.movies, c.links)


def run_duplicate_imdb_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_imdb_links(Catalog(spark, data_dir).links)


def run_catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return catalog_quality_report(c.movies, c.links, c.ratings)


def run_movies_per_genre_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_per_genre_decade(Catalog(spark, data_dir).movies)


def run_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_pairs(Catalog(spark, data_dir).movies)


def run_orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return orphan_ratings(c.ratings, c.movies)
