"""Streaming jobs over a data folder, run to completion, returning their result tables.

Each job keeps its checkpoint, its sink table and any partial results in one
work folder.  Called again with the same ``work``, it goes on where it stopped,
without losing or repeating rows.  Without ``work`` a call begins anew in a
folder of its own under the session's shared root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources.current_table import CurrentRatingsTable
from reelstats.sources.tables import Catalog, feed_path
from reelstats.sources.workspace import run_folder
from reelstats.streaming import feeds


def run_stream_ratings_to_table(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "stream_ratings_to_table")
    feed = feeds.read_feed(spark, feed_path(data_dir, "ratings"), "ratings")
    feeds.ingest_distinct_ratings(feed, f"{work}/ratings", f"{work}/checkpoint")
    return feeds.read_ingested(spark, f"{work}/ratings")


def run_stream_latest_ratings(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "stream_latest_ratings")
    table = CurrentRatingsTable(spark, f"{work}/current_ratings")
    feed = feeds.read_feed(spark, feed_path(data_dir, "ratings"), "ratings")
    feeds.upsert_current_ratings(feed, table, f"{work}/checkpoint")
    return table.read()


def run_stream_movie_counts_daily(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "stream_movie_counts_daily")
    feed = feeds.read_feed(spark, feed_path(data_dir, "ratings"), "ratings")
    feeds.count_daily_movie_ratings(feed, f"{work}/results", f"{work}/checkpoint")
    return feeds.read_daily_movie_counts(spark, f"{work}/results")


def run_stream_genre_ratings(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "stream_genre_ratings")
    feed = feeds.read_feed(spark, feed_path(data_dir, "ratings"), "ratings")
    feeds.track_genre_ratings(feed, Catalog(spark, data_dir).movies, f"{work}/results",
                              f"{work}/checkpoint")
    return feeds.read_genre_ratings(spark, f"{work}/results")


def run_stream_tagged_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "stream_tagged_count")
    feed = feeds.read_feed(spark, feed_path(data_dir, "tags"), "tags")
    feeds.track_tagged_movies(feed, "comedy", f"{work}/movies", f"{work}/checkpoint")
    return feeds.read_tagged_count(spark, f"{work}/movies")


# The same results stated in SQL over the whole feed.
STREAM_RATINGS_TO_TABLE_SQL = "SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings"

STREAM_LATEST_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL) WHERE rn = 1
"""

STREAM_MOVIE_COUNTS_DAILY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day, movieId,
       count(*) AS rating_count
FROM ratings GROUP BY 1, 2
"""

STREAM_GENRE_RATINGS_SQL = """
SELECT g.genre, count(*) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r
JOIN (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies) g USING (movieId)
WHERE r.rating IS NOT NULL GROUP BY g.genre
"""

STREAM_TAGGED_COUNT_SQL = r"""
SELECT count(DISTINCT movieId) AS movie_count FROM tags
WHERE regexp_matches(tag, '(?i)(^|[^\p{L}\p{Mn}\p{Nd}_])\p{Mn}*comedy($|[^\p{L}\p{Mn}\p{Nd}_])')
"""
