"""Results stay exact when one movie, one user or one group of copies dominates."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstats.operators.skew import frequent_keys, lookup_join
from reelstats.plans import ratings as rt
from reelstats.plans import reports
from tests.compare import assert_same_rows, duckdb_result


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """A made-up feed: movie 1 holds a third of all rows, half of them exact
    copies of one row; user 5 rates every 10 seconds for a whole day."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    n = 30000
    base = spark.range(n).select(
        (F.col("id") % 997).alias("userId"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 400 + 2).cast("long").alias("movieId"),
        ((F.col("id") % 10) / 2 + 0.5).alias("rating"),
        (F.lit(1330905600) + F.col("id") * 37).alias("timestamp"))
    copies = spark.range(n // 6).select(F.lit(3).cast("long").alias("userId"), F.lit(1).cast("long").alias("movieId"),
                                        F.lit(4.0).alias("rating"), F.lit(1335000000).cast("long").alias("timestamp"))
    busy = spark.range(8640).select(F.lit(5).cast("long").alias("userId"), (F.col("id") % 50 + 2).alias("movieId"),
                                    F.lit(3.0).alias("rating"), (F.lit(1340000000) + F.col("id") * 10).alias("timestamp"))
    base.unionByName(copies).unionByName(busy).write.parquet(os.path.join(folder, "ratings.parquet"))
    movies = spark.range(0, 402).select(F.col("id").alias("movieId"),
                                        F.concat(F.lit("M "), F.col("id").cast("string"), F.lit(" (2001)")).alias("title"),
                                        F.when(F.col("id") % 2 == 0, F.lit("Drama|Comedy")).otherwise(F.lit("Action")).alias("genres"))
    movies.write.parquet(os.path.join(folder, "movies.parquet"))
    return folder


def test_hot_movie_is_found(spark, skewed):
    ratings = spark.read.parquet(os.path.join(skewed, "ratings.parquet"))
    assert 1 in frequent_keys(ratings, "movieId")


def test_salted_lookup_join_is_exact(spark, skewed):
    ratings = spark.read.parquet(os.path.join(skewed, "ratings.parquet"))
    movies = spark.read.parquet(os.path.join(skewed, "movies.parquet"))
    got = lookup_join(ratings, movies.select("movieId", "genres"), "movieId", "inner", max_broadcast_rows=0)
    assert_same_rows(got.select("userId", "movieId", "rating", "timestamp", "genres"),
                     duckdb_result(skewed, "SELECT userId, movieId, rating, timestamp, genres "
                                           "FROM ratings JOIN movies USING (movieId)"))


def test_reports_and_sessions_on_a_skewed_feed(spark, skewed):
    from reelstats.sources.tables import Catalog
    c = Catalog(spark, skewed)
    assert_same_rows(reports.genres_by_rating(c.ratings, c.movies),
                     duckdb_result(skewed, reports.GENRES_BY_RATING_SQL), ordered=True)
    assert_same_rows(rt.rating_sessions(c.ratings), duckdb_result(skewed, rt.RATING_SESSIONS_SQL))
    assert_same_rows(rt.latest_ratings(c.ratings), duckdb_result(skewed, rt.LATEST_RATINGS_SQL))


def test_salted_join_does_not_depend_on_row_order(spark, skewed):
    from reelstats.operators.skew import salted_join
    ratings = spark.read.parquet(os.path.join(skewed, "ratings.parquet"))
    names = spark.createDataFrame([(1, "one"), (2, "two")], "movieId long, name string")
    places = [sorted(salted_join(part, names, "movieId", hot_keys=[1], salts=4).collect())
              for part in (ratings, ratings.orderBy(F.desc("timestamp")))]
    assert places[0] == places[1]
