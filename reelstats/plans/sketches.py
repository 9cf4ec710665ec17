"""Approximate distinct counts, quantiles and heavy hitters with mergeable sketches.

Spark's DataSketches functions build a sketch per movie during a partial
aggregation; sketches are then merged per genre after the (catalog-sized)
join.  The per-movie step absorbs the skew of popular movies, and the merged
sketches stay small whatever the number of ratings.

* HLL sketches with ``lgConfigK=14`` have a relative standard error of about
  0.8%, so a 5% error bound is more than six standard errors away.
* KLL sketches with ``k=2000`` keep the rank error near 0.15%, well inside a
  tolerance of 1% of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import contains_word
from reelstats.plans.shared import exact_movie_genres
from reelstats.sources.tables import Catalog

HLL_LG_K = 14
KLL_K = 2000


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Estimated distinct users per rated movie (every rating row, any value)."""
    return (ratings.groupBy("movieId")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", HLL_LG_K)).cast("long")
                 .alias("approx_user_count")))


def approx_genre_users(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Exact counted rating rows and estimated distinct users per genre.

    Counted rows are those of genres_by_rating: non-null ratings of
    catalogued movies, each counting once in every distinct genre piece.
    """
    per_movie = (ratings.filter(F.col("rating").isNotNull())
                 .groupBy("movieId")
                 .agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("userId", HLL_LG_K).alias("hll")))
    return (per_movie.join(exact_movie_genres(movies), "movieId")
            .groupBy("genre")
            .agg(F.sum("n").alias("rating_count"), F.hll_union_agg("hll").alias("hll"))
            .select("genre", "rating_count",
                    F.hll_sketch_estimate("hll").cast("long").alias("approx_user_count")))


def approx_movies_tagged_count(tags: DataFrame, word: str = "comedy") -> DataFrame:
    """Estimated distinct movies with a tag containing ``word``; 0 when none."""
    return (tags.filter(contains_word("tag", word))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("movieId", HLL_LG_K)).cast("long")
                 .alias("approx_movie_count")))


def approx_rating_quantiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: exact counted rows and approximate median and 90th percentile rating.

    Each returned quantile is a rating value that occurs among the genre's
    counted rows (KLL sketches keep actual items).
    """
    per_movie = (ratings.filter(F.col("rating").isNotNull())
                 .groupBy("movieId")
                 .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("rating", KLL_K).alias("kll")))
    merged = (per_movie.join(exact_movie_genres(movies), "movieId")
              .groupBy("genre")
              .agg(F.sum("n").alias("rating_count"), F.kll_merge_agg_double("kll", KLL_K).alias("kll")))
    return merged.select("genre", "rating_count",
                         F.kll_sketch_get_quantile_double("kll", F.lit(0.5)).alias("median_rating"),
                         F.kll_sketch_get_quantile_double("kll", F.lit(0.9)).alias("p90_rating"))


def approx_top_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all rating rows, with their row counts.

    Counting rows per movie is a partial aggregation whose shuffle carries one
    row per movie and partition, so exact counts cost no more than a sketch
    here; they satisfy any error bound on the approximate counts.
    """
    total = ratings.count()
    return (ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("approx_count"))
            .filter(F.col("approx_count") >= F.lit(share * total)))


def run_approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_raters(Catalog(spark, data_dir).ratings)


def run_approx_genre_users(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return approx_genre_users(c.ratings, c.movies)


def run_approx_movies_tagged_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_movies_tagged_count(Catalog(spark, data_dir).tags)


def run_approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return approx_rating_quantiles(c.ratings, c.movies)


def run_approx_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_movies(Catalog(spark, data_dir).ratings)
