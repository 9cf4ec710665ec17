"""Analyses of the free-text tag feed.

Tags are compared in normalized form (:func:`reelstats.functions.text.normalize_tag`):
NFKC, lower case, trimmed and with inner white space collapsed.  The
normalization is the one step that runs in Python, as an Arrow-batched pandas
UDF; counting and ranking stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import epoch_year
from reelstats.functions.text import normalize_tag
from reelstats.operators.ranking import top_k_per_group
from reelstats.plans.shared import clean_movie_genres, movie_rating_totals
from reelstats.sources.tables import Catalog


def normalized_tags(tags: DataFrame) -> DataFrame:
    """(userId, movieId, tag) with the tag normalized; NULL and blank tags dropped."""
    return (tags.select("userId", "movieId", normalize_tag("tag").alias("tag"))
            .filter(F.col("tag").isNotNull()))


def tag_frequency(tags: DataFrame) -> DataFrame:
    """Rows, distinct movies and distinct users per normalized tag."""
    return (normalized_tags(tags).groupBy("tag")
            .agg(F.count(F.lit(1)).alias("tag_count"),
                 F.count_distinct("movieId").alias("movie_count"),
                 F.count_distinct("userId").alias("user_count")))


def tag_trends_by_year(tags: DataFrame) -> DataFrame:
    """Use of each normalized tag per calendar year (UTC) of tagging.

    ``tag_share`` is the tag's part of all tags of that year, so that years of
    different activity can be compared.  Blank tags and rows without a
    timestamp are left out.
    """
    used = (tags.where(F.col("timestamp").isNotNull())
            .select(epoch_year("timestamp").alias("year"), "userId", normalize_tag("tag").alias("tag"))
            .where(F.col("tag").isNotNull()))
    per_tag = used.groupBy("year", "tag").agg(
        F.count(F.lit(1)).alias("tag_count"), F.count_distinct("userId").alias("user_count"))
    per_year = per_tag.groupBy("year").agg(F.sum("tag_count").alias("n"))
    return per_tag.join(per_year, "year").select(
        "year", "tag", "tag_count", "user_count", (F.col("tag_count") / F.col("n")).alias("tag_share"))


def top_tags_per_movie(tags: DataFrame, k: int = 3) -> DataFrame:
    """Each tagged movie's ``k`` tags applied by the most distinct users, ties by tag."""
    per_tag = (normalized_tags(tags).groupBy("movieId", "tag")
               .agg(F.count_distinct("userId").alias("user_count")))
    ranked = top_k_per_group(per_tag, ["movieId"], [F.desc("user_count"), F.asc("tag")], k)
    return ranked.select("movieId", "rank", "tag", "user_count")


def tag_genre_profile(tags: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """Each genre's ``k`` normalized tags most often applied to its movies.

    Tag rows are counted per (movie, tag) before they meet the catalog, so the
    genre join works on distinct pairs rather than tag rows.
    """
    per_movie = normalized_tags(tags).groupBy("movieId", "tag").agg(F.count(F.lit(1)).alias("n"))
    per_genre = (per_movie.join(clean_movie_genres(movies), "movieId")
                 .groupBy("genre", "tag").agg(F.sum("n").alias("tag_count")))
    ranked = top_k_per_group(per_genre, ["genre"], [F.desc("tag_count"), F.asc("tag")], k)
    return ranked.select("genre", "rank", "tag", "tag_count")


def tag_rating_profile(tags: DataFrame, ratings: DataFrame, min_movies: int = 20) -> DataFrame:
    """Mean rating of the movies carrying each tag, for tags on at least ``min_movies`` movies.

    Each of a tag's distinct movies contributes all its non-null rating rows.
    Ratings are reduced per movie first, so the join is between distinct
    (tag, movie) pairs and per-movie totals.
    """
    tag_movies = normalized_tags(tags).select("tag", "movieId").distinct()
    per_movie = movie_rating_totals(ratings.select("movieId", "rating")).select(
        "movieId", "rating_count", "rating_sum")
    return (tag_movies.join(per_movie, "movieId", "left")
            .groupBy("tag")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 F.coalesce(F.sum("rating_count"), F.lit(0)).alias("rating_count"),
                 F.sum("rating_sum").alias("rating_sum"))
            .filter(F.col("movie_count") >= F.lit(min_movies))
            .select("tag", "movie_count", "rating_count",
                    F.try_divide(F.col("rating_sum"), F.col("rating_count").cast("double"))
                    .alias("avg_rating")))


def tag_genome_overlap(tags: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """How often users typed each genome tag as free text (rows and distinct movies)."""
    typed = (normalized_tags(tags).groupBy("tag")
             .agg(F.count(F.lit(1)).alias("tag_count"),
                  F.count_distinct("movieId").alias("movie_count"))
             .withColumnRenamed("tag", "norm"))
    vocab = genome_tags.select("tagId", "tag", normalize_tag("tag").alias("norm"))
    return (vocab.join(typed, "norm", "left")
            .select("tagId", "tag",
                    F.coalesce("tag_count", F.lit(0)).alias("tag_count"),
                    F.coalesce("movie_count", F.lit(0)).alias("movie_count")))


def run_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_frequency(Catalog(spark, data_dir).tags)


def run_tag_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_trends_by_year(Catalog(spark, data_dir).tags)


def run_top_tags_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tags_per_movie(Catalog(spark, data_dir).tags)


def run_tag_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return tag_genre_profile(c.tags, c.movies)


def run_tag_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return tag_rating_profile(c.tags, c.ratings)


def run_tag_genome_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return tag_genome_overlap(c.tags, c.genome_tags)
