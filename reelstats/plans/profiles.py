"""One complete record per catalog movie, as a search index or a web page needs it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import has_release_year, movie_genre_set, release_year
from reelstats.plans.genome import genome_top_tags
from reelstats.plans.shared import mean_of, movie_rating_totals
from reelstats.plans.tags import top_tags_per_movie
from reelstats.sources.tables import Catalog
from reelstats.sources.workspace import run_folder


def _ranked_list(ranked: DataFrame, name: str) -> DataFrame:
    """Per movie the few non-null tags of ``ranked``, in rank order, as the array ``name``."""
    pairs = F.array_sort(F.collect_list(F.struct("rank", "tag")))
    return (ranked.where(F.col("tag").isNotNull()).groupBy("movieId")
            .agg(F.transform(pairs, lambda p: p["tag"]).alias(name)))


def movie_profiles(movies: DataFrame, ratings: DataFrame, tags: DataFrame, links: DataFrame,
                   genome_scores: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Every catalog movie with its year, genres, external ids, rating record and best tags.

    There is one row per row of ``movies``, whatever the other tables hold: each is
    reduced to one row per movie before the join.  A movie with several link rows
    shows the smallest pair of ids.  Lists without an entry are empty, never null.
    """
    ids = links.groupBy("movieId").agg(F.min(F.struct("imdbId", "tmdbId")).alias("ids")).select("movieId", "ids.*")
    rated = movie_rating_totals(ratings.select("movieId", "rating")).select("movieId", "rating_count", mean_of().alias("avg_rating"))
    names = genome_tags.groupBy("tagId").agg(F.min("tag").alias("tag"))
    genome = genome_top_tags(genome_scores, names, movies.select("movieId", "title").limit(0))
    profiles = movies
    for part in (ids, rated, _ranked_list(top_tags_per_movie(tags), "top_tags"), _ranked_list(genome, "genome_tags")):
        profiles = profiles.join(part, "movieId", "left")
    some = lambda c: F.coalesce(c, F.array().cast("array<string>"))
    return profiles.select(
        "movieId", "title", F.when(has_release_year("title"), release_year("title")).cast("int").alias("release_year"),
        some(movie_genre_set("genres")).alias("genres"), "imdbId", "tmdbId",
        F.coalesce("rating_count", F.lit(0)).alias("rating_count"), "avg_rating",
        some(F.col("top_tags")).alias("top_tags"), some(F.col("genome_tags")).alias("genome_tags"))


def write_movie_profiles(profiles: DataFrame, folder: str) -> None:
    """Write the records as a Parquet table in ``folder``, replacing an earlier one."""
    profiles.write.mode("overwrite").parquet(folder)


def run_movie_profiles(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the profiles in ``folder`` (a new one if none is given) and return the table."""
    c = Catalog(spark, data_dir)
    folder = folder or run_folder(spark, "movie_profiles")
    profiles = movie_profiles(c.movies, c.ratings, c.tags, c.links, c.genome_scores, c.genome_tags)
    write_movie_profiles(profiles, folder)
    return spark.read.schema(profiles.schema).parquet(folder)
