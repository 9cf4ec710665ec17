"""Who liked this also liked, and movies for every user to watch next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.cooccurrence import shared_counts
from reelstats.operators.ranking import global_rank, top_k_per_group
from reelstats.operators.skew import lookup_join
from reelstats.plans.learning import holdout_latest
from reelstats.plans.ratings import latest_ratings
from reelstats.sources.tables import Catalog
from reelstats.sources.workspace import shared_root


def movies_liked_together(ratings: DataFrame, min_rating: float = 4.0, min_users: int = 10, k: int = 10) -> DataFrame:
    """For each movie the ``k`` movies that share most of its admirers.

    A user likes a movie when the current rating is at least ``min_rating``.  The
    similarity of two movies is the number of users who like both, divided by
    those who like at least one; pairs with fewer than ``min_users`` shared users
    are left out, and movies with fewer admirers before any pair is counted.
    Ties go to the smaller movieId.
    """
    shared_root(ratings.sparkSession)   # makes sure a checkpoint folder is set
    likes = latest_ratings(ratings).where(F.col("rating") >= min_rating).select("userId", "movieId").checkpoint(eager=True)
    sizes = likes.groupBy("movieId").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_users).checkpoint(eager=True)
    shared = shared_counts(lookup_join(likes, sizes.select("movieId"), "movieId"), "userId", "movieId", min_users)
    for side in "ab":
        shared = shared.join(sizes.select(F.col("movieId").alias(side), F.col("size").alias(f"size_{side}")), side)
    pairs = shared.select("a", "b", "n", (F.col("n") / (F.col("size_a") + F.col("size_b") - F.col("n"))).alias("similarity"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("movieId"), F.col("b").alias("other_movieId")),
                                          F.struct(F.col("b").alias("movieId"), F.col("a").alias("other_movieId")))).alias("p"),
                        "n", "similarity")
    ranked = top_k_per_group(both.select("p.*", F.col("n").alias("shared_users"), "similarity"), ["movieId"],
                             [F.desc("similarity"), F.asc("other_movieId")], k)
    return ranked.select("movieId", "rank", "other_movieId", "shared_users", "similarity")


MOVIES_LIKED_TOGETHER_SQL = """
WITH likes AS (
  SELECT userId, movieId FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL) WHERE rn = 1 AND rating >= 4.0),
sizes AS (SELECT movieId, count(*) AS size FROM likes GROUP BY movieId),
pairs AS (
  SELECT a.movieId, b.movieId AS other_movieId, count(*) AS shared_users
  FROM likes a JOIN likes b ON a.userId = b.userId AND a.movieId <> b.movieId
  GROUP BY ALL HAVING count(*) >= 10)
SELECT movieId, CAST(row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, other_movieId) AS INT) AS rank,
       other_movieId, shared_users, similarity
FROM (SELECT p.*, shared_users / (a.size + b.size - shared_users) AS similarity
      FROM pairs p JOIN sizes a USING (movieId) JOIN sizes b ON b.movieId = p.other_movieId)
QUALIFY rank <= 10
"""


def rank_catalog(train: DataFrame, movies: DataFrame) -> DataFrame:
    """(movieId, place): the catalog by how many users liked a movie, weighted by its squared mean rating.

    The first factor tells how likely a movie is to be watched, the second how
    much it is liked then.
    """
    liked = train.groupBy("movieId").agg(F.count_if(F.col("rating") >= 4.0).alias("likes"), F.avg("rating").alias("mean"))
    scored = movies.select("movieId").distinct().join(liked, "movieId", "left").select(
        "movieId", F.coalesce(F.col("likes") * F.col("mean") ** 2, F.lit(0.0)).alias("score"))
    return global_rank(scored, [F.desc("score"), F.asc("movieId")], "place").select("movieId", "place")


def recommend_movies(train: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """For every user in ``train`` the ``k`` best catalog movies that the user has not rated.

    ``train`` has one row per user and movie.  A user with n ratings needs only
    the first n + k places of the ranked catalog: those the user has rated are
    struck out, and the first ``k`` that are left are looked up.  No table of
    users by movies is made.
    """
    ranked = rank_catalog(train, movies)
    rated = lookup_join(train.select("userId", "movieId"), ranked, "movieId", "left")
    taken = rated.groupBy("userId").agg(F.collect_list("place").alias("taken"))
    free = F.slice(F.array_except(F.sequence(F.lit(1).cast("long"), F.size("taken").cast("long") + k), "taken"), 1, k)
    places = taken.select("userId", F.posexplode(free).alias("pos", "place"))
    # A left lookup keeps hot places spread; places beyond the end of the catalog have no movie.
    return (lookup_join(places, ranked, "place").select("userId", (F.col("pos") + 1).alias("rank"), "movieId"))


def run_movies_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_liked_together(Catalog(spark, data_dir).ratings)


def run_recommend_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists learned from all but each active user's latest rating, so that they can be tested on it."""
    c = Catalog(spark, data_dir)
    shared_root(spark)   # makes sure a checkpoint folder is set
    train, _ = holdout_latest(latest_ratings(c.ratings).checkpoint(eager=True))
    return recommend_movies(train.checkpoint(eager=True), c.movies)
