"""Analyses of the tag genome: per-movie tag relevance over a fixed vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.ranking import top_k_per_group
from reelstats.operators.similarity import cosine_top_k
from reelstats.sources.tables import Catalog


def genome_top_tags(genome_scores: DataFrame, genome_tags: DataFrame, movies: DataFrame,
                    k: int = 5) -> DataFrame:
    """Each genome movie's ``k`` most relevant tags (ties by tagId), with names and title."""
    ranked = top_k_per_group(genome_scores.select("movieId", "tagId", "relevance"), ["movieId"],
                             [F.desc("relevance"), F.asc("tagId")], k)
    return (ranked.join(genome_tags.select("tagId", "tag"), "tagId", "left")
            .join(movies.select("movieId", "title"), "movieId", "left")
            .select("movieId", "rank", "title", "tagId", "tag", "relevance"))


GENOME_TOP_TAGS_SQL = """
WITH r AS (SELECT movieId, tagId, relevance,
                  row_number() OVER (PARTITION BY movieId ORDER BY relevance DESC, tagId) AS rk
           FROM genome_scores)
SELECT r.movieId, CAST(r.rk AS INTEGER) AS rank, m.title, r.tagId, t.tag, r.relevance
FROM r LEFT JOIN genome_tags t USING (tagId) LEFT JOIN movies m ON m.movieId = r.movieId
WHERE r.rk <= 5
"""


def genome_tag_summary(genome_scores: DataFrame, genome_tags: DataFrame,
                       strong: float = 0.5) -> DataFrame:
    """Per vocabulary tag: movies scored, mean relevance, movies scoring at least ``strong``."""
    stats = (genome_scores.groupBy("tagId")
             .agg(F.count_distinct("movieId").alias("movie_count"),
                  F.avg("relevance").alias("avg_relevance"),
                  F.count_distinct(F.when(F.col("relevance") >= F.lit(strong), F.col("movieId")))
                  .alias("strong_count")))
    return (genome_tags.select("tagId", "tag").join(stats, "tagId", "left")
            .select("tagId", "tag",
                    F.coalesce("movie_count", F.lit(0)).alias("movie_count"),
                    "avg_relevance",
                    F.coalesce("strong_count", F.lit(0)).alias("strong_count")))


GENOME_TAG_SUMMARY_SQL = """
SELECT t.tagId, t.tag, coalesce(s.movie_count, 0) AS movie_count, s.avg_relevance,
       coalesce(s.strong_count, 0) AS strong_count
FROM genome_tags t LEFT JOIN (
  SELECT tagId, count(DISTINCT movieId) AS movie_count, avg(relevance) AS avg_relevance,
         count(DISTINCT movieId) FILTER (WHERE relevance >= 0.5) AS strong_count
  FROM genome_scores GROUP BY tagId) s USING (tagId)
"""


def similar_movies_genome(genome_scores: DataFrame, k: int = 10,
                          block_rows: int = 8192) -> DataFrame:
    """For every genome movie, the ``k`` movies with the most similar relevance profile.

    Similarity is the cosine of the two profiles over all tags (a missing tag
    counts 0); ties go to the smaller movieId.  Computed exactly, block by
    block, see :func:`reelstats.operators.similarity.cosine_top_k`.
    """
    top = cosine_top_k(genome_scores, "movieId", "tagId", "relevance", k, block_rows)
    return top.select("movieId", "rank", F.col("other").alias("similar_movieId"), "similarity")


SIMILAR_MOVIES_GENOME_SQL = """
WITH m AS (SELECT DISTINCT movieId FROM genome_scores),
n AS (SELECT movieId, sqrt(sum(relevance * relevance)) AS len FROM genome_scores GROUP BY movieId),
d AS (SELECT a.movieId AS m1, b.movieId AS m2, sum(a.relevance * b.relevance) AS dot
      FROM genome_scores a JOIN genome_scores b ON a.tagId = b.tagId AND a.movieId <> b.movieId
      GROUP BY 1, 2),
p AS (SELECT x.movieId AS m1, y.movieId AS m2 FROM m x JOIN m y ON x.movieId <> y.movieId),
s AS (SELECT p.m1, p.m2,
             CASE WHEN n1.len = 0 OR n2.len = 0 OR d.dot IS NULL THEN 0.0
                  ELSE least(greatest(d.dot / (n1.len * n2.len), 0.0), 1.0) END AS sim
      FROM p LEFT JOIN d ON d.m1 = p.m1 AND d.m2 = p.m2
      JOIN n n1 ON n1.movieId = p.m1 JOIN n n2 ON n2.movieId = p.m2),
r AS (SELECT *, row_number() OVER (PARTITION BY m1 ORDER BY sim DESC, m2) AS rk FROM s)
SELECT m1 AS movieId, CAST(rk AS INTEGER) AS rank, m2 AS similar_movieId, sim AS similarity
FROM r WHERE rk <= 10
"""


def run_genome_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return genome_top_tags(c.genome_scores, c.genome_tags, c.movies)


def run_genome_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return genome_tag_summary(c.genome_scores, c.genome_tags)


def run_similar_movies_genome(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_movies_genome(Catalog(spark, data_dir).genome_scores)
