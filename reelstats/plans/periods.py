"""Popularity of every movie in a period of the caller's choice, against the period before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import midnight_epoch
from reelstats.operators.ranking import global_rank
from reelstats.plans.reports import DEFAULT_BEGIN, DEFAULT_END
from reelstats.sources.csv_sink import write_and_read_back
from reelstats.sources.tables import Catalog
from reelstats.sources.workspace import run_folder, shared_root


def period_popularity(ratings: DataFrame, movies: DataFrame, begin: str = DEFAULT_BEGIN, end: str = DEFAULT_END,
                      tz: str = "UTC") -> DataFrame:
    """Rating rows and rank of every movie in a period and in the equally long one before.

    Both dates are month/day/year and mean midnight at their start in ``tz``; both
    bounds are inclusive.  A movie has a row when it was rated in either period.
    Ranks go by count, then movieId, and are null where the count is 0.  An
    impossible date raises ``ValueError`` before anything runs; swapped dates give
    no rows.
    """
    lo, hi = midnight_epoch(begin, tz), midnight_epoch(end, tz)
    shared_root(ratings.sparkSession)   # makes sure a checkpoint folder is set
    time = F.col("timestamp")
    counts = (ratings.where(time.between(2 * lo - hi - 1, hi) & F.lit(lo <= hi)).groupBy("movieId")
              .agg(F.count_if(time >= lo).alias("rating_count"), F.count_if(time < lo).alias("earlier_count"))
              .checkpoint(eager=True))
    ranked = counts
    for count, rank in (("rating_count", "popularity_rank"), ("earlier_count", "earlier_rank")):
        places = global_rank(counts.where(F.col(count) > 0).select("movieId", count), [F.desc(count), F.asc("movieId")], rank)
        ranked = ranked.join(places.select("movieId", F.col(rank).cast("int")), "movieId", "left")
    return (ranked.join(movies.select("movieId", "title"), "movieId", "left")
            .select("movieId", "title", "rating_count", "earlier_count", "popularity_rank", "earlier_rank"))


PERIOD_POPULARITY_SQL = """
WITH c AS (
  SELECT movieId, count(*) FILTER (timestamp >= 1330905600) AS rating_count,
         count(*) FILTER (timestamp < 1330905600) AS earlier_count
  FROM ratings WHERE timestamp BETWEEN 1315785599 AND 1346025600 GROUP BY movieId)
SELECT c.movieId, m.title, rating_count, earlier_count,
       CASE WHEN rating_count > 0 THEN CAST(row_number() OVER (ORDER BY rating_count DESC, c.movieId) AS INT) END AS popularity_rank,
       CASE WHEN earlier_count > 0 THEN CAST(row_number() OVER (ORDER BY earlier_count DESC, c.movieId) AS INT) END AS earlier_rank
FROM c LEFT JOIN movies m USING (movieId)
"""


def write_period_popularity(spark: SparkSession, data_dir: str, report_dir: str, begin: str = DEFAULT_BEGIN,
                            end: str = DEFAULT_END) -> DataFrame:
    """Replace ``report_dir`` with the report of one period as a CSV file; return its rows."""
    c = Catalog(spark, data_dir)
    return write_and_read_back(spark, period_popularity(c.ratings, c.movies, begin, end), report_dir)


def run_period_popularity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_period_popularity(spark, data_dir, run_folder(spark, "period_popularity"))
