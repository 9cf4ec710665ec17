"""The batch job: read a data folder, write the seven reports as CSV folders.

Run it with ``spark-submit -m reelstats INPUT OUTPUT`` (or ``python -m
reelstats INPUT OUTPUT``).  INPUT holds the movies, ratings and tags tables,
as Parquet (``movies.parquet`` ...) or as a CSV export (``movies.csv`` ...).
OUTPUT receives ``question_1`` ... ``question_7``, each one header CSV file;
earlier contents of those folders are replaced, so a second run with the same
input leaves the same folders.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import midnight_epoch
from reelstats.plans import reports
from reelstats.plans.shared import movie_rating_totals
from reelstats.sources.csv_sink import read_single_csv, write_single_csv
from reelstats.sources.tables import Catalog, table_path
from reelstats.sources.workspace import run_folder, shared_root

REPORT_NAMES = [f"question_{k}" for k in range(1, 8)]


def detect_format(spark: SparkSession, location: str) -> str:
    """'parquet' when the folder holds ``movies.parquet``, else 'csv'."""
    try:
        spark.read.parquet(table_path(location, "movies", "parquet")).schema
        return "parquet"
    except AnalysisException:
        return "csv"


def report_frames(catalog: Catalog, begin: str = reports.DEFAULT_BEGIN,
                  end: str = reports.DEFAULT_END) -> list[DataFrame]:
    """The seven reports, in question order, with the job's fixed parameters.

    The rating feed is read once: it is reduced to totals per (movie, inside
    the date range or not), and that catalog-sized table is checkpointed to
    the session's checkpoint folder.  Reports 3, 4 and 7 are derived from it.
    """
    movies, ratings, tags = catalog.movies, catalog.ratings, catalog.tags
    lo, hi = midnight_epoch(begin), midnight_epoch(end)
    shared_root(catalog.spark)   # makes sure a checkpoint folder is set
    split = movie_rating_totals(
        ratings.select("movieId", "rating",
                       F.coalesce(F.col("timestamp").between(F.lit(lo), F.lit(hi)), F.lit(False))
                       .alias("in_range")),
        "in_range").checkpoint(eager=True)
    per_movie = (split.groupBy("movieId")
                 .agg(F.sum("rating_count").alias("rating_count"),
                      F.sum("rating_sum").alias("rating_sum")))
    in_range = split.filter(F.col("in_range")).select("movieId", F.col("row_count").alias("rating_count"))
    return [
        reports.releases_per_year(movies),
        reports.avg_genres_per_movie(movies),
        reports.genre_means(per_movie, movies),
        reports.top_combinations(per_movie, movies, 3),
        reports.movies_tagged_count(tags, "comedy"),
        reports.movies_per_genre(movies),
        reports.most_rated_with_titles(in_range, movies, 10),
    ]


def write_all_reports(spark: SparkSession, input_dir: str, output_dir: str,
                      begin: str = reports.DEFAULT_BEGIN, end: str = reports.DEFAULT_END) -> DataFrame:
    """Write question_1 ... question_7 under ``output_dir``; return (report, row_count).

    Report 7 covers the dates from ``begin`` to ``end``, both written month/day/year.
    The reports are independent, so their writes are submitted together from
    a small thread pool and Spark runs them as concurrent jobs; a failure in
    any of them fails the whole call.  The counts are read back from the
    written files, header excluded.
    """
    catalog = Catalog(spark, input_dir, detect_format(spark, input_dir))
    out = output_dir.rstrip("/")
    frames = report_frames(catalog, begin, end)
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        writes = [pool.submit(write_single_csv, frame, f"{out}/{name}", True)
                  for name, frame in zip(REPORT_NAMES, frames)]
        for w in writes:
            w.result()
    counts = [
        read_single_csv(spark, f"{out}/{name}", frame.schema)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), F.col("row_count"))
        for name, frame in zip(REPORT_NAMES, frames)
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven reports of ``data_dir`` into a new folder of this session's shared root."""
    return write_all_reports(spark, data_dir, run_folder(spark, "reports"))
