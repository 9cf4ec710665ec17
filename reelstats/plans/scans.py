"""Typed scans of the six tables and the CSV sink, as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.sources.csv_sink import write_and_read_back
from reelstats.sources.tables import Catalog
from reelstats.sources.workspace import run_folder


def run_scan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).movies


def run_scan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).ratings


def run_scan_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).tags


def run_scan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).links


def run_scan_genome_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).genome_scores


def run_scan_genome_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).genome_tags


SCAN_MOVIES_SQL = "SELECT movieId, title, genres FROM movies"
SCAN_RATINGS_SQL = "SELECT userId, movieId, rating, timestamp FROM ratings"
SCAN_TAGS_SQL = "SELECT userId, movieId, tag, timestamp FROM tags"
SCAN_LINKS_SQL = "SELECT movieId, imdbId, tmdbId FROM links"
SCAN_GENOME_SCORES_SQL = "SELECT movieId, tagId, relevance FROM genome_scores"
SCAN_GENOME_TAGS_SQL = "SELECT tagId, tag FROM genome_tags"


def run_sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie catalog written as one CSV file and read back."""
    movies = Catalog(spark, data_dir).movies
    return write_and_read_back(spark, movies, run_folder(spark, "sink_csv") + "/movies")


SINK_CSV_SQL = SCAN_MOVIES_SQL
