"""A public edition of the tables, in which users can't be recognised by their ids."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.ranking import global_rank
from reelstats.operators.skew import lookup_join
from reelstats.plans.ratings import latest_ratings
from reelstats.sources.csv_sink import write_csv
from reelstats.sources.tables import CSV_FILES, SCHEMAS, Catalog, table_path
from reelstats.sources.workspace import run_folder, shared_root


def new_user_ids(users: DataFrame) -> DataFrame:
    """(userId, new_id): the distinct users numbered from 1 in a secret order.

    The order follows a keyed hash.  Its key is drawn for this call and not kept, so
    neither the old ids nor an earlier numbering tell the new ones.
    """
    key = secrets.token_hex(32)
    drawn = users.select("userId").distinct().withColumn("_draw", F.sha2(F.concat_ws(":", F.lit(key), "userId"), 256))
    return global_rank(drawn, [F.asc("_draw"), F.asc("userId")], "new_id").select("userId", F.col("new_id").cast("long"))


def public_tables(catalog: Catalog, min_movies: int = 20) -> dict[str, DataFrame]:
    """The six tables of an edition, by name.

    It covers users with at least ``min_movies`` current ratings of catalog
    movies: these ratings, the users' distinct tags, the movies that either
    names, and the links and genome scores of these movies.
    """
    spark = catalog.spark
    shared_root(spark)   # makes sure a checkpoint folder is set
    known = catalog.movies.select("movieId").distinct()
    current = lookup_join(latest_ratings(catalog.ratings), known, "movieId").checkpoint(eager=True)
    active = current.groupBy("userId").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_movies)
    ids = new_user_ids(active).checkpoint(eager=True)

    def renamed(rows: DataFrame, name: str) -> DataFrame:
        columns = SCHEMAS[name].fieldNames()
        moved = lookup_join(rows, ids, "userId").withColumn("userId", F.col("new_id")).select(*columns)
        # Dealt and ordered by the new ids, because the order of the old ones would tell them.
        return moved.repartition("userId").sortWithinPartitions(*columns)

    written = catalog.tags.where("tag <> ''").distinct()
    rows = {"ratings": current, "tags": lookup_join(written, known, "movieId")}
    out = {name: renamed(df, name) for name, df in rows.items()}
    used = (reduce(DataFrame.union, [lookup_join(df.select("userId", "movieId"), ids, "userId").select("movieId").distinct()
                                     for df in rows.values()]).distinct().checkpoint(eager=True))
    return out | {name: lookup_join(catalog.table(name), used, "movieId").select(*SCHEMAS[name].fieldNames())
                  for name in ("movies", "links", "genome_scores")} | {"genome_tags": catalog.genome_tags}


def publish_edition(catalog: Catalog, folder: str, min_movies: int = 20) -> DataFrame:
    """Write the public edition as CSV into ``folder``, in place of an earlier one, and count what it holds.

    Every file has a header; a large table is a folder of parts, written in
    parallel.  Returns ``file_name``, ``row_count``, ``user_count`` and
    ``movie_count`` (null where a file has no such ids), read from the files.
    """
    for name, df in public_tables(catalog, min_movies).items():
        write_csv(df, table_path(folder, name, "csv"))
    edition = Catalog(catalog.spark, folder, "csv")
    counts = None
    for name, file_name in CSV_FILES.items():
        fields = SCHEMAS[name].fieldNames()
        distinct = lambda c: (F.count_distinct(c) if c in fields else F.lit(None)).cast("long")
        row = edition.table(name).agg(F.count(F.lit(1)).alias("row_count"), distinct("userId").alias("user_count"),
                                      distinct("movieId").alias("movie_count"))
        row = row.select(F.lit(file_name).alias("file_name"), "*")
        counts = counts.unionByName(row) if counts else row
    return counts


def run_publish_public_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an edition of the tables in ``data_dir``; return the counts of its files."""
    return publish_edition(Catalog(spark, data_dir), run_folder(spark, "public_edition"))


PUBLIC_EDITION_SQL = """
WITH current AS (
  SELECT userId, movieId FROM ratings SEMI JOIN movies USING (movieId) WHERE rating IS NOT NULL GROUP BY ALL),
users AS (SELECT userId FROM current GROUP BY ALL HAVING count(*) >= 20),
r AS (SELECT * FROM current SEMI JOIN users USING (userId)),
t AS (SELECT DISTINCT userId, movieId, tag, timestamp FROM tags SEMI JOIN users USING (userId)
      SEMI JOIN movies USING (movieId) WHERE tag <> ''),
m AS (SELECT movieId FROM r UNION SELECT movieId FROM t)
SELECT 'ratings.csv' AS file_name, count(*) AS row_count, count(DISTINCT userId) AS user_count, count(DISTINCT movieId) AS movie_count FROM r
UNION ALL SELECT 'tags.csv', count(*), count(DISTINCT userId), count(DISTINCT movieId) FROM t
UNION ALL SELECT 'movies.csv', count(*), NULL, count(DISTINCT movieId) FROM movies SEMI JOIN m USING (movieId)
UNION ALL SELECT 'links.csv', count(*), NULL, count(DISTINCT movieId) FROM links SEMI JOIN m USING (movieId)
UNION ALL SELECT 'genome-scores.csv', count(*), NULL, count(DISTINCT movieId) FROM genome_scores SEMI JOIN m USING (movieId)
UNION ALL SELECT 'genome-tags.csv', count(*), NULL, NULL FROM genome_tags
"""
