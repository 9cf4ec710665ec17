"""Structured Streaming jobs over the rating and tag feeds.

Every job reads its feed with Spark's file stream source (new files in a
folder, or a single table file), keeps its progress in a checkpoint folder,
and writes to a sink that makes reprocessing after a failure harmless:

* Parquet file sinks, whose commit log makes appends exactly-once;
* ``foreachBatch`` writes keyed by the micro-batch id, which overwrite the
  same folder when Spark replays a batch after a restart.

The jobs are started with ``trigger(availableNow=True)``: they process what
is there and stop, and the next start resumes from the checkpoint.  For a
continuously running job, pass ``trigger={"processingTime": "1 minute"}``.

None of the jobs uses a watermark, because late rows must still count in
their own day or key however late they arrive.  Streaming state is kept only
for tagged movies, which are bounded by the catalog; whole rows are compared
with the table that holds them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.columns import contains_word, epoch_day
from reelstats.plans.shared import exact_movie_genres
from reelstats.sources.current_table import CurrentRatingsTable
from reelstats.sources.tables import EMPTY_MARK, SCHEMAS, conform, restore_empty_strings, spans_lines

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
INGESTED = "userId long, movieId long, rating double, timestamp long, batch string"

#: After this many batches their results are folded into one, so readers open few parts.
FOLD_EVERY = 100


def read_feed(spark: SparkSession, path: str, name: str,
              max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over the files of table ``name`` at ``path``.

    ``fmt`` is 'parquet' or 'csv'; CSV files are read like the batch CSV
    reader does (one header line, columns by position, "" kept apart from
    NULL).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "csv":
        raw = (reader.option("header", True).option("mode", "PERMISSIVE")
               .option("quote", '"').option("escape", '"').option("multiLine", spans_lines(SCHEMAS[name]))
               .option("emptyValue", EMPTY_MARK)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(path))
        return restore_empty_strings(raw)
    if fmt != "parquet":
        raise ValueError(f"unknown feed format {fmt!r}; use 'parquet' or 'csv'")
    return conform(reader.parquet(path), SCHEMAS[name])


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(**trigger).start()


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


# -- exactly-once ingestion ---------------------------------------------------------

def ingest_distinct_ratings(feed: DataFrame, table: str, checkpoint: str,
                            trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Append each distinct rating row to the Parquet table ``table`` exactly once.

    Re-deliveries of a row already written are dropped however far apart they
    arrive (NULL ratings compare equal); late rows are kept.  The table itself
    tells what has been written, so no streaming state grows with it.  A batch
    that is replayed replaces its own part.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        new = batch.distinct()
        if batch_id:
            same = lambda a, b: reduce(and_, [a[c].eqNullSafe(b[c]) for c in RATING_COLUMNS])
            earlier = (batch.sparkSession.read.schema(INGESTED).parquet(table)
                       .where(F.col("batch") < f"{batch_id:012d}").select(*RATING_COLUMNS))
            # Only what the batch brings again is looked up, which is little next to the table.
            again = earlier.join(new, same(earlier, new), "left_semi").select([F.col(c).alias(c) for c in RATING_COLUMNS])
            new = new.join(again, same(new, again), "left_anti")
        new.write.mode("overwrite").parquet(f"{table}/batch={batch_id:012d}")

    writer = (feed.select(*RATING_COLUMNS).writeStream.foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    return _run(_start(writer, trigger), wait)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The table written by :func:`ingest_distinct_ratings`."""
    return spark.read.schema(INGESTED).parquet(table).select(*RATING_COLUMNS)


# -- upserts into the current-ratings table -------------------------------------------

def upsert_current_ratings(feed: DataFrame, table: CurrentRatingsTable, checkpoint: str, trigger: dict | None = None,
                           wait: bool = True, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Upsert every micro-batch into ``table`` with the latest-wins rule.

    A batch is merged under a label made from its id, so a batch replayed
    after a restart replaces its own part instead of adding to it.  After every
    ``fold_every`` batches the table is compacted, so reads open few parts.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, f"b{batch_id:012d}")
        if (batch_id + 1) % fold_every == 0:
            table.compact(f"b{batch_id:012d}-snapshot")

    writer = (feed.select(*RATING_COLUMNS).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _run(_start(writer, trigger), wait)


# -- running aggregates kept as per-batch partial results --------------------------------

def _folded_up_to(spark: SparkSession, root: str, before: int | None = None) -> int:
    """The last batch whose results are folded (below ``before``, if given), or -1."""
    try:
        log = spark.read.schema("batch long").json(f"{root}/_folds")
    except AnalysisException:
        return -1
    return log.where(F.lit(before is None) | (F.col("batch") < F.lit(before))).agg(
        F.coalesce(F.max("batch"), F.lit(-1))).first()[0]


def read_partials(spark: SparkSession, root: str, schema: str, up_to: int | None = None) -> DataFrame:
    """The newest folded results and those of all later batches, or of those up to one batch.

    Results folded with the last batch asked for are made again from older ones.
    """
    last = _folded_up_to(spark, root, up_to)
    parts = spark.read.schema(f"{schema}, batch string").parquet(root)
    if last >= 0:
        parts = parts.where(F.col("batch") > f"{last:012d}")
    if up_to is not None:
        parts = parts.where(F.col("batch") <= f"{up_to:012d}")
    if last < 0:
        return parts.drop("batch")
    return parts.drop("batch").unionByName(spark.read.schema(schema).parquet(f"{root}/.folded/{last:012d}"))


def _write_partial(frame: DataFrame, root: str, batch_id: int, schema: str, add_up: Callable[[DataFrame], DataFrame],
                   fold_every: int) -> None:
    """Write one batch's results and fold all so far after every ``fold_every`` batches.

    A batch that is replayed replaces its own results.  Folded results count only
    once the log names them, and older parts stay where they are.
    """
    frame.write.mode("overwrite").parquet(f"{root}/batch={batch_id:012d}")
    if (batch_id + 1) % fold_every == 0:
        spark = frame.sparkSession
        add_up(read_partials(spark, root, schema, batch_id)).write.mode("overwrite").parquet(f"{root}/.folded/{batch_id:012d}")
        spark.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("append").json(f"{root}/_folds")


DAILY_COUNTS = "day date, movieId long, rating_count long"
GENRE_TOTALS = "genre string, rating_count long, rating_sum double"


def _sum_days(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day", "movieId").agg(F.sum("rating_count").alias("rating_count"))


def _sum_genres(parts: DataFrame) -> DataFrame:
    return parts.groupBy("genre").agg(F.sum("rating_count").alias("rating_count"), F.sum("rating_sum").alias("rating_sum"))


def count_daily_movie_ratings(feed: DataFrame, results: str, checkpoint: str, trigger: dict | None = None,
                              wait: bool = True, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep rating counts per (UTC day of event time, movie) in the results folder.

    Each micro-batch adds its own counts as one partial result; a row counts
    in its own day however late it arrives.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.groupBy(epoch_day("timestamp").alias("day"), "movieId")
                  .agg(F.count(F.lit(1)).alias("rating_count")))
        _write_partial(counts, results, batch_id, DAILY_COUNTS, _sum_days, fold_every)

    writer = (feed.select("movieId", "timestamp").writeStream.foreachBatch(add)
              .option("checkpointLocation", checkpoint))
    return _run(_start(writer, trigger), wait)


def read_daily_movie_counts(spark: SparkSession, results: str) -> DataFrame:
    """(day, movieId, rating_count) summed over all partial results."""
    return _sum_days(read_partials(spark, results, DAILY_COUNTS))


def track_genre_ratings(feed: DataFrame, movies: DataFrame, results: str, checkpoint: str, trigger: dict | None = None,
                        wait: bool = True, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep rating sums and counts per genre (as in genres_by_rating) in the results folder.

    Each micro-batch is reduced per movie before it meets the static catalog.
    """
    genres = exact_movie_genres(movies)

    def add(batch: DataFrame, batch_id: int) -> None:
        per_movie = (batch.filter(F.col("rating").isNotNull()).groupBy("movieId")
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
        per_genre = (per_movie.join(genres, "movieId").groupBy("genre")
                     .agg(F.sum("n").alias("rating_count"), F.sum("s").alias("rating_sum")))
        _write_partial(per_genre, results, batch_id, GENRE_TOTALS, _sum_genres, fold_every)

    writer = (feed.select("movieId", "rating").writeStream.foreachBatch(add)
              .option("checkpointLocation", checkpoint))
    return _run(_start(writer, trigger), wait)


def read_genre_ratings(spark: SparkSession, results: str) -> DataFrame:
    """(genre, rating_count, avg_rating) over all partial results."""
    return (_sum_genres(read_partials(spark, results, GENRE_TOTALS))
            .filter(F.col("rating_count") > 0)
            .select("genre", "rating_count",
                    (F.col("rating_sum") / F.col("rating_count").cast("double")).alias("avg_rating")))


def track_tagged_movies(feed: DataFrame, word: str, table: str, checkpoint: str,
                        trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Append each movie the first time a tag containing ``word`` arrives for it.

    The streaming state holds one entry per matching movie.
    """
    writer = (feed.filter(contains_word("tag", word)).select("movieId").dropDuplicates(["movieId"])
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _run(_start(writer, trigger), wait)


def read_tagged_count(spark: SparkSession, table: str) -> DataFrame:
    """(movie_count) of the table written by :func:`track_tagged_movies`."""
    return (spark.read.schema("movieId long").parquet(table)
            .agg(F.count_distinct("movieId").alias("movie_count")))
