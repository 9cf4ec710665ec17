"""Streaming jobs and the current-ratings table: results, restarts and replays."""

from __future__ import annotations

import itertools
import os
import threading

import pytest
from pyspark.sql import functions as F

from reelstats.plans.ratings import dedup_ratings, latest_ratings
from reelstats.plans.reports import genres_by_rating, movies_tagged_count
from reelstats.sources import current_table
from reelstats.sources.current_table import CurrentRatingsTable
from reelstats.sources.tables import SCHEMAS, Catalog
from reelstats.streaming import feeds, jobs
from reelstats.streaming.batches import merge_batches
from tests.compare import assert_same_rows, duckdb_result


def _split_feed(df, folder, pieces):
    """Write ``df`` as ``pieces`` separate Parquet files, shuffled out of time order."""
    os.makedirs(folder, exist_ok=True)
    parts = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part{i}")
        parts.filter(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, feed_dir, upto):
    """Expose the first ``upto`` files to the stream by linking them into the watched folder."""
    os.makedirs(feed_dir, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(feed_dir, f"{i}-{f}")):
                os.link(os.path.join(p, f), os.path.join(feed_dir, f"{i}-{f}"))


@pytest.fixture(scope="module")
def odd_ratings(spark, odd_dir):
    return Catalog(spark, odd_dir).ratings


@pytest.mark.parametrize("name,sql", [
    ("stream_ratings_to_table", jobs.STREAM_RATINGS_TO_TABLE_SQL),
    ("stream_latest_ratings", jobs.STREAM_LATEST_RATINGS_SQL),
    ("stream_movie_counts_daily", jobs.STREAM_MOVIE_COUNTS_DAILY_SQL),
    ("stream_genre_ratings", jobs.STREAM_GENRE_RATINGS_SQL),
    ("stream_tagged_count", jobs.STREAM_TAGGED_COUNT_SQL),
], ids=lambda x: x if isinstance(x, str) and x.startswith("stream") else "")
def test_stream_jobs_match_duckdb(spark, odd_dir, name, sql):
    job = getattr(jobs, f"run_{name}")
    assert_same_rows(job(spark, odd_dir), duckdb_result(odd_dir, sql))


def test_ingest_survives_restart_and_drops_redeliveries(spark, odd_ratings, scratch):
    # Re-deliver a slice of the feed in a later file as well.
    feed_rows = odd_ratings.unionAll(odd_ratings.limit(500))
    paths = _split_feed(feed_rows, os.path.join(scratch, "src"), 6)
    feed_dir, table, ckpt = (os.path.join(scratch, x) for x in ("feed", "table", "ckpt"))
    for upto in (2, 4, 6):   # three runs, each stopping when caught up
        _stage(paths, feed_dir, upto)
        feed = feeds.read_feed(spark, feed_dir, "ratings", max_files_per_trigger=1)
        feeds.ingest_distinct_ratings(feed, table, ckpt)
    got = feeds.read_ingested(spark, table)
    want = dedup_ratings(odd_ratings)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upserts_survive_restart(spark, odd_ratings, scratch):
    paths = _split_feed(odd_ratings, os.path.join(scratch, "src"), 5)
    feed_dir = os.path.join(scratch, "feed")
    table = CurrentRatingsTable(spark, os.path.join(scratch, "current"))
    for upto in (3, 5):
        _stage(paths, feed_dir, upto)
        feed = feeds.read_feed(spark, feed_dir, "ratings", max_files_per_trigger=2)
        feeds.upsert_current_ratings(feed, table, os.path.join(scratch, "ckpt"))
    got, want = table.read(), latest_ratings(odd_ratings)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_counts_and_genre_means_survive_restart(spark, odd_dir, odd_ratings, scratch):
    paths = _split_feed(odd_ratings, os.path.join(scratch, "src"), 4)
    feed_dir = os.path.join(scratch, "feed")
    movies = Catalog(spark, odd_dir).movies
    for upto in (1, 4):
        _stage(paths, feed_dir, upto)
        feed = feeds.read_feed(spark, feed_dir, "ratings", max_files_per_trigger=1)
        feeds.count_daily_movie_ratings(feed, os.path.join(scratch, "daily"), os.path.join(scratch, "c1"))
        feed = feeds.read_feed(spark, feed_dir, "ratings", max_files_per_trigger=1)
        feeds.track_genre_ratings(feed, movies, os.path.join(scratch, "genres"), os.path.join(scratch, "c2"))
    daily = feeds.read_daily_movie_counts(spark, os.path.join(scratch, "daily"))
    assert daily.agg(F.sum("rating_count")).first()[0] == odd_ratings.count()
    assert_same_rows(daily, duckdb_result(odd_dir, jobs.STREAM_MOVIE_COUNTS_DAILY_SQL))
    means = feeds.read_genre_ratings(spark, os.path.join(scratch, "genres")).select("genre", "avg_rating")
    assert_same_rows(means, genres_by_rating(odd_ratings, movies).toPandas())


def test_tagged_count_matches_batch(spark, odd_dir, scratch):
    tags = Catalog(spark, odd_dir).tags
    paths = _split_feed(tags, os.path.join(scratch, "src"), 3)
    feed_dir = os.path.join(scratch, "feed")
    for upto in (1, 3):
        _stage(paths, feed_dir, upto)
        feed = feeds.read_feed(spark, feed_dir, "tags", max_files_per_trigger=1)
        feeds.track_tagged_movies(feed, "comedy", os.path.join(scratch, "t"), os.path.join(scratch, "c"))
    assert (feeds.read_tagged_count(spark, os.path.join(scratch, "t")).first()[0]
            == movies_tagged_count(tags).first()[0])


def test_merging_batches_twice_or_resuming_changes_nothing(spark, odd_ratings, scratch):
    months = odd_ratings.withColumn("m", F.pmod(F.floor(F.col("timestamp") / 86400 / 30), F.lit(7)))
    batches = [(f"b{i}", months.filter(F.col("m") == i).drop("m")) for i in range(7)]
    table = CurrentRatingsTable(spark, os.path.join(scratch, "current"))
    merge_batches(table, batches[:3])
    table.merge(batches[1][1], "b1")                # a replayed batch
    got = merge_batches(table, batches, compact_every=2)   # resumes at b3
    want = latest_ratings(odd_ratings)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert table.merged_labels() >= {f"b{i}" for i in range(7)}


def test_batches_are_written_together(spark, scratch, monkeypatch):
    """The first batch waits until the second one is being written too."""
    both, calls, reduce_rows = threading.Barrier(2, timeout=60), itertools.count(), current_table.latest_per_key

    def meet(rows):
        if next(calls) < 2:
            both.wait()
        return reduce_rows(rows)

    monkeypatch.setattr(current_table, "latest_per_key", meet)
    batches = [(f"b{i}", spark.createDataFrame([(1, 1, float(i), i), (i, 2, 1.0, 5)], SCHEMAS["ratings"])) for i in range(6)]
    got = merge_batches(CurrentRatingsTable(spark, scratch), batches)
    assert sorted(map(tuple, got.collect())) == sorted([(1, 1, 5.0, 5)] + [(i, 2, 1.0, 5) for i in range(6)])


def test_no_batch_joins_the_table_before_an_earlier_one(spark, scratch):
    row = lambda i: spark.createDataFrame([(i, 1, 3.0, i)], SCHEMAS["ratings"])
    batches = [(f"b{i}", row(i)) for i in range(4)]
    broken = row(1).withColumn("rating", F.raise_error(F.lit("unreadable")).cast("double"))
    table = CurrentRatingsTable(spark, scratch)
    with pytest.raises(Exception, match="unreadable"):
        merge_batches(table, [batches[0], ("b1", broken), *batches[2:]])
    assert table.merged_labels() == {"b0"} and table.read().count() == 1
    assert merge_batches(table, batches).count() == 4      # goes on at b1


def test_empty_table_reads_empty(spark, scratch):
    table = CurrentRatingsTable(spark, os.path.join(scratch, "none"))
    assert table.read().count() == 0
    assert table.read().columns == [f.name for f in SCHEMAS["ratings"].fields]


def test_csv_feed_is_ingested_like_parquet(spark, odd_dir, scratch):
    from reelstats.sources.csv_sink import write_single_csv
    tags = Catalog(spark, odd_dir).tags
    feed_dir = os.path.join(scratch, "feed")
    write_single_csv(tags, feed_dir)
    feed = feeds.read_feed(spark, feed_dir, "tags", fmt="csv")
    feeds.track_tagged_movies(feed, "comedy", os.path.join(scratch, "t"), os.path.join(scratch, "c"))
    assert (feeds.read_tagged_count(spark, os.path.join(scratch, "t")).first()[0]
            == movies_tagged_count(tags).first()[0])


def test_continuous_trigger_keeps_running_until_stopped(spark, odd_dir, odd_ratings, scratch):
    paths = _split_feed(odd_ratings, os.path.join(scratch, "src"), 3)
    feed_dir = os.path.join(scratch, "feed")
    _stage(paths, feed_dir, 1)
    feed = feeds.read_feed(spark, feed_dir, "ratings")
    query = feeds.count_daily_movie_ratings(feed, os.path.join(scratch, "daily"), os.path.join(scratch, "c"),
                                            trigger={"processingTime": "1 second"}, wait=False)
    try:
        query.processAllAvailable()
        _stage(paths, feed_dir, 3)        # new files arrive while the query runs
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    daily = feeds.read_daily_movie_counts(spark, os.path.join(scratch, "daily"))
    assert daily.agg(F.sum("rating_count")).first()[0] == odd_ratings.count()


@pytest.mark.parametrize("name,results,sql", [
    ("stream_latest_ratings", "current_ratings", jobs.STREAM_LATEST_RATINGS_SQL),
    ("stream_movie_counts_daily", "results", jobs.STREAM_MOVIE_COUNTS_DAILY_SQL),
    ("stream_genre_ratings", "results", jobs.STREAM_GENRE_RATINGS_SQL),
    ("stream_ratings_to_table", "ratings", jobs.STREAM_RATINGS_TO_TABLE_SQL),
])
def test_jobs_go_on_in_their_work_folder(spark, odd_dir, odd_ratings, scratch, name, results, sql):
    """The second call sees one more file and leaves what the first call wrote as it is."""
    data, work = os.path.join(scratch, "data"), os.path.join(scratch, "work")
    paths = _split_feed(odd_ratings, os.path.join(scratch, "src"), 2)
    os.makedirs(data)
    os.symlink(os.path.join(odd_dir, "movies.parquet"), os.path.join(data, "movies.parquet"))
    job, written = getattr(jobs, f"run_{name}"), []
    for upto in (1, 2, 2):
        _stage(paths, os.path.join(data, "ratings.parquet"), upto)
        found = job(spark, data, work)
        written.append({os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
                        for at, _, files in os.walk(os.path.join(work, results)) for f in files if f.endswith(".parquet")})
    assert written[0] and written[0].items() < written[1].items() and written[1] == written[2]
    assert_same_rows(found, duckdb_result(odd_dir, sql))


def test_readers_open_folded_results(spark, odd_dir, odd_ratings, scratch):
    """Seven batches, folded after every third: readers need the second fold and one more part."""
    paths = _split_feed(odd_ratings, os.path.join(scratch, "src"), 7)
    _stage(paths, os.path.join(scratch, "feed"), 7)
    feed = feeds.read_feed(spark, os.path.join(scratch, "feed"), "ratings", max_files_per_trigger=1)
    results, table = os.path.join(scratch, "daily"), CurrentRatingsTable(spark, os.path.join(scratch, "current"))
    feeds.count_daily_movie_ratings(feed, results, os.path.join(scratch, "c1"), fold_every=3)
    feeds.upsert_current_ratings(feed, table, os.path.join(scratch, "c2"), fold_every=3)
    assert len(table.active_labels()) == 2
    parts = feeds.read_partials(spark, results, feeds.DAILY_COUNTS)
    assert parts.select(F.input_file_name().alias("f")).distinct().where("f like '%batch=%'").select(
        F.regexp_extract("f", "batch=(\\d+)", 1)).distinct().count() == 1
    assert_same_rows(feeds.read_daily_movie_counts(spark, results), duckdb_result(odd_dir, jobs.STREAM_MOVIE_COUNTS_DAILY_SQL))
    assert_same_rows(table.read(), duckdb_result(odd_dir, jobs.STREAM_LATEST_RATINGS_SQL))
    # A batch that is replayed after it was folded changes nothing.
    again = spark.read.schema(feeds.DAILY_COUNTS).parquet(f"{results}/batch=000000000005").collect()
    feeds._write_partial(spark.createDataFrame(again, feeds.DAILY_COUNTS), results, 5, feeds.DAILY_COUNTS, feeds._sum_days, 3)
    assert_same_rows(feeds.read_daily_movie_counts(spark, results), duckdb_result(odd_dir, jobs.STREAM_MOVIE_COUNTS_DAILY_SQL))


def test_ingestion_keeps_no_state_for_each_row(spark, odd_dir, scratch):
    assert jobs.run_stream_ratings_to_table(spark, odd_dir, scratch).count() > 0
    assert os.path.isdir(os.path.join(scratch, "checkpoint")) and not os.path.exists(os.path.join(scratch, "checkpoint", "state"))
