"""Catalog and rating-feed analyses, against DuckDB and by their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelstats.operators.sessions import session_summary
from reelstats.plans import catalog as cat
from reelstats.plans import ratings as rt
from reelstats.sources.tables import Catalog
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    ("movies_with_links", cat.run_movies_with_links, cat.MOVIES_WITH_LINKS_SQL, False),
    ("duplicate_imdb_links", cat.run_duplicate_imdb_links, cat.DUPLICATE_IMDB_LINKS_SQL, False),
    ("catalog_quality_report", cat.run_catalog_quality_report, cat.CATALOG_QUALITY_REPORT_SQL, False),
    ("movies_per_genre_decade", cat.run_movies_per_genre_decade, cat.MOVIES_PER_GENRE_DECADE_SQL, False),
    ("genre_pairs", cat.run_genre_pairs, cat.GENRE_PAIRS_SQL, False),
    ("orphan_ratings", cat.run_orphan_ratings, cat.ORPHAN_RATINGS_SQL, False),
    ("movie_rating_stats", rt.run_movie_rating_stats, rt.MOVIE_RATING_STATS_SQL, False),
    ("top_rated_movies", rt.run_top_rated_movies, rt.TOP_RATED_MOVIES_SQL, True),
    ("release_year_rating", rt.run_release_year_rating, rt.RELEASE_YEAR_RATING_SQL, True),
    ("top_movies_per_genre", rt.run_top_movies_per_genre, rt.TOP_MOVIES_PER_GENRE_SQL, False),
    ("rating_histogram", rt.run_rating_histogram, rt.RATING_HISTOGRAM_SQL, True),
    ("ratings_per_month", rt.run_ratings_per_month, rt.RATINGS_PER_MONTH_SQL, True),
    ("genre_rating_by_year", rt.run_genre_rating_by_year, rt.GENRE_RATING_BY_YEAR_SQL, False),
    ("trending_movies_weekly", rt.run_trending_movies_weekly, rt.TRENDING_MOVIES_WEEKLY_SQL, False),
    ("user_genre_preferences", rt.run_user_genre_preferences, rt.USER_GENRE_PREFERENCES_SQL, False),
    ("user_activity", rt.run_user_activity, rt.USER_ACTIVITY_SQL, False),
    ("rating_sessions", rt.run_rating_sessions, rt.RATING_SESSIONS_SQL, False),
    ("dedup_ratings", rt.run_dedup_ratings, rt.DEDUP_RATINGS_SQL, False),
    ("latest_ratings", rt.run_latest_ratings, rt.LATEST_RATINGS_SQL, False),
    ("validate_ratings", rt.run_validate_ratings, rt.VALIDATE_RATINGS_SQL, False),
    ("rating_rejects", rt.run_rating_rejects, rt.RATING_REJECTS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name, job, sql, ordered):
    assert_same_rows(job(spark, odd_dir), duckdb_result(odd_dir, sql), ordered=ordered)


MID = {"trending_movies_weekly", "user_genre_preferences", "rating_sessions", "catalog_quality_report"}


@pytest.mark.parametrize("name,job,sql,ordered", [c for c in CASES if c[0] in MID],
                         ids=[c[0] for c in CASES if c[0] in MID])
def test_matches_duckdb(spark, sf_mid, name, job, sql, ordered):
    assert_same_rows(job(spark, sf_mid), duckdb_result(sf_mid, sql), ordered=ordered)


def test_valid_and_rejected_rows_give_back_the_feed(spark, odd_dir):
    c = Catalog(spark, odd_dir)
    valid = rt.validate_ratings(c.ratings, c.movies)
    rejected = rt.rating_rejects(c.ratings, c.movies).drop("reason")
    both = valid.unionByName(rejected)
    assert both.exceptAll(c.ratings).count() == 0
    assert c.ratings.exceptAll(both).count() == 0


def test_sample_is_repeatable_and_within_bounds(spark, sf_mid):
    ratings = Catalog(spark, sf_mid).ratings
    n = ratings.count()
    a = rt.sample_ratings(ratings, 0.01, seed=7)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, rt.sample_ratings(ratings, 0.01, seed=7).collect()))
    assert a.exceptAll(ratings).count() == 0


def test_sessions_across_chunk_borders(spark):
    # A session running over midnight, a gap of exactly 1800 s, and ties.
    rows = [(1, 10, 86400 - 100), (1, 11, 86400 + 1600), (1, 12, 86400 + 3400),
            (1, 12, 86400 + 3400), (1, 13, 86400 + 5201), (2, 10, 5)]
    df = spark.createDataFrame(rows, "userId long, movieId long, timestamp long")
    got = sorted(tuple(r) for r in session_summary(df, "userId", "timestamp", 1800, "movieId",
                                                    chunk_seconds=3600).collect())
    assert got == [(1, 86300, 89800, 4, 3), (1, 91601, 91601, 1, 1), (2, 5, 5, 1, 1)]


def test_sessions_of_a_hot_user_cut_in_short_chunks(spark):
    # User 1 holds most rows: one long session of events 30 s apart, a break, one more.
    rows = [(1, i % 7, 1000 + 30 * i) for i in range(3000)] + [(1, 99, 1000 + 30 * 2999 + 1801)]
    rows += [(u, 1, 5000 * u) for u in range(2, 40)]
    df = spark.createDataFrame(rows, "userId long, movieId long, timestamp long")
    got = sorted(tuple(r) for r in session_summary(df, "userId", "timestamp", 1800, "movieId",
                                                    hot_chunk_seconds=60).collect() if r.userId == 1)
    assert got == [(1, 1000, 1000 + 30 * 2999, 3000, 7), (1, 1000 + 30 * 2999 + 1801, 1000 + 30 * 2999 + 1801, 1, 1)]


def test_latest_rating_breaks_ties_by_greater_rating(spark):
    rows = [(1, 1, 3.0, 10), (1, 1, 4.0, 10), (1, 1, 5.0, 5), (1, 1, None, 20), (2, 1, None, 1)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    assert [tuple(r) for r in rt.latest_ratings(df).collect()] == [(1, 1, 4.0, 10)]


def test_quality_report_has_nine_rows_on_empty_catalog(spark):
    from reelstats.sources.tables import SCHEMAS
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("movies", "links", "ratings")}
    got = cat.catalog_quality_report(empty["movies"], empty["links"], empty["ratings"]).collect()
    assert len(got) == 9 and all(r.movie_count == 0 for r in got)


def test_trending_windows_cover_seven_days(spark):
    day = 86400
    rows = [(1, 5, 10 * day + 1), (2, 5, 10 * day + 2), (3, 6, 16 * day), (4, 6, 17 * day)]
    df = spark.createDataFrame(rows, "userId long, movieId long, timestamp long").withColumn("rating", F.lit(3.0))
    got = {(str(r.window_start), r.rank): (r.movieId, r.rating_count)
           for r in rt.trending_movies_weekly(df).collect()}
    assert got[("1970-01-11", 1)] == (5, 2)
    assert got[("1970-01-11", 2)] == (6, 1)
    assert got[("1970-01-05", 1)] == (5, 2)
    assert ("1970-01-04", 1) not in got
    assert got[("1970-01-18", 1)] == (6, 1)


def test_shared_external_ids(spark):
    # Made-up links: one id on three rows (two movies, one repeated row), one id on one row.
    links = spark.createDataFrame([(3, 100, 1), (1, 100, None), (3, 100, 1), (2, 200, 5)],
                                  "movieId long, imdbId long, tmdbId long")
    got = [tuple(r) for r in cat.duplicate_imdb_links(links).collect()]
    assert got == [(100, 2, [1, 3])]


def test_shared_external_ids_at_the_largest_scale(spark, sf_mid):
    import os
    big = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    assert_same_rows(cat.run_duplicate_imdb_links(spark, big), duckdb_result(big, cat.DUPLICATE_IMDB_LINKS_SQL))


def test_row_session_labels_agree_with_summaries(spark, odd_dir):
    from pyspark.sql import functions as F
    from reelstats.operators.sessions import sessionize
    ratings = Catalog(spark, odd_dir).ratings.select("userId", "movieId", "timestamp")
    labelled = sessionize(ratings, "userId", "timestamp", 1800)
    assert labelled.count() == ratings.count()
    from_labels = (labelled.groupBy("userId", "session_start")
                   .agg(F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("n")))
    summary = session_summary(ratings, "userId", "timestamp", 1800).withColumnRenamed("event_count", "n")
    a = from_labels.select("userId", "session_start", "session_end", "n")
    b = summary.select("userId", "session_start", "session_end", "n")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
