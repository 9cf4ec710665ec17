"""Genre shares per month and user retention, against DuckDB and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.plans import trends
from tests.compare import assert_same_rows, duckdb_result


def test_drift_has_rows_on_the_test_tables(spark, sf_mid):
    assert trends.run_movie_rating_drift(spark, sf_mid).count() > 0


@pytest.mark.parametrize("job,sql", [
    (trends.run_genre_share_by_month, trends.GENRE_SHARE_BY_MONTH_SQL),
    (trends.run_user_cohort_retention, trends.USER_COHORT_RETENTION_SQL),
    (trends.run_movie_rating_drift, trends.MOVIE_RATING_DRIFT_SQL),
], ids=["genre_share_by_month", "user_cohort_retention", "movie_rating_drift"])
def test_matches_duckdb(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duckdb_result(odd_dir, sql))


def test_retention_starts_at_one(spark, odd_dir):
    got = trends.run_user_cohort_retention(spark, odd_dir)
    first = got.filter(F.col("months_since") == 0)
    assert first.filter(F.col("retention") != 1.0).count() == 0
    assert got.filter(F.col("months_since") < 0).count() == 0


def test_cohorts_across_a_year_end(spark):
    day = 86400
    dec, jan, mar = 1322697600, 1325376000, 1330560000   # 2011-12-01, 2012-01-01, 2012-03-01 UTC
    rows = [(1, 1, 4.0, dec + day), (1, 2, 3.0, jan + day), (2, 1, None, jan), (1, 3, 5.0, mar)]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    got = sorted((str(r.cohort_month), r.months_since, r.active_users, r.cohort_size)
                 for r in trends.user_cohort_retention(df).collect())
    assert got == [("2011-12-01", 0, 1, 1), ("2011-12-01", 1, 1, 1), ("2011-12-01", 3, 1, 1),
                   ("2012-01-01", 0, 1, 1)]


def test_drift_splits_at_the_period_after_the_first_rating(spark):
    year = trends.SECONDS_PER_YEAR
    movies = spark.createDataFrame([(1, "A (2000)", "Drama"), (2, "B (2000)", "Drama")],
                                   "movieId long, title string, genres string")
    rows = [(u, 1, 2.0, 1000 + u) for u in range(3)] + [(9, 1, 4.0, 1000 + year)] + \
           [(u, 1, 5.0, 1000 + year + u) for u in range(10, 12)] + [(1, 2, 3.0, 5), (1, 3, 1.0, 5)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    got = [tuple(r) for r in trends.movie_rating_drift(ratings, movies, min_count=3, period=year).collect()]
    assert got == [(1, "A (2000)", 3, 2.0, 3, 14.0 / 3, 14.0 / 3 - 2.0)]


def test_half_star_shift(spark, sf_mid):
    from reelstats.plans import ratings
    expected = duckdb_result(sf_mid, ratings.HALF_STAR_SHIFT_SQL)
    assert len(expected)
    assert_same_rows(ratings.run_half_star_shift(spark, sf_mid), expected)
