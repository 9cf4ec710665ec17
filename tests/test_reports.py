"""The seven reports and the genre vocabulary, against DuckDB and by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.plans import reports
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    ("releases_per_year", reports.run_releases_per_year, reports.RELEASES_PER_YEAR_SQL, True),
    ("avg_genres_per_movie", reports.run_avg_genres_per_movie, reports.AVG_GENRES_PER_MOVIE_SQL, True),
    ("genres_by_rating", reports.run_genres_by_rating, reports.GENRES_BY_RATING_SQL, True),
    ("top_genre_combinations", reports.run_top_genre_combinations, reports.TOP_GENRE_COMBINATIONS_SQL, True),
    ("movies_tagged_count", reports.run_movies_tagged_count, reports.MOVIES_TAGGED_COUNT_SQL, True),
    ("movies_per_genre", reports.run_movies_per_genre, reports.MOVIES_PER_GENRE_SQL, True),
    ("popular_movies_in_range", reports.run_popular_movies_in_range, reports.POPULAR_MOVIES_IN_RANGE_SQL, True),
    ("distinct_genres", reports.run_distinct_genres, reports.DISTINCT_GENRES_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_mid, name, job, sql, ordered):
    assert_same_rows(job(spark, sf_mid), duckdb_result(sf_mid, sql), ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name, job, sql, ordered):
    assert_same_rows(job(spark, odd_dir), duckdb_result(odd_dir, sql), ordered=ordered)


@pytest.fixture(scope="module")
def hand_tables(spark):
    movies = spark.createDataFrame([
        (1, "Paper Boats (1995)", "Adventure|Comedy"),
        (2, "Harbor, The (1995)", "Comedy"),
        (3, "Signal (1984) (2001)", "Drama|Sci-Fi"),
        (4, "Untitled Project", "(no genres listed)"),
        (5, "Long Season (2007-2013)", "Drama"),
        (6, '"Hi", She Said (1999)', "Comedy|Adventure"),
        (7, "Never Rated (2001)", "Western"),
        (8, "Blank Genres (1999)", None),
    ], "movieId long, title string, genres string")
    ratings = spark.createDataFrame([
        (1, 1, 4.0, 1330905600), (2, 1, 5.0, 1335000000), (3, 1, 3.0, 1346025600),
        (1, 2, 2.0, 1330905599), (2, 2, 3.0, 1346025601), (3, 2, 2.5, 1335000000),
        (1, 3, 5.0, 1335000000), (2, 3, 4.0, 1335000000), (1, 4, 1.0, 1300000000),
        (1, 5, 3.0, 1335000000), (1, 6, 4.0, 1300000000), (1, 8, 0.5, 1300000000),
        (1, 99, 5.0, 1335000000), (2, 99, 5.0, 1335000000),
    ], "userId long, movieId long, rating double, timestamp long")
    # Made-up tags covering case, phrases and near misses of the word.
    tags = spark.createDataFrame([
        (1, 1, "Comedy", 1), (2, 1, "comedy", 2), (1, 2, "dark comedy", 3),
        (1, 3, "tragicomedy", 4), (1, 4, "comedy_club", 5), (1, 5, "COMEDY-drama", 6),
        (1, 6, "", 7), (1, 7, "écomedy", 8), (1, 7, "ecomedy", 9),
        (1, 99, "comedy", 10), (1, 8, None, 11),
    ], "userId long, movieId long, tag string, timestamp long")
    return movies, ratings, tags


def test_hand_computed_results(hand_tables):
    movies, ratings, tags = hand_tables
    assert [tuple(r) for r in reports.releases_per_year(movies).collect()] == [
        (1984, 1), (1995, 2), (1999, 2), (2001, 1)]
    assert reports.avg_genres_per_movie(movies).first()[0] == pytest.approx(10 / 7)
    assert [(r[0], pytest.approx(r[1])) for r in reports.genres_by_rating(ratings, movies).collect()] == [
        ("Sci-Fi", 4.5), ("Adventure", 4.0), ("Drama", 4.0), ("Comedy", 23.5 / 7),
        ("(no genres listed)", 1.0)]
    assert [tuple(r) for r in reports.top_genre_combinations(ratings, movies, 3).collect()] == [
        ("Drama|Sci-Fi", 4.5), ("Adventure|Comedy", 4.0), ("Comedy|Adventure", 4.0)]
    assert reports.movies_tagged_count(tags).first()[0] == 4
    assert [tuple(r) for r in reports.movies_per_genre(movies).collect()] == [
        ("Western", 1), ("Sci-Fi", 1), ("Drama", 2), ("Comedy", 3), ("Adventure", 2)]
    assert [tuple(r) for r in reports.popular_movies_in_range(ratings, movies).collect()] == [
        (1, 3, "Paper Boats (1995)", "Adventure|Comedy"),
        (3, 2, "Signal (1984) (2001)", "Drama|Sci-Fi"),
        (2, 1, "Harbor, The (1995)", "Comedy"),
        (5, 1, "Long Season (2007-2013)", "Drama")]


def test_limit_comes_before_the_catalog_lookup(hand_tables):
    movies, ratings, _ = hand_tables
    got = [r.movieId for r in reports.popular_movies_in_range(ratings, movies, n=3).collect()]
    assert got == [1, 3]   # movie 99 takes the third slot but is not catalogued


def test_swapped_dates_give_no_rows_and_bad_dates_raise(hand_tables):
    movies, ratings, _ = hand_tables
    assert reports.popular_movies_in_range(ratings, movies, "08/27/2012", "03/05/2012").count() == 0
    with pytest.raises(ValueError):
        reports.popular_movies_in_range(ratings, movies, "02/30/2012", "03/05/2012")


def test_word_that_matches_nothing_counts_zero(hand_tables):
    _, _, tags = hand_tables
    assert reports.movies_tagged_count(tags, "zzz").first()[0] == 0


def test_repeated_genre_counts_once_in_ranking_but_twice_in_counts(spark):
    movies = spark.createDataFrame([(1, "A (2000)", "Drama|Drama"), (2, "B (2000)", "Noir"),
                                    (3, "C (2000)", "Film-Noir")], "movieId long, title string, genres string")
    ratings = spark.createDataFrame([(1, 1, 4.0, 0), (1, 2, 2.0, 0), (1, 3, 5.0, 0)],
                                    "userId long, movieId long, rating double, timestamp long")
    ranked = dict((r[0], r[1]) for r in reports.genres_by_rating(ratings, movies).collect())
    assert ranked == {"Drama": 4.0, "Noir": 2.0, "Film-Noir": 5.0}
    counts = dict((r[0], r[1]) for r in reports.movies_per_genre(movies).collect())
    assert counts["Drama"] == 2
    assert reports.avg_genres_per_movie(movies).first()[0] == pytest.approx(4 / 3)


def test_prefix_law_of_top_combinations(spark, sf_mid):
    from reelstats.sources.tables import Catalog
    c = Catalog(spark, sf_mid)
    small = [tuple(r) for r in reports.top_genre_combinations(c.ratings, c.movies, 3).collect()]
    large = [tuple(r) for r in reports.top_genre_combinations(c.ratings, c.movies, 4).collect()]
    assert large[:3] == small


def test_year_counts_add_up_to_titles_with_a_year(spark, sf_mid):
    from reelstats.functions.columns import has_release_year
    from reelstats.sources.tables import Catalog
    movies = Catalog(spark, sf_mid).movies
    total = reports.releases_per_year(movies).agg(F.sum("movie_count")).first()[0]
    assert total == movies.filter(has_release_year("title")).count()
