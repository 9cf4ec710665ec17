"""Duplicate catalog entries and period reports, on made-up rows and against SQL."""

from __future__ import annotations

import pytest

from reelstats.operators.linked_keys import linked_by_keys
from reelstats.plans import films, periods
from reelstats.sources.tables import SCHEMAS, Catalog
from tests.compare import assert_same_rows, duckdb_result


def test_a_chain_over_both_ids_is_one_film(spark):
    movies = spark.createDataFrame([(m, "x", None) for m in (9, 2, 3, 4, 5, 7)], SCHEMAS["movies"])
    links = spark.createDataFrame([(9, 50, 1), (2, 50, None), (3, 60, 1), (4, 1, 60), (5, 70, None), (8, 70, 2), (7, 80, 2)], SCHEMAS["links"])
    ratings = spark.createDataFrame([(1, 9, 3.0, 1), (1, 9, 3.0, 1), (2, 3, None, 5), (3, 8, 1.0, 1), (4, 4, 2.0, 2)], SCHEMAS["ratings"])
    found = films.find_films(movies, links)
    moved = films.ratings_by_film(ratings, found)
    assert sorted(map(tuple, films.film_summary(found, moved).collect())) == [
        (2, 2, 3, 3), (3, 2, 3, 3), (4, 4, 1, 1), (5, 5, 1, 0), (7, 7, 1, 0), (9, 2, 3, 3)]
    assert sorted(map(str, moved.collect())) == sorted(map(str, spark.createDataFrame(
        [(1, 2, 3.0, 1), (1, 2, 3.0, 1), (2, 2, None, 5), (3, 8, 1.0, 1), (4, 4, 2.0, 2)], SCHEMAS["ratings"]).collect()))


def test_long_chains_and_a_key_that_very_many_share(spark):
    chain = [(i * 12 % 31, f"c{k}") for i in range(31) for k in (i, i + 1)]
    members = spark.createDataFrame(chain + [(1000 + i, "hot") for i in range(500)] + [(5000, "alone"), (None, "hot")], "id long, key string")
    found = {r["id"]: r["root"] for r in linked_by_keys(members).collect()}
    assert found == {i: 0 for i in range(31)} | {1000 + i: 1000 for i in range(500)}


def test_films_of_a_catalog_without_shared_ids(spark, sf_small):
    assert_same_rows(films.run_resolve_duplicate_movies(spark, sf_small), duckdb_result(sf_small, films.UNSHARED_FILMS_SQL))


@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_period_report_matches_sql(spark, scale, request):
    folder = request.getfixturevalue(scale)
    expected = duckdb_result(folder, periods.PERIOD_POPULARITY_SQL)
    assert len(expected) > 0
    assert_same_rows(periods.run_period_popularity_report(spark, folder), expected)


def test_swapped_and_impossible_dates(spark, sf_small):
    c = Catalog(spark, sf_small)
    assert periods.period_popularity(c.ratings, c.movies, "08/27/2012", "03/05/2012").count() == 0
    with pytest.raises(ValueError, match="impossible"):
        periods.period_popularity(c.ratings, c.movies, "02/30/2012", "03/05/2012")
