"""Records before each rating, surges of ratings and movie profiles."""

from __future__ import annotations

import datetime as dt

import pytest

from reelstats.plans import history, profiles, tags
from reelstats.sources.tables import SCHEMAS, Catalog
from tests.compare import assert_same_rows, duckdb_result

DAY = 86400


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "odd_dir"])
@pytest.mark.parametrize("run, sql", [
    (history.run_ratings_with_history, history.RATINGS_WITH_HISTORY_SQL),
    (history.run_rating_surges, history.RATING_SURGES_SQL)], ids=["history", "surges"])
def test_same_as_sql(spark, request, folder, run, sql):
    folder = request.getfixturevalue(folder)
    assert_same_rows(run(spark, folder), duckdb_result(folder, sql))


def test_only_earlier_ratings_count(spark):
    """Same-second rows, hours apart and a re-delivery; a row without a time belongs to no record."""
    rows = [(1, 5, 4.0, 7200), (1, 6, 2.0, 7200), (1, 5, 1.0, 7201), (1, 5, 1.0, 7201), (2, 5, 5.0, 90000),
            (1, 5, None, 10), (3, 5, 3.0, None)]
    found = history.ratings_with_history(spark.createDataFrame(rows, SCHEMAS["ratings"])).collect()
    assert {(r[0], r[1], r[3]): tuple(r)[4:] for r in found} == {
        (1, 5, 7200): (0, None, 0, None), (1, 6, 7200): (0, None, 0, None), (1, 5, 7201): (2, 3.0, 1, 4.0),
        (2, 5, 90000): (0, None, 2, 2.5), (3, 5, None): (0, None, 0, None)}
    assert len(found) == 5


def test_two_surges_with_a_day_between(spark):
    """Thirty one-off users on each of days 100, 101 and 103 flood a film with one quiet rating a year later."""
    rows = [(d * 1000 + i, 7, 1.0, d * DAY + i) for d in (100, 101, 103) for i in range(30)]
    rows += [(1, 7, 5.0, 600 * DAY), (100_000, 8, 3.0, 5)]
    found = sorted(map(tuple, history.rating_surges(spark.createDataFrame(rows, SCHEMAS["ratings"])).collect()))
    day = lambda n: dt.date(1970, 1, 1) + dt.timedelta(n)
    assert found == [(7, day(100), day(101), 60, 59 / 60, 1.0, 5.0), (7, day(103), day(103), 30, 1.0, 1.0, 5.0)]


def test_one_profile_per_movie(spark):
    """Repeated links and unnamed tags don't multiply or break a record."""
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    found = profiles.movie_profiles(
        make("movies", [(1, "Kite (1999)", "Drama||Comedy|Drama"), (2, "No year", None)]),
        make("ratings", [(1, 1, 4.0, 1), (2, 1, None, 1), (3, 1, 3.0, 1), (3, 9, 3.0, 1)]),
        make("tags", [(1, 1, " Windy ", 1), (2, 1, "windy", 1), (2, 1, "art", 1), (2, 1, None, 1)]),
        make("links", [(1, 50, None), (1, 40, 3), (9, 1, 1)]),
        make("genome_scores", [(1, 1, 0.2), (1, 2, 0.9), (1, 3, 0.5)]),
        make("genome_tags", [(1, "slow"), (2, "sky"), (3, None), (2, "sky")])).collect()
    assert sorted(map(tuple, found)) == [
        (1, "Kite (1999)", 1999, ["Drama", "Comedy"], 40, 3, 2, 3.5, ["windy", "art"], ["sky", "slow"]),
        (2, "No year", None, [], None, None, 0, None, [], [])]


def test_profiles_replace_the_earlier_table(spark, sf_small, scratch):
    c = Catalog(spark, sf_small)
    for _ in range(2):
        table = profiles.run_movie_profiles(spark, sf_small, f"{scratch}/profiles")
    assert table.count() == c.movies.count()
    best = {}
    for r in sorted(tags.top_tags_per_movie(c.tags).collect(), key=lambda r: r["rank"]):
        best.setdefault(r["movieId"], []).append(r["tag"])
    assert all(r["top_tags"] == best.get(r["movieId"], []) for r in table.select("movieId", "top_tags").collect())
