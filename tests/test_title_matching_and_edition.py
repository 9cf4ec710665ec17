"""Mistyped film names and the public edition, on made-up rows and against SQL."""

from __future__ import annotations

import pytest

from reelstats.plans import edition, title_matching
from reelstats.plans.title_matching import match_titles
from reelstats.sources.tables import SCHEMAS, Catalog
from tests.compare import assert_same_rows, duckdb_result


def test_one_wrong_missing_or_added_character(spark):
    movies = spark.createDataFrame([
        (5, "Harbor, The (1995)", None), (3, "The Harbor (1995)", None), (6, "The Harbor (1996)", None), (7, "Élan 中 (2001)", None),
        (8, "No Year", None), (9, "A (2001)", None)], SCHEMAS["movies"])
    typed = [("the harbor", 1995, 3), ("THE HARBOR", 1996, 6), ("the habor", 1995, 3), ("the harbour", 1995, 3), ("the harbxr", 1995, 3),
             ("he harbor", 1995, 3), ("the harbor!", 1995, 3), ("the habour", 1995, None), ("the harbor", 1997, None), ("the harbor", None, None),
             (None, 1995, None), ("", 1995, None), ("elan 中", 2001, 7), ("élan 中", 2001, 7), ("no year", None, None), ("the harbor", 1995, 3)]
    rows = spark.createDataFrame([(i, name, year) for i, (name, year, _) in enumerate(typed)], "record_id long, typed_name string, year int")
    found = match_titles(rows, movies)
    assert found.columns == ["record_id", "typed_name", "year", "movieId"]
    assert {r["record_id"]: r["movieId"] for r in found.collect()} == {i: movie for i, (_, _, movie) in enumerate(typed)}


def test_more_names_are_compared_by_more_tasks(spark, monkeypatch):
    movies = spark.range(300).selectExpr("id AS movieId", "concat('Film number ', id, ' (1995)') AS title", "'Drama' AS genres")
    typed = spark.range(300).selectExpr("concat('film numbr ', id) AS typed_name", "1995 AS year")
    monkeypatch.setattr(title_matching, "NAMES_PER_TASK", 10)
    pairs = title_matching.close_names(typed, movies)
    assert pairs._jdf.queryExecution().executedPlan().toString().count(", 60), REPARTITION_BY_NUM") == 2
    assert pairs.where("errors = 1").select("asked").distinct().count() == 300


@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_edition_counts_match_sql(spark, scale, request):
    folder = request.getfixturevalue(scale)
    expected = duckdb_result(folder, edition.PUBLIC_EDITION_SQL)
    assert expected.row_count.min() > 0
    assert_same_rows(edition.run_publish_public_edition(spark, folder), expected)


def test_edition_hides_users_and_keeps_all_else(spark, sf_mid, scratch):
    c = Catalog(spark, sf_mid)
    for _ in range(2):   # the second edition replaces the first
        edition.publish_edition(c, scratch, min_movies=30)
    e = Catalog(spark, scratch, "csv")
    old = edition.latest_ratings(c.ratings).join(c.movies.select("movieId").distinct(), "movieId").toPandas()
    old = old[old.groupby("userId").movieId.transform("size") >= 30]
    new = e.ratings.toPandas()
    profile = lambda df: {u: tuple(sorted(zip(g.movieId, g.rating, g.timestamp))) for u, g in df.groupby("userId")}
    before, after = profile(old), profile(new)
    assert sorted(before.values()) == sorted(after.values())
    assert set(after) == set(range(1, len(before) + 1))
    by_rows = {rows: u for u, rows in before.items()}
    pairs = sorted((by_rows[rows], u) for u, rows in after.items())
    assert [u for _, u in pairs] != sorted(u for _, u in pairs)   # not in the order of the old ids
    ids = dict(pairs)
    tags = c.tags.where("tag <> ''").distinct().join(c.movies.select("movieId").distinct(), "movieId").toPandas()
    expected = {(ids[t.userId], t.movieId, t.tag, t.timestamp) for t in tags.itertuples() if t.userId in ids}
    assert {(t.userId, t.movieId, t.tag, t.timestamp) for t in e.tags.toPandas().itertuples()} == expected


def test_edition_is_dealt_without_reading_the_ratings_twice(spark, sf_small):
    """Borders of ranges would cost one more pass over all rows."""
    plan = edition.public_tables(Catalog(spark, sf_small))["ratings"]._jdf.queryExecution().toString()
    assert "rangepartitioning" not in plan and "hashpartitioning(userId" in plan
