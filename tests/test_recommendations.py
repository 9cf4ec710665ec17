"""Movies liked together against SQL and by hand, and the quality of recommendations on held-out ratings."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.operators import cooccurrence
from reelstats.operators.ranking import global_rank
from reelstats.plans import recommendations
from reelstats.plans.ratings import latest_ratings
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("scale", ["sf_mid", "odd_dir"])
def test_movies_liked_together_match_sql(spark, scale, request):
    folder = request.getfixturevalue(scale)
    expected = duckdb_result(folder, recommendations.MOVIES_LIKED_TOGETHER_SQL)
    assert len(expected) > 0
    assert_same_rows(recommendations.run_movies_liked_together(spark, folder), expected)


def test_pairs_of_long_and_short_lists(spark, monkeypatch):
    """One group holds half of all items, so its list is cut into slices."""
    monkeypatch.setattr(cooccurrence, "SLICE_ITEMS", 7)
    monkeypatch.setattr(cooccurrence, "MAX_PAIRS", 50)
    rng = np.random.default_rng(3)
    groups = {0: set(range(0, 120, 2)), 1: {5}, 2: set()} | {g: set(rng.integers(0, 120, 9).tolist()) for g in range(3, 40)}
    count = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    rows = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g long, i long").repartition(3)
    assert {(r["a"], r["b"]): r["n"] for r in cooccurrence.shared_counts(rows, "g", "i").collect()} == count


@pytest.mark.parametrize("small", ["true", "false"])
def test_ranks_over_few_and_many_partitions(spark, small):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", small)
    rows = spark.range(5000).select("id", (F.col("id") % 7).alias("score"))
    ranked = global_rank(rows, [F.desc("score"), F.asc("id")])
    got = [r["id"] for r in sorted(ranked.collect(), key=lambda r: r["rank"])]
    assert got == sorted(range(5000), key=lambda i: (-(i % 7), i)) and ranked.agg(F.max("rank")).first()[0] == 5000
    assert global_rank(rows.limit(0), [F.asc("id")]).count() == 0
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_short_catalogs_and_users_who_rated_everything(spark):
    ratings = [(1, m, 5.0, 0) for m in range(12)] + [(2, 0, 3.0, 0), (3, 99, 4.0, 0)]
    train = spark.createDataFrame(ratings, "userId long, movieId long, rating double, timestamp long")
    movies = spark.createDataFrame([(m,) for m in range(12)], "movieId long")
    found = recommendations.recommend_movies(train, movies).groupBy("userId").agg(
        F.sort_array(F.collect_list(F.struct("rank", "movieId"))).alias("own")).collect()
    assert {r["userId"]: [(x["rank"], x["movieId"]) for x in r["own"]] for r in found} == {
        2: [(i, i) for i in range(1, 11)], 3: [(i, i) for i in range(1, 11)]}  # movie 0 has the lowest mean


def test_only_frequent_pairs_leave_their_task(spark, monkeypatch):
    """Every group holds item 1000, which is the last in all lists and so has no pairs of its own to count."""
    monkeypatch.setattr(cooccurrence, "SLICE_ITEMS", 5)
    rng = np.random.default_rng(5)
    groups = {g: {1000, *rng.integers(0, 30, 6).tolist()} for g in range(60)}
    count = Counter(pair for items in groups.values() for pair in combinations(sorted(items), 2))
    rows = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "g long, i long")
    got = {(r["a"], r["b"]): r["n"] for r in cooccurrence.shared_counts(rows, "g", "i", 4).collect()}
    assert got == {pair: n for pair, n in count.items() if n >= 4} and len(got) < len(count)
