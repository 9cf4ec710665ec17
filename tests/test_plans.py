"""Physical plans: pushdown, pruning, top-k, single scans and no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reelstats.plans import batch, catalog, history, ratings, relational, reports, sketches
from reelstats.sources.tables import Catalog


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def cat(spark, sf_small):
    return Catalog(spark, sf_small)


def test_date_bounds_reach_the_scan_and_top_k_is_used(cat):
    text = plan_text(reports.popular_movies_in_range(cat.ratings, cat.movies))
    assert "GreaterThanOrEqual(timestamp,1330905600)" in text
    assert "LessThanOrEqual(timestamp,1346025600)" in text
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<movieId:bigint,timestamp:bigint>" in text


def test_ratings_are_reduced_before_the_catalog_join(cat):
    text = plan_text(reports.genres_by_rating(cat.ratings, cat.movies))
    scans = re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)
    assert len(scans) == 2      # ratings once, movies once
    assert "ReadSchema: struct<movieId:bigint,rating:double>" in text
    join_at = text.index("HashJoin")
    assert "HashAggregate" in text[join_at:]   # an aggregate sits below the join


def test_top_combinations_use_top_k(cat):
    assert "TakeOrderedAndProject" in plan_text(reports.top_genre_combinations(cat.ratings, cat.movies))


def test_report_job_reads_ratings_once(cat):
    frames = batch.report_frames(cat)
    for frame in frames:
        assert "ratings.parquet" not in plan_text(frame)


@pytest.mark.parametrize("build", [
    lambda c: reports.genres_by_rating(c.ratings, c.movies),
    lambda c: reports.movies_tagged_count(c.tags),
    lambda c: relational.join_left(c.ratings, c.movies),
    lambda c: catalog.catalog_quality_report(c.movies, c.links, c.ratings),
    lambda c: ratings.user_activity(c.ratings, c.tags),
    lambda c: ratings.trending_movies_weekly(c.ratings),
    lambda c: sketches.approx_genre_users(c.ratings, c.movies),
], ids=["genres_by_rating", "movies_tagged_count", "join_left", "catalog_quality_report",
        "user_activity", "trending_movies_weekly", "approx_genre_users"])
def test_no_python_evaluation(cat, build):
    text = plan_text(build(cat))
    assert not any(node in text for node in PYTHON_NODES)


def test_top_k_per_group_limits_before_the_shuffle(cat):
    text = plan_text(ratings.trending_movies_weekly(cat.ratings))
    first_limit = text.index("WindowGroupLimit")
    assert "Exchange" in text[first_limit:text.index("Scan parquet")]


def test_weekly_windows_get_more_tasks_for_more_ratings(cat, monkeypatch):
    monkeypatch.setattr(ratings, "WINDOW_TASK_ROWS", 10**9)
    few = ratings.trending_movies_weekly(cat.ratings)
    monkeypatch.setattr(ratings, "WINDOW_TASK_ROWS", cat.ratings.count() // 50)
    many = ratings.trending_movies_weekly(cat.ratings)
    assert "hashpartitioning(movieId" in plan_text(many) and ", 51)" in plan_text(many) and ", 51)" not in plan_text(few)
    assert few.exceptAll(many).count() == 0 == many.exceptAll(few).count()


def test_hot_keys_are_salted(spark):
    from pyspark.sql import functions as F
    big = spark.range(20000).select((F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id"))).alias("movieId"),
                                    F.col("id").alias("userId"))
    small = spark.range(20000).select(F.col("id").alias("movieId"), F.lit("g").alias("genres"))
    from reelstats.operators.skew import frequent_keys, salted_join
    hot = frequent_keys(big, "movieId", share=0.05)
    assert hot == [7]
    text = plan_text(salted_join(big, small, "movieId", "inner", hot))
    assert "pmod(xxhash64(movieId" in text and "explode(CASE WHEN (movieId" in text


def test_copies_of_a_hot_key_spread_over_salts(spark):
    from pyspark.sql import functions as F
    from reelstats.operators.skew import SALT, salted_join
    big = spark.range(6000).select(F.lit(7).cast("long").alias("movieId"), F.lit(1).cast("long").alias("userId"))
    small = spark.createDataFrame([(7, "g")], "movieId long, genres string")
    salted = salted_join(big, small, "movieId", "inner", [7], salts=8)
    assert salted.count() == 6000
    spread = (big.withColumn(SALT, F.pmod(F.xxhash64("movieId", "userId", F.monotonically_increasing_id()), F.lit(8)))
              .groupBy(SALT).count().collect())
    assert len(spread) == 8 and max(r["count"] for r in spread) < 6000 / 4


@pytest.fixture(scope="module")
def even_feed(spark):
    """Made-up ratings in which no user and no movie stands out."""
    return spark.range(200_000).selectExpr("id % 1000 AS userId", "id % 997 AS movieId", "double(id % 5 + 1) AS rating", "id AS timestamp")


def test_sessions_shuffle_the_feed_once(even_feed):
    initial = plan_text(ratings.rating_sessions(even_feed))
    assert len(re.findall(r"^\(\d+\) Exchange", initial, re.M)) == 1


def test_ratings_are_shuffled_once_for_each_record_before_them(even_feed):
    initial = plan_text(history.ratings_with_history(even_feed))
    assert len(re.findall(r"^\(\d+\) Exchange", initial, re.M)) == 2
