"""Results that must not depend on file splits, id ranges or CSV quoting."""

from __future__ import annotations

import pandas as pd
import pytest

from reelstats.plans import ratings, reports, tags
from reelstats.plans.batch import write_all_reports
from reelstats.sources.csv_sink import write_and_read_back
from reelstats.sources.tables import SCHEMAS, Catalog, read_csv_table
from tests.test_tags_genome_sketches import _norm


@pytest.fixture
def small_splits(spark):
    """Files are cut into splits of 64 KB while a test uses this."""
    def use():
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield use
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_sample_does_not_depend_on_splits(spark, sf_mid, small_splits):
    table = lambda: Catalog(spark, sf_mid).ratings
    before = sorted(map(str, ratings.sample_ratings(table()).collect()))
    small_splits()
    assert before and before == sorted(map(str, ratings.sample_ratings(table()).collect()))


def test_numeric_csv_is_read_in_parallel(spark, sf_mid, scratch, small_splits):
    stored = Catalog(spark, sf_mid).ratings
    stored.coalesce(1).write.option("header", True).csv(f"{scratch}/ratings")
    small_splits()
    read = read_csv_table(spark, f"{scratch}/ratings", "ratings")
    assert read.rdd.getNumPartitions() > 3
    assert read.exceptAll(stored).isEmpty() and read.count() == stored.count()


def test_lone_null_and_quoted_line_breaks_are_rows(spark, scratch):
    movies = spark.createDataFrame([(1, 'A "quoted"\nname, (2001)', None), (2, "B (2002)", None)], SCHEMAS["movies"])
    mean = write_and_read_back(spark, reports.avg_genres_per_movie(movies), f"{scratch}/mean")
    assert [r.avg_genre_count for r in mean.collect()] == [None]
    inside = 1_340_000_000   # in June 2012
    feed = spark.createDataFrame([(1, 1, 4.0, inside), (1, 2, 3.0, inside)], SCHEMAS["ratings"])
    movies.write.parquet(f"{scratch}/in/movies.parquet")
    feed.write.parquet(f"{scratch}/in/ratings.parquet")
    spark.createDataFrame([], SCHEMAS["tags"]).write.parquet(f"{scratch}/in/tags.parquet")
    counts = {r.report: r.row_count for r in write_all_reports(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert counts["question_2"] == 1 and counts["question_7"] == 2


def test_tags_are_normalized_once(spark, odd_dir):
    plan = tags.tag_frequency(Catalog(spark, odd_dir).tags)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_tag_trends_match_a_plain_count(spark, odd_dir):
    stored = pd.read_parquet(f"{odd_dir}/tags.parquet")
    stored = stored.assign(tag=stored.tag.map(_norm)).dropna(subset=["tag", "timestamp"])
    stored["year"] = pd.to_datetime(stored.timestamp, unit="s").dt.year
    plain = stored.groupby(["year", "tag"]).agg(n=("tag", "size"), users=("userId", "nunique"))
    got = tags.tag_trends_by_year(Catalog(spark, odd_dir).tags).collect()
    assert {(r.year, r.tag): (r.tag_count, r.user_count) for r in got} == {
        k: (n, users) for k, n, users in zip(plain.index, plain.n, plain.users)}
    assert sum(r.tag_share for r in got) == pytest.approx(len({r.year for r in got}))
