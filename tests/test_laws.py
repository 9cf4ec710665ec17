"""Laws that tie analyses to each other, checked on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.functions.columns import NO_GENRES
from reelstats.plans import catalog, ratings, relational, reports, scalars
from reelstats.sources.tables import Catalog


@pytest.fixture(scope="module")
def cat(spark, odd_dir):
    return Catalog(spark, odd_dir)


def test_counted_genres_are_the_vocabulary_without_the_placeholder(cat):
    counted = {r.genre for r in reports.movies_per_genre(cat.movies).collect()}
    vocab = {r.genre for r in reports.distinct_genres(cat.movies).collect()}
    assert counted == {g for g in vocab if NO_GENRES not in g}


def test_tagged_movie_count_equals_distinct_tagged_movies(cat):
    assert (reports.movies_tagged_count(cat.tags).first()[0]
            == relational.dedup_by_key(cat.tags).count())


def test_year_label_totals_equal_release_year_counts(cat):
    labels = {r.year_label[1:5]: r.total for r in relational.group_sum(cat.movies).collect()}
    years = {str(r.release_year): r.movie_count for r in reports.releases_per_year(cat.movies).collect()}
    assert labels == years


def test_exploded_rows_per_movie_equal_the_genre_count(cat):
    exploded = scalars.explode_array(cat.movies).groupBy("movieId").count()
    lengths = scalars.array_length(cat.movies).filter(F.col("genre_count").isNotNull())
    mismatch = lengths.join(exploded, "movieId", "left").filter(
        F.coalesce(F.col("count"), F.lit(0)) != F.col("genre_count"))
    assert mismatch.count() == 0
    outer_ids = {r.movieId for r in scalars.explode_array_outer(cat.movies).select("movieId").distinct().collect()}
    assert outer_ids == {r.movieId for r in cat.movies.select("movieId").collect()}


def test_counts_add_up_to_the_feed(cat):
    total = cat.ratings.count()
    assert relational.group_count(cat.ratings).agg(F.sum("rating_count")).first()[0] == total
    assert ratings.rating_histogram(cat.ratings).agg(F.sum("rating_count")).first()[0] == total
    sessions = ratings.rating_sessions(cat.ratings)
    assert sessions.agg(F.sum("rating_count")).first()[0] == total


def test_orphans_and_catalogued_counts_partition_the_feed(cat):
    orphan_rows = catalog.orphan_ratings(cat.ratings, cat.movies).agg(F.sum("rating_count")).first()[0] or 0
    inner_rows = relational.join_inner(cat.ratings, cat.movies).count()
    assert orphan_rows + inner_rows == cat.ratings.count()


def test_top_n_starts_with_the_largest_group(cat):
    first = relational.top_n_movies(cat.ratings).first()
    biggest = relational.group_count(cat.ratings).agg(F.max("rating_count")).first()[0]
    assert first.rating_count == biggest


def test_results_do_not_depend_on_shuffle_partitions(spark, cat):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [tuple(r) for r in reports.genres_by_rating(cat.ratings, cat.movies).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = [tuple(r) for r in reports.genres_by_rating(cat.ratings, cat.movies).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [x[0] for x in a] == [x[0] for x in b]
    assert all(abs(x[1] - y[1]) < 1e-12 for x, y in zip(a, b))
