"""Returning users and estimated tag genomes: made-up rows, and held-out accuracy on the tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from reelstats.plans import genome_estimates, returning
from reelstats.sources.tables import Catalog

DAY = 86400


@pytest.fixture(scope="module")
def sf_large() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1")


def test_first_week_and_return_borders(spark):
    rows = [(1, 1, 4.0, 100), (1, 1, 4.0, 100), (1, 2, None, 100 + 7 * DAY - 1), (1, 3, 1.0, 100 + 365 * DAY),
            (2, 1, None, 50), (2, 2, 5.0, 50 + 7 * DAY), (3, 1, 2.0, 0), (3, 1, 3.0, 365 * DAY - 1)]
    weeks = returning.first_weeks(spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long"))
    assert sorted(map(tuple, weeks.collect())) == [
        (1, 100, 3.0, 7.0 * DAY - 1, 2.0, 4.0, False), (2, 50, 1.0, 0.0, 1.0, 0.0, True), (3, 0, 1.0, 0.0, 1.0, 2.0, True)]


def test_without_anyone_to_learn_from(spark):
    start = returning.midnight_epoch("01/01/2017")
    rows = [(1, 1, 4.0, start), (2, 1, 4.0, start + 365 * DAY), (1, 1, 4.0, start + 8 * DAY)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    assert list(map(tuple, returning.predict_returning_users(ratings).collect())) == [(1, True, 0.5)]
    assert returning.predict_returning_users(ratings.limit(0)).count() == 0


def test_estimated_genomes(spark, sf_large, scratch):
    c = Catalog(spark, sf_large)
    found = genome_estimates.extend_tag_genome(c, scratch).toPandas()
    assert found.estimate.between(0, 1).all() and not found.duplicated(["movieId", "tagId"]).any()
    scores = c.genome_scores.toPandas()
    movies = set(c.movies.toPandas().movieId)
    learned = {m for m in set(scores.movieId) & movies if m % 5}
    assert set(found.movieId) == movies - learned
    assert len(found) == found.movieId.nunique() * c.genome_tags.count()
    means = scores[scores.movieId.isin(learned)].groupby("tagId").relevance.mean()
    tested = found.dropna(subset="relevance")
    assert set(tested.movieId) == {m for m in set(scores.movieId) & movies if m % 5 == 0}
    rmse = lambda guess: np.sqrt(((tested.relevance - guess) ** 2).mean())
    assert rmse(tested.estimate) <= 0.93 * rmse(tested.tagId.map(means))
    assert set(spark.read.parquet(scratch).toPandas().movieId) == movies - set(scores.movieId)


def test_genomes_of_movies_without_genres_or_scores(spark, odd_dir, scratch):
    class Unscored(Catalog):
        """The odd tables without any genome score."""

        @property
        def genome_scores(self):
            return self.table("genome_scores").limit(0)

    assert genome_estimates.run_extend_tag_genome(spark, odd_dir).where("estimate is null").count() == 0
    found = genome_estimates.extend_tag_genome(Unscored(spark, odd_dir), scratch)
    assert found.where("estimate <> 0.5 or relevance is not null").count() == 0 and found.count() > 0
