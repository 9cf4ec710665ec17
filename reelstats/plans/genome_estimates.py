"""Estimated tag genomes for movies that have none, from their genres and the tags users gave them."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import normalize_tag
from reelstats.operators.skew import lookup_join
from reelstats.plans.shared import clean_movie_genres
from reelstats.sources.tables import Catalog
from reelstats.sources.workspace import run_folder, shared_root

# Ship this module's functions with the tasks that run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Genres that the estimate looks at, the most frequent ones first.
MAX_GENRES = 200
#: Movies' worth of evidence against any effect of a genre.
SHRINKAGE = 5.0
#: Movies whose estimates a task holds at once.
BLOCK_MOVIES = 500


class GenomeModel:
    """For every tag a mean relevance and what each genre adds to it; ``applied`` is added where users gave the tag."""

    def __init__(self, tags: list[int], genres: list[str], level: np.ndarray, effects: np.ndarray, applied: float = 0.0):
        self.tags, self.genres, self.level, self.effects, self.applied = np.array(tags, dtype=np.int64), genres, level, effects, applied

    def estimate(self, known: DataFrame) -> DataFrame:
        """(movieId, tagId, estimate) for every movie in ``known`` (movieId, genres, given) and every tag."""
        model = self

        def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            genre_at = {g: i for i, g in enumerate(model.genres)}
            tag_at = {t: i for i, t in enumerate(model.tags.tolist())}
            for batch in batches:
                for start in range(0, len(batch), BLOCK_MOVIES):
                    block = batch.iloc[start:start + BLOCK_MOVIES]
                    has = np.zeros((len(block), len(model.genres)))
                    given = np.zeros((len(block), len(model.tags)))
                    for i, (genres, tags) in enumerate(zip(block.genres, block.given)):
                        has[i, [genre_at[g] for g in genres if g in genre_at]] = 1
                        given[i, [tag_at[t] for t in tags if t in tag_at]] = model.applied
                    estimate = np.clip(model.level + has @ model.effects + given, 0, 1)
                    yield pd.DataFrame({"movieId": np.repeat(block.movieId.to_numpy(), len(model.tags)),
                                        "tagId": np.tile(model.tags, len(block)), "estimate": estimate.ravel()})

        return known.mapInPandas(run, "movieId long, tagId long, estimate double")


def known_of_movies(movies: DataFrame, tags: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """(movieId, genres, given): a movie's genres and the genome tags that users gave it, in any spelling."""
    names = genome_tags.select("tagId", normalize_tag("tag").alias("name")).where("name is not null").checkpoint(eager=True)
    used = tags.select("movieId", "tag").distinct().select("movieId", normalize_tag("tag").alias("name"))
    given = lookup_join(used, names, "name").groupBy("movieId").agg(F.collect_set("tagId").alias("given"))
    genres = clean_movie_genres(movies).groupBy("movieId").agg(F.collect_set("genre").alias("genres"))
    nothing = lambda name, kind: F.coalesce(name, F.array().cast(f"array<{kind}>")).alias(name)
    return (movies.select("movieId").distinct().join(genres, "movieId", "left").join(given, "movieId", "left")
            .select("movieId", nothing("genres", "string"), nothing("given", "bigint")))


def learn_genome(known: DataFrame, scores: DataFrame, genome_tags: DataFrame) -> GenomeModel:
    """Fit the effect of genres on every tag's relevance by ridge regression.

    Spark adds up how often genres meet and the relevance per genre and tag; the
    driver solves one small system of genres by genres for all tags.
    """
    movies = lookup_join(known, scores.select("movieId").distinct(), "movieId").checkpoint(eager=True)
    n = movies.count()
    tags = [r["tagId"] for r in genome_tags.select("tagId").distinct().orderBy("tagId").collect()]
    each = movies.select("movieId", F.explode("genres").alias("genre"))
    frequent = each.groupBy("genre").count().orderBy(F.desc("count"), "genre").limit(MAX_GENRES).collect()
    genres = [r["genre"] for r in frequent]
    genre_at, tag_at = {g: i for i, g in enumerate(genres)}, {t: i for i, t in enumerate(tags)}
    total, rows = np.zeros(len(tags)), np.zeros(len(tags))
    for r in scores.groupBy("tagId").agg(F.sum("relevance").alias("s"), F.count("relevance").alias("n")).where("n > 0").collect():
        if r["tagId"] in tag_at:
            total[tag_at[r["tagId"]]], rows[tag_at[r["tagId"]]] = r["s"], r["n"]
    overall = total.sum() / rows.sum() if rows.sum() else 0.5
    level = np.where(rows > 0, total / np.maximum(rows, 1), overall)
    if not genres:
        return GenomeModel(tags, genres, level, np.zeros((0, len(tags))))
    each = each.where(F.col("genre").isin(genres))
    both = np.zeros((len(genres), len(genres)))
    for r in each.join(each.withColumnRenamed("genre", "other"), "movieId").groupBy("genre", "other").count().collect():
        both[genre_at[r["genre"]], genre_at[r["other"]]] = r["count"]
    above = np.zeros((len(genres), len(tags)))
    for r in (scores.join(each, "movieId").groupBy("genre", "tagId")
              .agg(F.sum("relevance").alias("s"), F.count("relevance").alias("n")).where("n > 0").collect()):
        if r["tagId"] in tag_at:
            k = tag_at[r["tagId"]]
            above[genre_at[r["genre"]], k] = r["s"] - level[k] * r["n"]
    share = np.diag(both) / n
    effects = np.linalg.solve(both - n * np.outer(share, share) + SHRINKAGE * np.eye(len(genres)), above)
    model = GenomeModel(tags, genres, level - share @ effects, effects)
    given = movies.where(F.size("given") > 0)
    left = (model.estimate(given).join(given.select("movieId", F.explode("given").alias("tagId")), ["movieId", "tagId"])
            .join(scores, ["movieId", "tagId"]).agg(F.sum(F.col("relevance") - F.col("estimate")).alias("s"), F.count("relevance").alias("n")).first())
    model.applied = (left["s"] or 0.0) / (left["n"] + SHRINKAGE)
    return model


def extend_tag_genome(catalog: Catalog, folder: str, test_every: int = 5) -> DataFrame:
    """Write estimates for all catalog movies without genome scores into ``folder``, in place of earlier ones.

    Scored movies whose id is a multiple of ``test_every`` teach nothing and are
    estimated too, to show how good the estimates are.  Returns ``movieId``,
    ``tagId``, ``relevance`` (as stored, null if there is none) and ``estimate`` for both.
    """
    shared_root(catalog.spark)   # makes sure a checkpoint folder is set
    known = known_of_movies(catalog.movies, catalog.tags, catalog.genome_tags).checkpoint(eager=True)
    scores = catalog.genome_scores.groupBy("movieId", "tagId").agg(F.max("relevance").alias("relevance"))
    scored = catalog.genome_scores.select("movieId", F.lit(True).alias("scored")).distinct()
    known = lookup_join(known, scored, "movieId", "left").checkpoint(eager=True)
    is_test = F.col("movieId") % test_every == 0
    model = learn_genome(known.where("scored").where(~is_test).drop("scored"), scores.where(~is_test), catalog.genome_tags)
    model.estimate(known.where("scored is null").drop("scored")).write.mode("overwrite").parquet(folder)
    new = catalog.spark.read.schema("movieId long, tagId long, estimate double").parquet(folder)
    tested = model.estimate(known.where("scored").where(is_test).drop("scored")).join(scores.where(is_test), ["movieId", "tagId"], "left")
    columns = ["movieId", "tagId", "relevance", "estimate"]
    return new.withColumn("relevance", F.lit(None).cast("double")).select(columns).unionByName(tested.select(columns))


def run_extend_tag_genome(spark: SparkSession, data_dir: str) -> DataFrame:
    return extend_tag_genome(Catalog(spark, data_dir), run_folder(spark, "genome_estimates"))
