"""Outside lists of film names, typed with errors, matched to the catalog."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import release_year
from reelstats.operators.skew import lookup_join


def film_name(title: Column | str = "title") -> Column:
    """A title as people type it: 'Harbor, The (1995)' gives 'the harbor'."""
    name = F.trim(F.substring_index(F.col(title) if isinstance(title, str) else title, "(", 1))
    return F.lower(F.regexp_replace(name, r"(?s)^(.*), (The|A)\z", "$2 $1"))


def _shortened(name: str) -> Column:
    """Hashes of a name and of every text that is left when one of its characters is taken out.

    Two names that differ by one missing, added or wrong character share at least one.
    """
    cut = lambda i: F.xxhash64(F.concat(F.substring(F.col(name), F.lit(1), i - 1), F.substring(F.col(name), i + 1, F.char_length(name))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)),
                                     F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1))), cut)))


#: Names, typed and known, for each task that compares their shortened forms.
NAMES_PER_TASK = 20_000


def close_names(typed: DataFrame, movies: DataFrame) -> DataFrame:
    """(year, asked, name, movieId, errors): typed names and names of movies that differ by one character at most.

    A name has many shortened forms, so these are dealt to more tasks the more
    names there are.
    """
    tasks = max(typed.sparkSession.sparkContext.defaultParallelism, math.ceil((typed.count() + movies.count()) / NAMES_PER_TASK))
    forms = lambda names, name: names.withColumn("form", F.explode(_shortened(name))).repartition(tasks, "year", "form")
    known = (movies.select("movieId", film_name().alias("name"), release_year().alias("year"))
             .where("year is not null and name <> ''").groupBy("year", "name").agg(F.min("movieId").alias("movieId")))
    asked = (typed.select("year", F.lower("typed_name").alias("asked")).where("year is not null and asked is not null")
             .distinct())
    return (forms(asked, "asked").join(forms(known, "name"), ["year", "form"]).drop("form")
            .withColumn("errors", F.levenshtein("asked", "name", 1)).where("errors >= 0"))


def match_titles(typed: DataFrame, movies: DataFrame) -> DataFrame:
    """``typed`` (``typed_name``, ``year``, any other columns) with the ``movieId`` that it means, or null.

    Years must be equal, and names may differ by one character that is missing,
    added or wrong.  The closest name wins, then the smallest movieId.  Letter
    case does not count.  Every distinct name is compared once, however often it
    is typed, and only with names that share a shortened form.
    """
    entry = lambda name: F.concat_ws(":", "year", name)
    best = (close_names(typed, movies).groupBy(entry("asked").alias("_entry"))
            .agg(F.min_by("movieId", F.struct("errors", "movieId")).alias("movieId")).checkpoint(eager=True))
    rows = typed.withColumn("_entry", F.when(F.col("year").isNotNull(), entry(F.lower("typed_name"))))
    return lookup_join(rows, best, "_entry", "left").select(*typed.columns, "movieId")
