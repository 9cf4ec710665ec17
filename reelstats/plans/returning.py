"""Which new users will come back, judged by their first week of ratings."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import SECONDS_PER_DAY, midnight_epoch
from reelstats.operators.skew import lookup_join
from reelstats.sources.tables import Catalog
from reelstats.sources.workspace import shared_root

WEEK, YEAR = 7 * SECONDS_PER_DAY, 365 * SECONDS_PER_DAY
FEATURES = ["n_rows", "span", "n_days", "mean_rating"]


def first_weeks(ratings: DataFrame) -> DataFrame:
    """Per user: ``start`` (first rating), what the first week holds, and ``returned``.

    A user has returned with a rating after the first week and within a year of
    the start.  ``n_rows`` counts the week's ratings, ``span`` is the time from
    the first to the last of them, ``n_days`` the number of 24-hour periods with one.
    """
    starts = ratings.groupBy("userId").agg(F.min("timestamp").alias("start")).checkpoint(eager=True)
    since = F.col("timestamp") - F.col("start")
    rows = (lookup_join(ratings.select("userId", "timestamp", "rating"), starts, "userId").withColumn("since", since)
            .where(F.col("since") < YEAR).withColumn("early", F.col("since") < WEEK))
    early = lambda c: F.when(F.col("early"), c)
    days = [F.max(early(F.floor(F.col("since") / SECONDS_PER_DAY) == d).cast("int")) for d in range(7)]
    return rows.groupBy("userId", "start").agg(
        F.count_if("early").cast("double").alias("n_rows"), F.max(early(F.col("since"))).cast("double").alias("span"),
        sum(days[1:], days[0]).cast("double").alias("n_days"),
        F.coalesce(F.avg(early(F.col("rating"))), F.lit(0.0)).alias("mean_rating"), F.bool_or(~F.col("early")).alias("returned"))


def predict_returning_users(ratings: DataFrame, since: str = "01/01/2017") -> DataFrame:
    """``userId``, ``returned`` and the predicted ``probability`` for users who started at ``since`` or later.

    A random forest learns from the users whose first year was over by then, so
    nothing after that date informs it.  Users whose first year has not passed
    yet are left out.  Without anyone to learn from, every probability is 0.5.
    """
    shared_root(ratings.sparkSession)   # makes sure a checkpoint folder is set
    cutoff = midnight_epoch(since)
    weeks = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(first_weeks(ratings)).checkpoint(eager=True)
    last = ratings.agg(F.max("timestamp")).first()[0] or 0
    asked = weeks.where((F.col("start") >= cutoff) & (F.col("start") + YEAR <= last))
    known = weeks.where(F.col("start") + YEAR <= cutoff).select("features", F.col("returned").cast("double").alias("label"))
    outcomes = {r["label"] for r in known.select("label").distinct().collect()}
    if len(outcomes) < 2:
        return asked.select("userId", "returned", F.lit(outcomes.pop() if outcomes else 0.5).alias("probability"))
    model = RandomForestClassifier(numTrees=30, maxDepth=7, minInstancesPerNode=10, seed=7).fit(known)
    return model.transform(asked).select("userId", "returned", vector_to_array("probability")[1].alias("probability"))


def run_predict_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_returning_users(Catalog(spark, data_dir).ratings)
