"""Top-k per group and global top-n with a deterministic tie order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.sources.workspace import shared_root


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with their rank.

    ``order`` must end in a unique tie-breaker for the ranks to be
    deterministic.  Spark plans the filter on ``row_number`` as a partial
    per-partition limit before the shuffle (``WindowGroupLimit``), so a large
    group sends only its local top k rows to the ranking task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= F.lit(k)))


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` (planned as a top-k, not a full sort)."""
    if n < 0:
        raise ValueError("n must not be negative")
    return df.orderBy(*order).limit(n)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with each row's place from 1 in ``order``, without sorting all rows in one task.

    Rows are dealt into ranges of ``order`` and numbered within their range; the
    sizes of the ranges before, one number per partition, are added.  ``order``
    must end in a unique tie-breaker.  The dealt rows are checkpointed, because a
    range computed again could get other borders.
    """
    spark = df.sparkSession
    shared_root(spark)   # makes sure a checkpoint folder is set
    dealt = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before, starts = 0, []
    for r in dealt.groupBy("_range").count().orderBy("_range").collect():
        starts.append((r["_range"], before))
        before += r["count"]
    offsets = F.broadcast(spark.createDataFrame(starts, "_range int, _before long"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (dealt.withColumn(rank_col, place).join(offsets, "_range")
            .withColumn(rank_col, F.col(rank_col) + F.col("_before")).drop("_range", "_before"))
