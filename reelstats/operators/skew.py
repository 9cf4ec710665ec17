"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge or shuffled hash join sends every row of a key to one task, so a
blockbuster movie with a tenth of all ratings makes one task do a tenth of the
work.  :func:`salted_join` spreads the rows of such hot keys over ``salts``
tasks on the large side and copies the matching rows of the other side to
each of them.  The hot keys come from :func:`frequent_keys`, a bounded list
(at most ``1 / share`` keys), so nothing that grows with the data reaches the
driver or a broadcast.  :func:`lookup_join` picks between a broadcast of a
lookup table whose counted size is under a bound and the salted shuffle join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def frequent_keys(df: DataFrame, key: str, share: float = 0.01,
                  sample_fraction: float = 0.02, seed: int = 17) -> list:
    """Keys holding at least ``share`` of the rows of ``df``.

    Judged on a Bernoulli sample, in one job that returns at most
    ``ceil(1 / share) + 1`` rows: the sample total and the largest key counts.
    A key missed or added by the sample only changes how work is spread, never
    a join result.
    """
    limit = math.ceil(1 / share) + 1
    counts = (df.select(key)
              .sample(withReplacement=False, fraction=sample_fraction, seed=seed)
              .rollup(key)
              .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
              .orderBy(F.desc("n"))
              .limit(limit)
              .collect())
    total = next((r["n"] for r in counts if r["g"] == 1), 0)
    if total == 0:
        return []
    return [r[key] for r in counts
            if r["g"] == 0 and r[key] is not None and r["n"] >= share * total]


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                hot_keys: list | None = None, salts: int = 32) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key``, splitting hot keys.

    Rows of ``big`` whose key is in ``hot_keys`` get a salt from a hash of the
    row, so they spread over ``salts`` join tasks, and a task that runs again
    after a loss salts every row as before, whatever order it reads them in.
    Exact copies share a task; the rows of ``small`` with
    a hot key are repeated once per salt.  Other keys get salt 0 and join as
    usual.  ``how`` may be 'inner' or 'left' (``big`` is the left side).  The
    result is the same as ``big.join(small, key, how)``.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports how='inner' or how='left'")
    if not hot_keys:
        return big.join(small, key, how)
    hot = F.col(key).isin(list(hot_keys))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = big.withColumn(
        SALT, F.when(hot, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    small_salted = small.withColumn(
        SALT, F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(salts - 1)))
                         .otherwise(F.array(F.lit(0)))))
    return big_salted.join(small_salted, [key, SALT], how).drop(SALT)


def lookup_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                max_broadcast_rows: int = 1_000_000, salts: int = 32) -> DataFrame:
    """Join a large table to a lookup table on ``key``, choosing the plan by a size check.

    The lookup side is counted first.  Up to ``max_broadcast_rows`` rows it is
    broadcast, so the large side is neither shuffled nor exposed to key skew.
    Beyond that, the join shuffles both sides and the large side's hot keys
    (:func:`frequent_keys`) are salted (:func:`salted_join`).
    """
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), key, how)
    return salted_join(big, small, key, how, frequent_keys(big, key), salts)
