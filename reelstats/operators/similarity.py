"""Exact top-k cosine similarity between sparse vectors, computed in blocks.

Every vector is compared with every other one, as exact top-k requires, but
never as a row per pair.  Vectors are hashed into blocks of at most about
``block_rows``; each pair of blocks is one group of an ``applyInPandas`` step
that multiplies the two blocks as dense NumPy matrices and keeps, for each
vector, only its best ``k`` partners.  A vector thus yields at most ``k``
candidates per block, and a final ranking over those candidates gives its
exact top k.  Group sizes are bounded by ``2 * block_rows`` vectors whatever
the input size.  Every vector is sent once for each block, so large blocks
keep the shuffle small.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.ranking import top_k_per_group

#: Rows whose similarities to a whole block are held at once.
STRIP_ROWS = 512

_CANDIDATES = "key long, other long, similarity double"

# Ship this module's functions with the tasks that run them, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _dense(entries, columns):
    """Row-normalized dense matrix of sparse (index array, value array) rows."""
    mat = np.zeros((len(entries), len(columns)))
    for i, (idx, val) in enumerate(entries):
        if len(idx):
            mat[i, np.searchsorted(columns, np.asarray(idx))] = np.asarray(val, dtype=float)
    norms = np.linalg.norm(mat, axis=1)
    nz = norms > 0
    mat[nz] /= norms[nz][:, None]
    return mat


def _best(rows, others, keys, other_keys, k, same):
    """For each row its ``k`` most similar others (similarity desc, key asc); ``same``: both are one block.

    The similarities are held for a strip of rows at a time.
    """
    found = []
    for start in range(0, len(rows) if len(others) else 0, STRIP_ROWS):
        sim = rows[start:start + STRIP_ROWS] @ others.T
        if same:
            sim[np.arange(len(sim)), start + np.arange(len(sim))] = -np.inf
        least = np.partition(sim, -k, axis=1)[:, -k] if sim.shape[1] > k else np.full(len(sim), -np.inf)
        row, col = np.nonzero((sim >= least[:, None]) & np.isfinite(sim))
        order = np.lexsort((other_keys[col], -sim[row, col], row))
        row, col = row[order], col[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, col = row[kept], col[kept]
        found.append(pd.DataFrame({"key": keys[start + row], "other": other_keys[col], "similarity": np.clip(sim[row, col], 0.0, 1.0)}))
    return found


def _block_pair(k):
    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b = int(pdf["pa"].iloc[0]), int(pdf["pb"].iloc[0])
        left = pdf[pdf["block"] == a]
        right = left if a == b else pdf[pdf["block"] == b]
        cols = np.unique(np.concatenate([np.asarray(x) for x in pdf["idx"]] + [np.zeros(0)]))
        lm = _dense(list(zip(left["idx"], left["val"])), cols)
        rm = lm if a == b else _dense(list(zip(right["idx"], right["val"])), cols)
        lkeys, rkeys = left["key"].to_numpy(), right["key"].to_numpy()
        found = _best(lm, rm, lkeys, rkeys, k, a == b)
        if a != b:
            found += _best(rm, lm, rkeys, lkeys, k, False)
        return pd.concat(found) if found else pd.DataFrame({"key": [], "other": [], "similarity": []})
    return compare


def cosine_top_k(entries: DataFrame, key: str, index: str, value: str, k: int = 10,
                 block_rows: int = 8192) -> DataFrame:
    """For every key, the ``k`` other keys with the most similar vectors.

    ``entries`` holds one row per non-zero coordinate: (key, index, value).
    Missing coordinates are 0; a pair involving an all-zero vector has
    similarity 0.  Ranks break ties by the other key ascending.  Returns
    (key, rank, other, similarity).
    """
    vectors = (entries.groupBy(key)
               .agg(F.sort_array(F.collect_list(F.struct(F.col(index).alias("i"),
                                                          F.col(value).alias("v")))).alias("e"))
               .select(F.col(key).alias("key"), F.col("e.i").alias("idx"),
                       F.col("e.v").cast("array<double>").alias("val")))
    n = vectors.count()
    # A small table gets smaller blocks, so that several tasks share the work.
    blocks = max(1, math.ceil(n / max(block_rows, 1)), min(6, math.ceil(4 * n / max(block_rows, 1))))
    with_block = vectors.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"))
    paired = (with_block
              .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .withColumn("pa", F.least("block", "other_block"))
              .withColumn("pb", F.greatest("block", "other_block"))
              .drop("other_block"))
    candidates = paired.groupBy("pa", "pb").applyInPandas(_block_pair(k), _CANDIDATES)
    ranked = top_k_per_group(candidates, ["key"], [F.desc("similarity"), F.asc("other")], k)
    return ranked.select(F.col("key").alias(key), "rank", "other", "similarity")
