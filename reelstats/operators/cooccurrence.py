"""Counting how many groups hold two items together.

All pairs of an item with the items after it are counted by one task, which gets
from every group that holds the item the part of its list from there on.  Only
finished counts leave the task, and only those that are large enough, never one
row per group and pair.  Rare items come first in the lists, so an item that very
many groups hold has few items after it, and no task gets the work of a popular
item alone.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.ranking import global_rank
from reelstats.operators.skew import lookup_join

# Ship this module's functions with the tasks that run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Items whose pairs one task counts, at most on average.
SLICE_ITEMS = 512
#: Pairs put together at once, and about how many occurrences of pairs a task counts in all.
MAX_PAIRS = 1 << 22


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs and their counts, each pair once."""
    if len(parts) == 1:
        return parts[0]
    pairs, times = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    return pairs[first], np.add.reduceat(times[order], first)


def _count_pairs(slices: int, least: int):
    """A task that counts the pairs of its slices; a pair is one number, the first item in its upper half."""
    def pairs_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        lists = batch.column("items")
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        flat = lists.flatten().to_numpy().astype(np.int64)
        ends = np.repeat(np.cumsum(sizes), sizes)
        own = np.flatnonzero(flat % slices == np.repeat(batch.column("slice").to_numpy(), sizes))
        after = ends[own] - own - 1  # items later in the same list
        total = np.cumsum(after)
        first = 0
        while first < len(own):
            last = max(first + 1, int(np.searchsorted(total, total[first] - after[first] + MAX_PAIRS, side="right")))
            n, left = after[first:last], own[first:last]
            right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(left + 1, n)
            yield np.repeat(flat[left] << 32, n) | flat[right]
            first = last

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, merged = [], [], 0
        for batch in batches:
            for pairs in pairs_of(batch):
                waiting.append(pairs)
                if sum(map(len, waiting)) >= MAX_PAIRS:
                    held.append(np.unique(np.concatenate(waiting), return_counts=True))
                    waiting = []
                    if sum(len(p) for p, _ in held) > 2 * merged + 4 * MAX_PAIRS:
                        held = [_summed(held)]
                        merged = len(held[0][0])
        if waiting:
            held.append(np.unique(np.concatenate(waiting), return_counts=True))
        if held:
            pairs, times = _summed(held)
            pairs, times = pairs[times >= least], times[times >= least]
            for i in range(0, len(pairs), 100_000):
                part = pairs[i:i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(part >> 32), pa.array(part & 0xFFFFFFFF), pa.array(times[i:i + 100_000])],
                                                 ["first", "second", "n"])

    return run


def shared_counts(rows: DataFrame, group: str, item: str, least: int = 1) -> DataFrame:
    """(a, b, n): the number of groups that hold both items, for a < b and n >= ``least``.

    ``rows`` has each (``group``, ``item``) once, both long and not null.  One
    row holds the items of one group, so a group is bounded by the number of
    different items.
    """
    sizes = rows.groupBy(item).agg(F.count(F.lit(1)).alias("_size"))
    places = global_rank(sizes, [F.asc("_size"), F.asc(item)], "_place").select(item, F.col("_place").cast("int")).checkpoint(eager=True)
    lists = (lookup_join(rows, places, item).groupBy(group).agg(F.sort_array(F.collect_list("_place")).alias("items"))
             .select("items", F.size("items").cast("long").alias("size")).where("size > 1").checkpoint(eager=True))
    work = lists.agg(F.sum(F.col("size") * (F.col("size") - 1) / 2)).first()[0] or 0
    slices = max(1, math.ceil(places.count() / SLICE_ITEMS), math.ceil(work / MAX_PAIRS))
    keys = lists.withColumn("keys", F.transform("items", lambda place: place % slices))
    parts = (keys.select("items", "keys", F.explode(F.array_distinct(F.slice("keys", 1, F.size("keys") - 1))).alias("slice"))
             .select("slice", F.slice("items", F.array_position("keys", F.col("slice")).cast("int"), F.size("items")).alias("items")))
    counts = parts.repartition(slices, "slice").mapInArrow(_count_pairs(slices, least), "first long, second long, n long").checkpoint(eager=True)
    for place, name in (("first", "_x"), ("second", "_y")):
        counts = lookup_join(counts, places.select(F.col("_place").cast("long").alias(place), F.col(item).alias(name)), place)
    return counts.select(F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b"), "n")
