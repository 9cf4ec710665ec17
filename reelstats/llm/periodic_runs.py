"""Periodic runs of words, caught online by dyadic blocks.

A run is a stretch of words that repeats its first ``period`` words over and
over.  Every completed block of a power-of-two length has a catcher.  Each
appended word completes one window per block length, and the catcher compares
it with its block: the first window that equals the block closes a square,
whose period is the distance between the two.  A run of four periods or more
holds whole blocks, so it is always caught; squares that continue each other
are merged and followed word by word to both ends of the run.

A window's hash is made from those of its two halves, so one step for each
word and block length advances all comparisons.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import words
from reelstats.llm.common import map_batches
from reelstats.llm.near_dedup import mix

#: A run has at least this many words and this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Comparisons that one step of following runs makes at most.
MAX_STEP = 1 << 20


def caught_squares(codes: np.ndarray, room: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first, last, period): words from ``first`` up to ``last`` equal the word one period later.

    ``room`` has the number of words of each position's text; longer blocks skip
    texts that are too short for them.  No two texts may share a closing code.
    """
    windows, place, size = mix(codes.astype(np.uint64) + np.uint64(1)), np.arange(len(codes)), 1
    while True:
        step = max(size // 2, 1)  # blocks start this far apart and catch periods above size / 2
        fits = room[place] >= MIN_PERIODS * (size // 2 + 1)
        if not fits.all():
            windows, place = windows[fits], place[fits]
        if len(windows) <= size:
            return
        later = windows[size - step + 1:]
        hit = np.flatnonzero(later == np.repeat(windows[::step], step)[:len(later)])
        hit = hit[np.diff(hit // step, prepend=-1) != 0]  # the first window that equals its block
        block = hit // step
        period = hit + size - step + 1 - block * step
        opens = np.flatnonzero((np.diff(block, prepend=-2) != 1) | (np.diff(period, prepend=-1) != 0))
        if len(opens):
            held = np.diff(opens, append=len(block))
            period, start = period[opens], block[opens] * step
            least = (np.maximum(MIN_PERIODS * period, MIN_WORDS) - period - size + 1) // step
            long = held >= least
            start, held, period = start[long], held[long], period[long]
            yield place[start], place[start] + (held - 1) * step + size, period
        windows = mix(windows[:len(windows) - size] * np.uint64(0x9E3779B97F4A7C15) + windows[size:])
        place = place[:len(windows)]
        size *= 2


def followed(codes: np.ndarray, at: np.ndarray, period: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``at`` on equal the word one period later; ``way`` is 1 or -1."""
    reach, active, width = np.zeros(len(at), dtype=np.int64), np.arange(len(at)), 8
    while len(active):
        going = []
        for part in np.array_split(active, -(-len(active) * width // MAX_STEP)):
            i = (at[part] + way * reach[part])[:, None] + way * np.arange(width)
            j = i + period[part, None]
            inside = (i >= 0) & (j < len(codes))
            same = inside & (codes[np.where(inside, i, 0)] == codes[np.where(inside, j, 0)])
            stops = ~same.all(axis=1)
            reach[part] += np.where(stops, same.argmin(axis=1), width)
            going.append(part[~stops])
        active, width = np.concatenate(going), min(2 * width, MAX_STEP)
    return reach


def find_runs(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of every run, by start and then period.

    Text d has the words ``first[d]`` to ``first[d + 1]``; positions count over
    all texts, and no run crosses from one text into the next.
    """
    sizes = np.diff(first)
    closed = np.empty(len(codes) + len(sizes), dtype=np.int64)  # every text ends in a code of its own
    ends = np.cumsum(sizes + 1) - 1
    is_word = np.ones(len(closed), dtype=bool)
    is_word[ends] = False
    closed[is_word], closed[ends] = codes, codes.max(initial=0) + 1 + np.arange(len(sizes))
    squares = list(caught_squares(closed, np.repeat(sizes, sizes + 1)))
    low, high, period = (np.concatenate([np.zeros(0, dtype=np.int64), *part]) for part in zip(*squares)) if squares else [
        np.zeros(0, dtype=np.int64)] * 3
    start = low - followed(closed, low - 1, period, -1)
    end = high + followed(closed, high, period, 1) + period
    long = end - start >= np.maximum(MIN_PERIODS * period, MIN_WORDS)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))  # multiples of the period span the same run
    start, end, period = start[order], end[order], period[order]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    before = np.searchsorted(ends, start[order])  # closing codes in front
    return start[order] - before, end[order] - before, period[order]


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Words are separated by white space and compared as written.  A run has a
    smallest period q, at least 6 words and 4 q of them, and no neighbouring word
    continues it.  Returns one row per input row: ``doc_id``, ``runs`` (``start``,
    counted in words from 0, ``length`` and ``period``, by start and then period) and
    ``collapsed``: the words that are in no run or in the first period of all
    runs that hold them, joined by one blank.  A null or empty text has no runs.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            found = words.split(block.column("text"), lower=False)
            start, end, period = find_runs(found.codes, found.first)
            owner = np.searchsorted(found.first, start, side="right") - 1
            spare = np.zeros(len(found.codes) + 1, dtype=np.int64)
            np.add.at(spare, start + period, 1)
            np.add.at(spare, end, -1)
            kept = np.cumsum(spare)[:-1] == 0
            shortened = set(owner.tolist())
            texts = []
            for d, text in enumerate(block.column("text").cast(pa.binary()).to_pylist()):
                own = (text or b"").split()
                if d in shortened:
                    own = [own[i] for i in np.flatnonzero(kept[found.first[d]:found.first[d + 1]]).tolist()]
                texts.append(b" ".join(own))
            runs = pa.StructArray.from_arrays(
                [pa.array(start - found.first[owner]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
            edges = np.searchsorted(owner, np.arange(block.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.ListArray.from_arrays(pa.array(edges), runs), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return map_batches(texts, run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """The most repetitive run of every text, and checksums of all its runs and of the collapsed text.

    The run with the greatest exponent, its length over its period, is the most
    repetitive; ties go to the smallest start and then period.  Its columns are
    null for a text without runs.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"),
        r["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n"))), "")
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"), "best.length",
                    (-F.col("best.shorter")).alias("period"),
                    F.expr("1000 * best.length div -best.shorter").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
