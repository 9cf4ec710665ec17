"""Mixture-controlled packing of tokenized documents into fixed windows.

Every source is a queue of documents.  Deficit round-robin gives each queue
its target share of every window; what a share misses in whole tokens is
carried to the next window, so after any number of windows a queue is within
one round of its target.  Because the state after w windows follows from the
queue totals alone (:class:`Mixture`), every partition can start from the
deficits that the partitions before it leave behind, without waiting for them.

With many sources, groups of queues are scheduled first and then the queues of
each group (:class:`Nest`), so that no step handles more than a few hundred.

Documents are cut where a queue's share of a window ends.  All windows are
full except the very last one, or the last one of each kind of documents that
are kept apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelstats.llm import word_bpe, words
from reelstats.llm.common import map_batches, read, saved
from reelstats.llm.token_counts import vocabulary_path
from reelstats.operators.skew import lookup_join

WINDOW = 2048
END_ID = 1
#: Queues that are scheduled together; more are nested in groups.
MAX_QUEUES = 255
#: Tokens handled at once by the schedule, so that products fit 64 bits.
STRETCH = 1 << 30


def stretches(totals: list[int], targets: list[float] | None = None) -> np.ndarray:
    """What every queue (columns) has given whenever one of them runs out (rows), from 0 on.

    ``targets`` are the queues' shares of a window, in proportion to the totals
    by default, so that all queues end together.  With other targets, a queue
    that runs out leaves its share to the others.
    """
    left, marks = [int(t) for t in totals], [[0] * len(totals)]
    while any(left):
        share = [Fraction(targets[q]).limit_denominator(10**6) if targets and n else n for q, n in enumerate(left)]
        if not any(share):
            share = left
        rounds = min(Fraction(n) / s for n, s in zip(left, share) if s)
        taken = [min(n, int(s * rounds)) for n, s in zip(left, share)]
        marks.append([m + t for m, t in zip(marks[-1], taken)])
        left = [n - t for n, t in zip(left, taken)]
    return np.array(marks, dtype=np.int64)


class Mixture:
    """The deficit round-robin schedule over queues with the given token totals.

    ``targets`` are as in :func:`stretches`.  Token k of a queue with share p is due
    at time k / p; windows take tokens in the order of due times, ties in queue
    order.
    """

    def __init__(self, totals: list[int], targets: list[float] | None = None):
        self._follow(stretches(totals, targets))

    @classmethod
    def along(cls, marks: np.ndarray) -> Mixture:
        """The schedule that reaches the given rows of :func:`stretches`."""
        own = cls.__new__(cls)
        own._follow(marks)
        return own

    def _follow(self, marks: np.ndarray) -> None:
        fine = [marks[:1]]
        for before, after in pairwise(marks.tolist()):
            pieces = -(-(sum(after) - sum(before)) // STRETCH)
            fine += [[[b + (a - b) * i // pieces for b, a in zip(before, after)]] for i in range(1, pieces + 1)]
        # marks[r] holds what every queue has given when stretch r begins.
        self.marks = np.concatenate(fine).astype(np.int64)
        self.at = self.marks.sum(axis=1)

    def taken(self, placed: np.ndarray) -> np.ndarray:
        """Tokens taken from each queue (columns) once ``placed`` tokens lie in windows."""
        placed = np.minimum(placed, self.at[-1])
        r = np.clip(np.searchsorted(self.at, placed, side="right") - 1, 0, max(len(self.at) - 2, 0))
        if len(self.at) < 2:
            return np.zeros((len(placed), self.marks.shape[1]), dtype=np.int64)
        share = self.marks[r + 1] - self.marks[r]
        total = (self.at[r + 1] - self.at[r])[:, None]
        here = placed - self.at[r]
        due = lambda time: -(-(time[:, None] * share) // total)  # tokens due before a time
        low, high = np.maximum(here - share.shape[1], 0), here.copy()
        while (low < high).any():  # the last time before which no more than ``here`` tokens are due
            middle = (low + high + 1) // 2
            fits = due(middle).sum(axis=1) <= here
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        given = due(low)
        more = due(low + 1) - given
        rest = (here - given.sum(axis=1))[:, None]
        return self.marks[r] + given + more * (np.cumsum(more, axis=1) <= rest)

    def windows(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Window that takes the token at ``position`` of ``queue``."""
        r = np.array([np.searchsorted(self.marks[:, q], p, side="right") - 1 for q, p in zip(queue, position)], int)
        share = self.marks[r + 1, queue] - self.marks[r, queue]
        near = self.at[r] + (position - self.marks[r, queue]) * (self.at[r + 1] - self.at[r]) // share
        window = np.maximum(near - self.marks.shape[1] - 1, 0) // WINDOW
        while True:
            later = self.taken((window + 1) * WINDOW)[np.arange(len(queue)), queue] <= position
            if not later.any():
                return window
            window = window + later

    def order(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How many tokens of all queues come before the token at ``position`` of ``queue``."""
        r = np.array([np.searchsorted(self.marks[:, q], p, side="right") - 1 for q, p in zip(queue, position)], int)
        share = self.marks[r + 1, queue] - self.marks[r, queue]
        near = self.at[r] + (position - self.marks[r, queue]) * (self.at[r + 1] - self.at[r]) // share
        low, high = np.maximum(near - 1, 0), near + self.marks.shape[1] + 1
        while (low < high).any():
            middle = (low + high) // 2
            given = self.taken(middle + 1)[np.arange(len(queue)), queue] > position
            low, high = np.where(given, low, middle + 1), np.where(given, middle, high)
        return low


class Nest:
    """The schedule over any number of queues, at most :data:`MAX_QUEUES` of them or their groups at a time.

    ``marks`` are the rows of :func:`stretches` over all queues.  A group takes what its
    queues take together, stretch by stretch, so shares are those of one
    large :class:`Mixture` up to a few tokens.
    """

    def __init__(self, marks: np.ndarray):
        self.size = 1
        while self.size * MAX_QUEUES < marks.shape[1]:
            self.size *= MAX_QUEUES
        starts = range(0, marks.shape[1], self.size)
        self.top = Mixture.along(np.add.reduceat(marks, starts, axis=1))
        self.groups = [Nest(marks[:, k:k + self.size]) for k in starts] if self.size > 1 else []

    def _inner(self, queue: np.ndarray) -> Iterator[tuple[Nest, np.ndarray]]:
        """Each group that has some of the queues, and where these are."""
        if self.groups:
            for g in np.unique(queue // self.size).tolist():
                yield self.groups[g], np.flatnonzero(queue // self.size == g)

    def _placed(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Positions in the queues of the top schedule."""
        position = position.copy()
        for group, rows in self._inner(queue):
            own = queue[rows] % self.size
            position[rows] = group.top.order(own // group.size, group._placed(own, position[rows]))
        return position

    def windows(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Window that takes the token at ``position`` of ``queue``."""
        return self.top.windows(queue // self.size, self._placed(queue, position))

    def shares(self, queue: np.ndarray, window: np.ndarray, low: np.ndarray | None = None,
               high: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First token of ``queue`` in ``window``, the one after its last, and the tokens before them there.

        ``low`` and ``high`` bound what this schedule gives to the window.
        """
        if low is None:
            low, high = window * WINDOW, (window + 1) * WINDOW
        _, first, where = np.unique(window, return_index=True, return_inverse=True)
        begin, end = self.top.taken(low[first]), self.top.taken(high[first])
        room = np.cumsum(end - begin, axis=1) - (end - begin)
        own = queue // self.size
        begin, end, room = begin[where, own], end[where, own], room[where, own]
        for group, rows in self._inner(queue):
            begin[rows], end[rows], inner = group.shares(queue[rows] % self.size, window[rows], begin[rows], end[rows])
            room[rows] += inner
        return begin, end, room


def _tokenize(vocabulary: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lanes: dict = {}
        upto: dict = {}
        for block in words.blocks(batches):
            encoded = word_bpe.encoder(vocabulary).encode(block.column("text"))
            lane, before = [], []
            for source, ids in zip(zip(block.column("apart").to_pylist(), block.column("source").to_pylist()), encoded):
                k = lanes.setdefault(source, len(lanes))
                lane.append((TaskContext.get().partitionId() << 32) + k)
                before.append(upto.get(k, 0))
                upto[k] = before[-1] + len(ids) + 1
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("apart"), block.column("source"), pa.array(lane, pa.int64()),
                 pa.array(before, pa.int64()), pa.array([len(i) + 1 for i in encoded], pa.int64()),
                 pa.array([np.append(i, END_ID).astype("<u4").tobytes() for i in encoded], pa.binary())],
                ["doc_id", "apart", "source", "lane", "before", "n_tokens", "ids"])
        word_bpe.encoder(vocabulary).cache.clear()
    return run


def _one_kind(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Blocks of rows with the same ``kind``, and that kind."""
    for block in words.blocks(batches, "ids"):
        kinds = block.column("kind").to_numpy()
        for kind in np.unique(kinds).tolist():
            yield kind, block if (kinds == kind).all() else block.filter(pa.array(kinds == kind))


def _pack(schedules: list[tuple[int, Nest]]):
    """``schedules`` has the first window and the schedule of every kind."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, block in _one_kind(batches):
            first_window, mixture = schedules[kind]
            queue, begin, size = (block.column(c).to_numpy() for c in ("queue", "begin", "n_tokens"))
            first, last = np.split(mixture.windows(np.tile(queue, 2), np.concatenate([begin, begin + size - 1])), 2)
            pieces = last - first + 1
            doc = np.repeat(np.arange(len(queue)), pieces)
            window = words.ragged(first, pieces)
            low, high, room = mixture.shares(queue[doc], window)
            start = np.maximum(begin[doc], low)
            length = np.minimum((begin + size)[doc], high) - start
            offset = room + start - low
            start -= begin[doc]
            keep = length > 0  # a queue may have no token in a window
            doc, window, start, length, offset = (x[keep] for x in (doc, window, start, length, offset))
            data, at = words.text_bytes(block.column("ids"))
            raw = data.tobytes()
            left = at[doc] + 4 * start
            ids = [raw[a:b] for a, b in zip(left.tolist(), (left + 4 * length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length),
                 block.column("n_tokens").take(pa.array(doc)), pa.array(window + first_window), pa.array(offset),
                 pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack_documents(docs: DataFrame, vocabulary: str, targets: dict[str, float] | None = None,
                   id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                   apart_column: str | None = None) -> DataFrame:
    """Documents cut into pieces that fill windows of 2048 tokens.

    A document is its token ids and one end id; a null or empty text is the end
    id alone.  Returns one row per piece: ``doc_id``, ``start`` (the document's
    ids before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in that
    sequence and ``ids`` (little-endian 32-bit ids).  ``targets`` maps sources to
    their share of every window; sources it leaves out come last, and without
    it shares follow the token totals.  A null source is a source too.  Rows
    that repeat an id are packed each for itself.  Documents that differ in
    ``apart_column``, such as their language, never share a window.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    columns = [F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).cast("string").alias("source"), text,
               (F.col(apart_column) if apart_column else F.lit(None)).cast("string").alias("apart")]
    tokens = saved(map_batches(
        docs.select(columns), _tokenize(vocabulary),
        "doc_id long, apart string, source string, lane long, before long, n_tokens long, ids binary"), "tokens")
    # A lane is what one partition holds of one source.
    lanes = saved(tokens.groupBy("lane", "apart", "source").agg(F.sum("n_tokens").alias("n")), "token-lanes")
    sizes = lanes.groupBy("apart", "source").agg(F.sum("n").alias("n")).orderBy("apart", F.desc("n"), "source").toArrow()
    kinds: dict = {}  # names and totals of the queues of every kind
    places = []
    for apart, source, n in zip(*(sizes[c].to_pylist() for c in ("apart", "source", "n"))):
        names, totals = kinds.setdefault(apart, ([], []))
        places.append((len(kinds) - 1, len(names)))  # rows come in the order of their kinds
        names.append(source)
        totals.append(n)
    queues = docs.sparkSession.createDataFrame(pa.table({
        "apart": sizes["apart"], "source": sizes["source"],
        "kind": pa.array([k for k, _ in places], pa.int32()), "queue": pa.array([q for _, q in places], pa.int32())}))
    same = lanes["apart"].eqNullSafe(queues["apart"]) & lanes["source"].eqNullSafe(queues["source"])
    numbered = lanes.join(F.broadcast(queues), same).select("lane", "n", "kind", "queue")
    earlier = W.partitionBy("kind", "queue").orderBy("lane").rowsBetween(W.unboundedPreceding, -1)
    starts = saved(numbered.select("lane", "kind", "queue", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lane_begin")),
                   "token-lane-starts")
    schedules, windows = [], 0
    for names, totals in kinds.values():
        schedules.append((windows, Nest(stretches(totals, targets and [targets.get(name, 0.0) for name in names]))))
        windows += -(-sum(totals) // WINDOW)
    placed = (lookup_join(tokens, starts, "lane", "inner")
              .select("doc_id", "kind", "queue", (F.col("lane_begin") + F.col("before")).alias("begin"), "n_tokens", "ids"))
    return map_batches(
        placed, _pack(schedules),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def run_pack_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = pack_documents(read(spark, folder, "documents"), vocabulary_path(vocabulary))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
