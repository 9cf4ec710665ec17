"""Token ids of two vocabularies aligned over the same bytes.

Both vocabularies cut a text into tokens; where two tokens end at the same byte,
a group of tokens ends.  Most groups are one token on each side with the same
bytes.  A map from each id of the first vocabulary to the id with the same bytes
in the second is made once, so these links are counted in an array as long as
the vocabulary.  Only the links of irregular groups are counted by shuffling
pairs of ids.

No token crosses the blank before a word, so each distinct word of a task is
encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstats.llm import lattice, words
from reelstats.llm.common import map_batches, read, saved
from reelstats.llm.lm_scoring import PIECES

BYTE_PAIRS = "byte_bpe_50k.json"
#: Words whose alignment a task keeps for its next blocks.
MAX_SOLVED_WORDS = 300_000
#: Words encoded in one call.
JOINED_WORDS = 256
#: Pairs with at least this part of all counts are sent to every task: as many at most.
FREQUENT = 100_000
#: White space outside ASCII; a blank after it does not begin a word of its own.
WIDE_SPACE = [chr(c) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_WIDE = np.array([int.from_bytes(c.encode()[-3:].rjust(3, b"\0"), "big") for c in WIDE_SPACE])


def byte_signs() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Encodes words with both vocabularies and links their tokens."""

    def __init__(self, first: str, second: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.second = lattice.load(second)
        signs, vocabulary = byte_signs(), self.first.get_vocab(with_added_tokens=True)
        self.written: list[list[bytes]] = [[b""] * (max(vocabulary.values()) + 1), []]
        for token, i in vocabulary.items():
            self.written[0][i] = bytes(signs[c] for c in token) if all(c in signs for c in token) else token.encode()
        n = range(self.second.get_piece_size())
        self.written[1] = [bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i)
                           else self.second.id_to_piece(i).replace(lattice.SPACE, " ").encode() for i in n]
        if any(b" " in piece.lstrip(b" ") for piece in self.written[1]):
            raise ValueError(f"{second} has pieces that cross a blank")
        self.blank = self.second.piece_to_id(lattice.SPACE)
        same = {self.written[1][i]: i for i in sorted(n, key=lambda i: not self.second.is_byte(i)) if not self.second.is_control(i)}
        #: Id in the second vocabulary with the same bytes as each id of the first, or -1.
        self.same = np.array([same.get(token, -1) for token in self.written[0]])
        self.exact_names = np.array([f"{a}|{b}" for a, b in enumerate(self.same.tolist())], dtype=object)
        self.sizes = [np.array([len(token) for token in own]) for own in self.written]
        self.solved: dict[bytes, tuple[int, int, int, bytes, bytes]] = {}

    def _ids(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of texts that begin with a blank, in both vocabularies."""
        a = [e.ids for e in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.second.encode([t[1:] for t in texts], num_threads=1)  # the second adds a blank itself
        return [(x, y if t != " " else [self.blank]) for t, x, y in zip(texts, a, b)]

    def _align(self, new: list[bytes], a: np.ndarray, b: np.ndarray) -> None:
        """Link the tokens of words in a row, which both lists of ids spell."""
        ends_a, ends_b = (np.cumsum(size[side]) for size, side in zip(self.sizes, (a, b)))
        both = np.concatenate([ends_a, ends_b])
        both.sort(kind="stable")  # two sorted parts
        last = np.append(both[1:] != both[:-1], True)
        # Each stretch between two token ends lies in one token on either side: a link.
        stops = both[last]
        links = a[np.searchsorted(ends_a, stops)] << 32 | b[np.searchsorted(ends_b, stops)]
        groups = both[1:][both[1:] == both[:-1]]
        after_a, after_b = np.searchsorted(ends_a, groups) + 1, np.searchsorted(ends_b, groups) + 1
        before_a, before_b = np.append(0, after_a[:-1]), np.append(0, after_b[:-1])
        named = self.exact_names[a[before_a]]
        irregular = (after_a - before_a > 1) | (after_b - before_b > 1) | (self.same[a[before_a]] != b[before_b])
        names_a, names_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        rest = [part[irregular].tolist() for part in (before_a, after_a, before_b, after_b)]
        named[irregular] = [f"{','.join(names_a[i:j])}|{','.join(names_b[k:l])}" for i, j, k, l in zip(*rest)]
        named, raw = named.tolist(), links.tobytes()
        borders = np.cumsum([0, *map(len, new)])
        cuts = [np.searchsorted(ends, borders, side="right").tolist() for ends in (ends_a, ends_b, groups, stops)]
        for word, (a0, a1), (b0, b1), (g0, g1), (l0, l1) in zip(new, *map(pairwise, cuts)):
            self.solved[word] = (a1 - a0, b1 - b0, g1 - g0, ";".join(named[g0:g1]).encode(), raw[8 * l0:8 * l1])

    def learn(self, new: list[bytes]) -> None:
        """Align distinct words; many are joined for one call unless they end in white space."""
        texts = [word.decode("utf-8", "replace") for word in new]
        joined = [i for i, text in enumerate(texts) if not text[-1].isspace()]
        alone = [i for i, text in enumerate(texts) if text[-1].isspace()]
        rows = [joined[i:i + JOINED_WORDS] for i in range(0, len(joined), JOINED_WORDS)] + [[i] for i in alone]
        while rows:
            found = self._ids(["".join([texts[i] for i in row]) for row in rows])
            spelled, failed, sides = [], [], ([], [])
            for row, ids in zip(rows, found):
                whole = b"".join([new[i] for i in row])
                if all(b"".join(map(written.__getitem__, own)) == whole for written, own in zip(self.written, ids)):
                    spelled += [new[i] for i in row]
                    for side, own in zip(sides, ids):
                        side += own
                elif len(row) > 1:
                    failed += row
                else:
                    self.solved[whole] = (-1, 0, 0, b"", b"")
            if spelled:
                self._align(spelled, *map(np.array, sides))
            rows = [[i] for i in failed]


@lru_cache(maxsize=1)
def _aligner(first: str, second: str) -> Aligner:
    return Aligner(first, second)


def cut_words(texts: pa.Array) -> words.Words:
    """Texts with a leading blank, cut before each blank that follows something visible."""
    data, at = words.text_bytes(pa.array([" " + t if t else "" for t in texts.to_pylist()], pa.string()))
    if not len(data):
        return words.Words(np.zeros(0, dtype=np.int64), pa.array([], pa.large_binary()), np.zeros(len(at), dtype=np.int64))
    blank = np.flatnonzero(data[1:] == 32) + 1
    before = data[blank - 1]
    visible = (before > 32) & (before < 127)
    wide = np.flatnonzero(before > 127)
    tail = sum(data[np.maximum(blank[wide] - k, 0)].astype(np.int64) << 8 * (k - 1) for k in (1, 2, 3))
    visible[wide] = ~np.isin(tail, _WIDE) & ~np.isin(tail & 0xFFFF, _WIDE)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[blank[visible]] = edge[at] = True
    edges = np.flatnonzero(edge)
    return words.cut(data, edges, np.ones(len(edges) - 1, dtype=bool), at)


def _lists(owner: np.ndarray, rows: int, *columns: np.ndarray) -> list[pa.ListArray]:
    """Columns sorted by ``owner`` as one list per row."""
    edges = pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(edges, pa.array(column)) for column in columns]


def align_texts(docs: DataFrame, first: str, second: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens, groups and distinct links of every text, with a blank before it.

    Returns one row per input row: ``doc_id``, the number of tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links`` (token pairs that share bytes),
    ``groups_hash`` (SHA-256 of all groups as ``a1,a2|b1;a3|b2``), ``exact`` and
    ``exact_times`` (first ids linked with the id of the same bytes, and how often),
    ``pairs`` and ``pair_times`` (all other links; the first id is in the upper 32
    bits).  A text that is null or empty, or that a vocabulary cannot spell, has no
    tokens and a null hash.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(first, second)
        for block in words.blocks(batches):
            found = cut_words(block.column("text"))
            vocabulary = found.vocabulary.to_pylist()
            if len(own.solved) > MAX_SOLVED_WORDS:
                own.solved.clear()
            own.learn([word for word in vocabulary if word not in own.solved])
            ways = [own.solved[word] for word in vocabulary]
            counts = np.array([way[:3] + (len(way[4]) // 8,) for way in ways] + [(0, 0, 0, 0)], dtype=np.int64)
            before = np.concatenate([np.zeros((1, 5), dtype=np.int64), np.cumsum(
                np.column_stack([counts[found.codes], counts[found.codes, 0] < 0]), axis=0)])
            totals = np.diff(before[found.first], axis=0)
            spelled = (totals[:, 4] == 0) & (np.diff(found.first) > 0)
            totals[~spelled] = 0
            hashes = [hashlib.sha256(b";".join([ways[c][3] for c in found.codes[i:j].tolist()])).digest() if good else None
                      for (i, j), good in zip(pairwise(found.first.tolist()), spelled.tolist())]
            owner = np.repeat(np.arange(block.num_rows), np.diff(found.first))
            codes, owner = found.codes[spelled[owner]], owner[spelled[owner]]
            flat, sizes = np.frombuffer(b"".join([way[4] for way in ways]), dtype=np.int64), counts[:-1, 3]
            links = flat[words.ragged((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
            kinds, which = np.unique(links, return_inverse=True)
            keys, times = np.unique(np.repeat(owner, sizes[codes]) * (len(kinds) + 1) + which, return_counts=True)
            owner, links = keys // (len(kinds) + 1), kinds[keys % (len(kinds) + 1)] if len(keys) else keys
            exact = own.same[links >> 32] == links & 0xFFFFFFFF
            times = times.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *[pa.array(totals[:, k]) for k in range(4)], pa.array(hashes, pa.binary()),
                 *_lists(owner[exact], block.num_rows, (links[exact] >> 32).astype(np.int32), times[exact]),
                 *_lists(owner[~exact], block.num_rows, links[~exact], times[~exact])],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_hash", "exact", "exact_times", "pairs", "pair_times"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return map_batches(texts, run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_hash binary, "
                       "exact array<int>, exact_times array<int>, pairs array<long>, pair_times array<int>")


def count_exact(aligned: DataFrame, size: int) -> np.ndarray:
    """In how many texts each first id is linked with the id of the same bytes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column("exact").flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    found = map_batches(aligned.select("exact"), run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(size, dtype=np.int64)
    total[found["id"]] = found["n"]
    return total


def weigh_links(aligned: DataFrame, vocabulary_size: int) -> DataFrame:
    """How common the links of every text are in all texts of ``aligned``.

    The count of a link is the number of texts that have its pair of ids.  Adds
    ``n_best``, the links whose count is the highest of their first id, and
    ``count_sum``, the sum over all links.  Counts of exact links and the highest
    counts are arrays as long as the vocabulary.  So few other pairs can hold a
    100,000th of all counts that they go to every task; the rest is joined.
    """
    exact = count_exact(aligned, vocabulary_size)
    pairs = saved(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    best = exact.copy()
    highest = pairs.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("n").alias("n"), F.sum("n").alias("total")).toPandas()
    best[highest["id"]] = np.maximum(best[highest["id"]], highest["n"])
    often = F.col("n") >= max(int(highest["total"].sum()) / FREQUENT, 1)
    common = pairs.where(often).orderBy("pair").toPandas()
    known, known_count = common["pair"].to_numpy(dtype=np.int64), common["n"].to_numpy(dtype=np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums over known counts for each text, and one for each of its rare pairs."""
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            n = batch.num_rows
            parts = []
            for ids, times in (("exact", "exact_times"), ("pairs", "pair_times")):
                column = batch.column(ids)
                parts += [np.repeat(np.arange(n), column.value_lengths().to_numpy()), column.flatten().to_numpy(),
                          batch.column(times).flatten().to_numpy().astype(np.int64)]
            owner, ids, times, pair_owner, pair, pair_times = parts
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            is_known = known[at] == pair if len(known) else np.zeros(len(pair), dtype=bool)
            owner = np.concatenate([owner, pair_owner[is_known]])
            count = np.concatenate([exact[ids], known_count[at[is_known]]])
            top = np.concatenate([best[ids], best[pair[is_known] >> 32]])
            times = np.concatenate([times, pair_times[is_known]])
            sums = np.zeros((2, n), dtype=np.int64)
            np.add.at(sums[0], owner, times * (count == top))
            np.add.at(sums[1], owner, times * count)
            rare = ~is_known
            rows = np.concatenate([np.arange(n), pair_owner[rare]])
            blank = np.zeros(rare.sum(), dtype=np.int64)
            only_first = pa.array(np.concatenate([np.arange(n), blank]), mask=np.arange(len(rows)) >= n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + rows), *[batch.column(c).take(only_first) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_hash")],
                 pa.array(np.concatenate([sums[0], blank])), pa.array(np.concatenate([sums[1], blank])),
                 # Texts' own rows get keys of their own below all pairs.
                 pa.array(np.concatenate([-1 - row - np.arange(n), pair[rare]])),
                 pa.array(np.concatenate([np.zeros(n, dtype=np.int64), pair_times[rare]])),
                 pa.array(np.concatenate([np.zeros(n, dtype=np.int64), best[pair[rare] >> 32]]))],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_hash", "n_best", "count_sum", "pair", "times", "top"])
            row += n

    parts = map_batches(aligned, run, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_hash binary, "
                        "n_best long, count_sum long, pair long, times long, top long")
    joined = parts.join(pairs.where(~often), "pair", "left")
    first = lambda name: F.max(name).alias(name)
    return (joined.groupBy("row").agg(
        *[first(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")],
        F.sum(F.col("n_best") + F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.col("times") * F.coalesce("n", F.lit(0))).alias("count_sum"),
        F.max(F.hex("groups_hash")).alias("groups_hash"))
        .drop("row"))


def run_align_tokens(spark: SparkSession, folder: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """Byte-level ids of every document aligned with SentencePiece ids."""
    first = first or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIRS)
    second = second or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    aligned = saved(align_texts(read(spark, folder, "documents"), first, second), "aligned-tokens")
    size = max(Tokenizer.from_file(first).get_vocab(with_added_tokens=True).values()) + 1
    return weigh_links(aligned, size).withColumn("groups_sha256", F.coalesce(F.lower("groups_hash"), F.lit(""))).drop("groups_hash")
