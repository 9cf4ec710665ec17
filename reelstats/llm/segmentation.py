"""The best segmentations of whole texts into the pieces of a SentencePiece model.

A text is cut where no piece can cross, so its lattice is a chain of small
ones.  Forward Viterbi scores, computed for all distinct words at once, give
the best segmentation and how much the second best of each word loses.  The
n best of a text can only differ in the words that lose least; these are
searched backwards with A-star, for which the forward scores are an exact
estimate of the way that is left.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import lattice, words
from reelstats.llm.common import map_batches, read
from reelstats.llm.lattice import SPACE, Lattice
from reelstats.llm.lm_scoring import PIECES

N_BEST = 4
#: Added to merge ranks before they are read as frequency ranks; piece counts then
#: come closest to those of the vocabulary's own merges.
RANK_OFFSET = 10
#: Words whose best segmentation a task keeps for its next blocks.
MAX_SOLVED_WORDS = 500_000


def best_segmentations(own: Lattice, word: str, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best (score, piece ids) of one word, best first.

    Viterbi scores run forward; the search then runs from the end to the start
    and always follows the hypothesis with the best total.  A hypothesis is a
    piece and a link to the one behind it.  No position is left more than ``n``
    times, because the ``n`` best ways to the end suffice there.
    """
    edges: list[list[tuple[int, float, list[int]]]] = [[] for _ in range(len(word) + 1)]
    forward = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(max(0, end - own.longest), end):
            piece = own.by_text.get(word[start:end])
            if piece is not None:
                edges[end].append((start, own.scores[piece], [piece]))
            elif end - start == 1:
                edges[end].append((start, *own.spelled(word[start])))
        forward[end] = max(forward[start] + score for start, score, _ in edges[end])
    found: list = []
    agenda: list = [(-forward[-1], 0, len(word), 0.0, None)]
    serial, left = 0, [0] * (len(word) + 1)
    while agenda and len(found) < n:
        total, _, at, behind, link = heapq.heappop(agenda)
        left[at] += 1
        if at == 0:
            ids: list[int] = []
            while link:
                piece, link = link
                ids += piece
            found.append((-total, ids))
        elif left[at] <= n:
            for start, score, piece in edges[at]:
                serial -= 1  # of equal hypotheses the latest goes on, so one is finished before others begin
                heapq.heappush(agenda, (-(forward[start] + score + behind), serial, start, score + behind, (piece, link)))
    return found


def viterbi(own: Lattice, vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Best score, loss of the second best segmentation and best piece ids of every word."""
    best, loss = np.zeros(len(vocabulary)), np.full(len(vocabulary), np.inf)
    pieces: list = [[] for _ in vocabulary]
    for rows, lengths, scores, ids in own.groups(vocabulary):
        shape = (len(scores[0]) + 1, len(rows))
        first, second = np.full(shape, -np.inf), np.full(shape, -np.inf)
        size_of, piece_of = np.zeros(shape, dtype=np.int64), np.full(shape, -1)
        first[0] = 0
        for end in range(1, len(first)):
            for size in range(1, min(end, len(scores)) + 1):
                start = end - size
                edge = scores[size - 1][start]
                new = first[start] + edge
                better = new > first[end]
                runner_up = np.maximum(np.minimum(first[end], new), second[start] + edge)
                np.maximum(second[end], runner_up, out=second[end])
                np.copyto(first[end], new, where=better)
                np.copyto(size_of[end], size, where=better)
                np.copyto(piece_of[end], ids[size - 1][start], where=better)
        every = np.arange(len(rows))
        best[rows] = first[lengths, every]
        loss[rows] = first[lengths, every] - second[lengths, every]
        at, active, steps = lengths.copy(), every, []
        while len(active):
            ends = at[active]
            steps.append((active, piece_of[ends, active]))
            at[active] = ends - size_of[ends, active]
            active = active[at[active] > 0]
        word, piece = (np.concatenate(part) for part in zip(*reversed(steps)))
        flat = piece[np.argsort(word, kind="stable")].tolist()
        edges = np.concatenate([[0], np.cumsum(np.bincount(word))]).tolist()
        for row, (start, end) in zip(rows.tolist(), pairwise(edges)):
            pieces[row] = flat[start:end]
    for word, own_ids in zip(vocabulary, pieces):
        if -1 in own_ids:
            own_ids[:] = best_segmentations(own, word, 1)[0][1]
    return best, loss, pieces


def solve(own: Lattice, new: list[bytes]) -> dict[bytes, tuple[float, float, bytes, bool]]:
    """Best score, loss of the second best, piece ids and exactness of every word."""
    best, loss, pieces = viterbi(own, [_signed(word) for word in new])
    flat = np.fromiter(chain.from_iterable(pieces), dtype="<u4").tobytes()
    edges = accumulate((4 * len(ids) for ids in pieces), initial=0)
    return {word: (b, d, flat[start:end], own.spell(ids) == word)
            for word, b, d, ids, (start, end) in zip(new, best.tolist(), loss.tolist(), pieces, pairwise(edges))}


def ranked_ids(own: Lattice, word: bytes, best: bytes, n: int) -> list[tuple[float, bytes]]:
    """(loss, piece ids) of the ``n`` best segmentations of one word, beginning with ``best``.

    Where others score the same, the search may rank them before ``best``.
    """
    ranked = best_segmentations(own, _signed(word), n)
    others = [(ranked[0][0] - score, ids) for score, pieces in ranked
              if (ids := np.array(pieces, dtype="<u4").tobytes()) != best]
    return [(0.0, best), *others[:n - 1]]


def _signed(word: bytes) -> str:
    """A word with the vocabulary's sign for each blank."""
    return word.decode("utf-8", "replace").replace(" ", SPACE)


def cut_text(texts: pa.Array) -> words.Words:
    """Texts with a leading blank, cut before each run of blanks and around line ends."""
    data, at = words.text_bytes(pa.array([" " + (t or "") if t else "" for t in texts.to_pylist()], pa.string()))
    if not len(data):
        return words.Words(np.zeros(0, dtype=np.int64), pa.array([], pa.large_binary()), np.zeros(len(at), dtype=np.int64))
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = ((data[1:] == 32) & (data[:-1] != 32)) | (data[1:] == 10) | (data[:-1] == 10)
    edge[at] = True
    edges = np.flatnonzero(edge)
    return words.cut(data, edges, np.ones(len(edges) - 1, dtype=bool), at)


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Scores of a piece vocabulary as log probabilities.

    A unigram vocabulary stores them.  A merge vocabulary stores the rank of each
    merge as a negative whole number; frequent pieces were merged first, so
    probabilities fall with the rank as word frequencies do (Zipf's law).
    """
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / (RANK_OFFSET - scores)
    return np.log(weights / weights.sum())


@lru_cache(maxsize=2)
def scored_lattice(path: str) -> Lattice:
    """Lattices over the pieces of a model file, scored with log probabilities."""
    model = lattice.load(path)
    own = Lattice.from_model(path, log_probabilities(np.array([model.get_score(i) for i in range(model.get_piece_size())])))
    if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in own.by_text):
        raise ValueError(f"{path} has pieces that cross a blank or a line end")
    return own


def decode(own: Lattice, ids: Iterable[int]) -> str:
    """The text that piece ids stand for."""
    return own.spell(ids).decode("utf-8", "replace").removeprefix(" ")


def segment_texts(docs: DataFrame, model: str, n: int = N_BEST, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """The ``n`` best segmentations of every text.

    Returns one row per input row: ``doc_id``, ``ids`` (little-endian 32-bit piece
    ids of the best), ``n_pieces`` (their number), ``other_ids`` (the ids of the
    second best and so on), ``scores`` (best first; fewer than ``n`` if there are not
    as many) and ``exact``, whether decoding the ids gives the text back.  It is
    false only where the text itself has the vocabulary's blank sign.  A null or
    empty text has no pieces and the one score 0.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = scored_lattice(model)
        searched: dict[bytes, list[tuple[float, bytes]]] = {}
        solved: dict[bytes, tuple[float, float, bytes, bool]] = {}
        for block in words.blocks(batches):
            found = cut_text(block.column("text"))
            vocabulary = found.vocabulary.to_pylist()
            if len(solved) > MAX_SOLVED_WORDS:
                solved.clear()
            solved |= solve(own, [word for word in vocabulary if word not in solved])
            ways = [solved[word] for word in vocabulary]
            best, loss = np.array([w[0] for w in ways]), np.array([w[1] for w in ways])
            same = np.array([w[3] for w in ways], dtype=bool)
            sizes = np.array([len(w[2]) // 4 for w in ways], dtype=np.int64)
            flat = np.frombuffer(b"".join([w[2] for w in ways]), dtype="<u4")
            per_word = sizes[found.codes]
            raw = flat[words.ragged((np.cumsum(sizes) - sizes)[found.codes], per_word)].tobytes()
            edges = np.concatenate([[0], np.cumsum(per_word)])
            at = edges[found.first]
            scores, others, exact = [], [], []

            def replaced(start: int, end: int, changed: tuple) -> bytes:
                """Ids of the words from ``start`` to ``end``, some of them cut another way."""
                parts = []
                for i, k in changed:
                    parts += [raw[4 * edges[start]:4 * edges[i]], searched[vocabulary[found.codes[i]]][k][1]]
                    start = i + 1
                return b"".join([*parts, raw[4 * edges[start]:4 * edges[end]]])

            for start, end in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
                codes = found.codes[start:end]
                least = np.argpartition(loss[codes], n - 2)[:n - 1] if 1 < n <= len(codes) else range(len(codes) if n > 1 else 0)
                ranks = [(0.0, ())]  # loss, and the words that are cut another way, each with its rank
                for i in sorted(least):
                    c = codes[i]
                    if np.isfinite(loss[c]):
                        word = vocabulary[c]
                        if word not in searched:
                            searched[word] = ranked_ids(own, word, ways[c][2], n)
                        ranks = heapq.nsmallest(n, [(a + b, (*changed, (start + i, k)) if k else changed)
                                                    for a, changed in ranks for k, (b, _) in enumerate(searched[word])])
                scores.append([float(best[codes].sum()) - x for x, _ in ranks])
                others.append([replaced(start, end, changed) for _, changed in ranks[1:]])
                exact.append(bool(same[codes].all()))
            if len(searched) > words.BLOCK_BYTES >> 5:
                searched.clear()
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([raw[a:b] for a, b in pairwise((at * 4).tolist())], pa.binary()),
                 pa.array(np.diff(at)), pa.array(others, pa.list_(pa.binary())),
                 pa.array(scores, pa.list_(pa.float64())), pa.array(exact, pa.bool_())],
                ["doc_id", "ids", "n_pieces", "other_ids", "scores", "exact"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return map_batches(texts, run, "doc_id long, ids binary, n_pieces long, other_ids array<binary>, scores array<double>, exact boolean")


def run_segment_texts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The four best segmentations of every document with their scores; piece count and checksum of the best."""
    found = segment_texts(read(spark, folder, "documents"), model or os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return found.select("doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), "scores", "exact", "ids", "other_ids")
