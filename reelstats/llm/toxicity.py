"""Toxic documents, also where their words are disguised.

Disguise is a noisy channel: letters are written as look-alike signs, spread
out or repeated.  Each suspicious word becomes a lattice of the letters it may
stand for, and the Viterbi path under a character trigram model of the whole
corpus restores it.  How often the corpus has a word tells where spread-out words
begin and which doubled letters belong there.  A small lexicon learned from labelled documents then
scores the restored words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import words
from reelstats.llm.common import fold, map_batches, read, saved

TOXIC_SCORE = 0.3
#: Labelled documents to learn the lexicon from.
TRAIN_ROWS = 20_000
#: Least share of toxic documents among those that have a lexicon entry.
MIN_SHARE = 0.8
#: Listed words that a listed stem must have.
MIN_FAMILY = 4
STEM_LETTERS = range(4, 9)
MAX_CACHED_WORDS = 500_000

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
#: Log costs of reading a sign as a letter, of skipping one and of dropping a repeated letter.
READ, SKIP, UNREPEAT = -1.0, -9.0, -1.5

#: Symbol numbers of the letters by Latin-1 code; 0 is everything else.
SYMBOL = np.zeros(256, dtype=np.int64)
SYMBOL[97:123] = range(1, 27)
SYMBOL[223:256] = range(27, 60)
SYMBOLS = 60

#: Cells in each of the two tables of word counts.
CELLS = 1 << 20
#: Most letters of a word that is written as single signs.
MAX_SPREAD = 24
#: Most doubled letters of a word that are looked at one by one.
MAX_DOUBLED = 6

DOUBLED = re.compile(r"([^\W\d_])\1")
DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
SIGN_RUN = re.compile(r"([^\w\s])\1\1+")
#: Punctuation around a word, which is not part of it.
AROUND = ".,;:?#%&\"'()[]{}<>«»“”‘’…-_=/\\~^`"
TRAILING = AROUND + "!*"


def cells(bare: list[bytes]) -> np.ndarray:
    """The cells that count each word, one in each table."""
    hashes = [np.fromiter(map(crc32, some), dtype=np.int64, count=len(bare)) % CELLS for some in (bare, [w[::-1] for w in bare])]
    return np.stack([hashes[0], CELLS + hashes[1]])


def count_trigrams(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Letter trigrams of all texts, as a cube of counts over :data:`SYMBOLS`, and then the word counts by cell."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 3 + 2 * CELLS, dtype=np.int64)
        for block in words.blocks(batches):
            text = " ".join(t for t in block.column("text").to_pylist() if t).lower()
            code = SYMBOL[np.frombuffer(text.encode("latin-1", "replace"), dtype=np.uint8)]
            total[:SYMBOLS ** 3] += np.bincount((code[:-2] * SYMBOLS + code[1:-1]) * SYMBOLS + code[2:], minlength=SYMBOLS ** 3)
            found = words.split(block.column("text"))
            if len(found.codes):
                bare = pc.utf8_lower(found.vocabulary.cast(pa.large_string()))
                bare = pc.utf8_rtrim(pc.utf8_ltrim(bare, AROUND), TRAILING).cast(pa.large_binary()).to_pylist()
                times = np.bincount(found.codes, minlength=len(bare))
                for at in cells(bare):
                    np.add.at(total, SYMBOLS ** 3 + at, times)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["trigram", "n"])

    found = (map_batches(docs.select(F.col(text_column).alias("text")), run, "trigram long, n long")
             .groupBy("trigram").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(SYMBOLS ** 3 + 2 * CELLS)
    counts[found["trigram"].to_numpy()] = found["n"].to_numpy()
    return counts


def bare_word(word: str) -> str:
    """A word in lower case without the punctuation around it."""
    return word.lower().lstrip(AROUND).rstrip(TRAILING)


class Restorer:
    """Reads disguised words under a character trigram model and word counts."""

    def __init__(self, counts: np.ndarray):
        counts, known = np.split(counts, [SYMBOLS ** 3])
        counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
        self.n_words = max(known.sum() / 2, 1.0)
        # Rare words that share a cell add about as much as the median cell has.
        self.known = np.maximum(known - np.median(known), 0).astype(np.float32)
        back_off = counts.sum(axis=0) + 0.01
        back_off /= back_off.sum(axis=1, keepdims=True)
        smooth = counts + 5 * back_off[None]
        self.log = np.log(smooth / smooth.sum(axis=2, keepdims=True)).tolist()

    def count(self, word: str) -> float:
        """About how often the corpus has a word."""
        bare = word.encode("utf-8", "replace")
        return float(min(self.known[crc32(bare) % CELLS], self.known[CELLS + crc32(bare[::-1]) % CELLS]))

    def decode(self, signs: str, repeated: bool = True) -> str:
        """Most likely letters behind ``signs``, which may be ``repeated``; states are the last two letters."""
        symbol = lambda c: int(SYMBOL[ord(c)]) if ord(c) < 256 else 0
        best = {(0, 0, ""): (0.0, "")}
        for sign in signs:
            letters = [(sign, 0.0)] if sign.isalpha() else [(c, READ) for c in LOOKALIKES.get(sign, "")]
            new: dict = {}
            for (a, b, last), (score, done) in best.items():
                paths = [((b, s := symbol(c), c), score + cost + self.log[a][b][s], done + c) for c, cost in letters]
                if repeated and sign.isalpha() and sign == last:
                    paths.append(((a, b, last), score + UNREPEAT, done))
                elif not sign.isalpha():
                    paths.append(((a, b, last), score + SKIP * (sign in LOOKALIKES), done))
                for state, value, text in paths:
                    if state not in new or value > new[state][0]:
                        new[state] = value, text
            best = new
        return max(((score + self.log[a][b][0], done) for (a, b, _), (score, done) in best.items()), default=(0, ""))[1]

    def undouble(self, word: str) -> str:
        """The spelling that the corpus has most often, with or without each doubled letter."""
        at = [m.start() for m in DOUBLED.finditer(word)]
        if not at or len(at) > MAX_DOUBLED:
            return self.decode(word) if at else word
        ways = ["".join(c for i, c in enumerate(word) if i not in gone)
                for n in range(len(at) + 1) for gone in combinations(at, n)]
        n, way = max(((self.count(w), w) for w in ways), key=lambda x: x[0])
        return way if n else self.decode(word)

    def restore(self, word: str) -> str:
        """A word in lower case without punctuation and, if it looks disguised, decoded."""
        word = bare_word(SIGN_RUN.sub("", word.lower()))
        if not any(map(str.isalpha, word)):
            return word
        return self.undouble(word if word.isalpha() and not DRAWN_OUT.search(word) else self.decode(word))

    def readings(self, word: str) -> set[str]:
        """The restored word and, as doubled letters may be right, also the word as written."""
        plain = word.lower() if word.isalpha() else bare_word(SIGN_RUN.sub("", word.lower()))
        if plain.isalpha() and not DRAWN_OUT.search(plain):
            return {plain, self.undouble(plain)} if DOUBLED.search(plain) else {plain}
        decoded = self.decode(plain) if any(map(str.isalpha, plain)) else plain
        return {decoded, self.undouble(decoded)}

    def join(self, signs: str) -> set[str]:
        """The words written as single signs; the most likely borders under the word counts."""
        if not any(map(str.isalpha, signs)):
            return set()
        text = self.decode(signs, repeated=False)
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            best.append(max((best[start][0] + math.log((self.count(text[start:end]) + 10.0 ** (start - end)) / self.n_words), start)
                            for start in range(max(0, end - MAX_SPREAD), end)))
        found, end = set(), len(text)
        while end:
            start = best[end][1]
            found |= self.readings(text[start:end])
            end = start
        return found


def single_sign(word: bytes) -> str:
    """The letter, digit or look-alike that a word consists of, apart from punctuation, or nothing."""
    if word[:2].isalnum() and len(word) > 1:
        return ""
    text = word.decode("utf-8", "replace")
    bare = text if len(text) == 1 and text in "@$!|+" else bare_word(text)
    return bare if len(bare) == 1 and (bare.isalnum() or bare in "@$!|+") else ""


def spelled_out(found: words.Words, vocabulary: list[bytes]) -> list[tuple[int, str]]:
    """(document, signs) of every run of three or more single signs, as in ``b a d``."""
    signs = [single_sign(w) for w in vocabulary]
    single = np.array([bool(s) for s in signs], dtype=bool)
    if not single.any():
        return []
    here = single[found.codes]
    border = np.zeros(len(here) + 1, dtype=bool)
    border[found.first] = True
    starts = np.flatnonzero(here & (border[:-1] | ~np.append(False, here[:-1])))
    ends = np.flatnonzero(here & (border[1:] | ~np.append(here[1:], False))) + 1
    documents = np.searchsorted(found.first, starts, side="right") - 1
    return [(d, "".join([signs[c] for c in found.codes[start:end]]))
            for start, end, d in zip(starts.tolist(), ends.tolist(), documents.tolist()) if end - start >= 3]


def stems(word: str) -> list[str]:
    """Beginnings of a word that leave at least one letter, written with a hyphen, longest first."""
    return [f"{word[:k]}-" for k in reversed(STEM_LETTERS) if k < len(word)]


def restored_words(texts: pa.Array, restorer: Restorer, cache: dict) -> Iterator[set[str]]:
    """The distinct restored words of every text, those spelled out included."""
    found = words.split(texts)
    vocabulary = found.vocabulary.to_pylist()
    if len(cache) > MAX_CACHED_WORDS:
        cache.clear()
    for w in vocabulary:
        if w not in cache:
            cache[w] = restorer.readings(w.decode("utf-8", "replace"))
    spread = defaultdict(set)
    for d, signs in spelled_out(found, vocabulary):
        spread[d] |= restorer.join(signs)
    for d, (start, end) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
        yield spread[d].union(*[cache[vocabulary[c]] for c in np.unique(found.codes[start:end]).tolist()])


class Lexicon:
    """Share of toxic documents by word and, for words not listed, by stem.

    ``otherwise`` is the score of a text without any listed word.
    """

    def __init__(self, values: dict[str, float], otherwise: float):
        self.values, self.otherwise = values, otherwise

    def value(self, word: str) -> float:
        return next((self.values[e] for e in [word, *stems(word)] if e in self.values), 0.0)


def learn_lexicon(docs: DataFrame, labels: DataFrame, restorer: Restorer, rows: int = TRAIN_ROWS) -> Lexicon:
    """Words and stems that mark toxic documents.

    ``labels`` gives ``toxic`` by ``doc_id``; null labels are left out and equal texts
    count once.  About ``rows`` documents are read.  An entry counts
    if less than one of the equally frequent ones would be as one-sided by
    chance.  Words that share a listed stem are listed with their own share.
    """
    # Only hashes of the texts are shuffled; the chosen ones are then read where they are.
    hashes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    texts = saved(hashes.join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id").groupBy("text_hash")
                  .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")), "labelled-texts")
    share = min(1.0, rows / max(texts.count(), 1))
    chosen = texts.where(F.pmod("text_hash", F.lit(1 << 20)) < share * (1 << 20)).select("doc_id", "toxic")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict = {}
        toxic, clean = Counter({"": 0}), Counter()
        for block in words.blocks(batches):
            for label, known in zip(block.column("toxic").to_pylist(), restored_words(block.column("text"), restorer, cache)):
                entries = {w for w in known if len(w) > 2}
                entries.update([stem for w in known for stem in stems(w)], [""])
                (toxic if label else clean).update(entries)
        entries = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(entries, pa.string()), pa.array([toxic[e] for e in entries], pa.int64()),
             pa.array([clean[e] for e in entries], pa.int64())], ["entry", "n_toxic", "n_clean"])

    counted = saved(map_batches(sample, count, "entry string, n_toxic long, n_clean long").groupBy("entry")
                    .agg(F.sum("n_toxic").alias("t"), F.sum("n_clean").alias("c"))
                    .withColumn("n", F.col("t") + F.col("c")), "lexicon-counts")
    total = counted.agg(F.sum("t").alias("t"), F.sum("n").alias("n")).first()
    rate = (total["t"] or 0.5) / (total["n"] or 1)
    alike = counted.groupBy("n").agg(F.count(F.lit(1)).alias("alike"))
    part = F.col("t") / F.col("n")
    # Chernoff's bound on the chance that t of n documents are toxic.
    surprise = F.col("t") * F.log(part / rate) + F.when(F.col("c") > 0, F.col("c") * F.log((1 - part) / (1 - rate))).otherwise(0.0)
    marks = {r["entry"]: (r["t"], r["c"]) for r in counted.join(F.broadcast(alike), "n").where(
        (F.col("entry") != "") & (part >= MIN_SHARE) & (surprise > F.log("alike"))).collect()}
    known_stems = [e for e in marks if e.endswith("-")]
    if known_stems:
        beginnings = F.array(*[F.concat(F.substring("entry", 1, k), F.lit("-")) for k in STEM_LETTERS])
        relatives = counted.where("n > 1").where(~F.col("entry").endswith("-")).where(
            F.arrays_overlap(beginnings, F.lit(known_stems)))
        related = {r["entry"]: (r["t"], r["c"]) for r in relatives.collect()}
        # One bad word says nothing about others that begin alike; several do.
        families = Counter(stem for w, (t, c) in related.items() if t >= MIN_SHARE * (t + c) for stem in stems(w))
        marks = related | {e: n for e, n in marks.items() if not e.endswith("-") or families[e] >= MIN_FAMILY}
    values = {e: (t + 0.5) / (t + c + 1) for e, (t, c) in marks.items()}
    return Lexicon(values, min(TOXIC_SCORE / 3, rate / 3))


def score_toxicity(docs: DataFrame, restorer: Restorer, lexicon: Lexicon, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score``: the highest lexicon value among a text's restored words.

    A null or empty text gets the lowest score.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, float] = {}
        for block in words.blocks(batches):
            found = words.split(block.column("text"))
            vocabulary = found.vocabulary.to_pylist()
            if len(cache) > MAX_CACHED_WORDS:
                cache.clear()
            for w in vocabulary:
                if w not in cache:
                    cache[w] = max(map(lexicon.value, restorer.readings(w.decode("utf-8", "replace"))))
            value = np.array([cache[w] for w in vocabulary] + [0.0])[np.append(found.codes, len(vocabulary))]
            scores = np.where(found.first[1:] > found.first[:-1], np.maximum.reduceat(value, found.first[:-1]), 0.0)
            for d, signs in spelled_out(found, vocabulary):
                scores[d] = max([scores[d], *map(lexicon.value, restorer.join(signs))])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.maximum(scores, lexicon.otherwise))], ["doc_id", "score"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return map_batches(texts, run, "doc_id long, score double")


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    restorer = Restorer(count_trigrams(docs))
    lexicon = learn_lexicon(docs, labels.where(fold("doc_id", 4) != 2), restorer)
    return (score_toxicity(docs, restorer, lexicon)
            .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")))
