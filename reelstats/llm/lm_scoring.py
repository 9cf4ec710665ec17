"""Language-model scores of documents from a subword lattice.

The probability of a word is the sum over all its segmentations into pieces of
an existing vocabulary, each weighted by the pieces' unigram scores; a document
multiplies its words and one end.  Piece scores come from the word counts of
the training documents, which also give a smoothed word unigram for comparison.

Every distinct word is scored once.  Words frequent enough to be few by
arithmetic travel with the tasks; all others are joined.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import lattice, words
from reelstats.llm.common import fold, map_batches, read, saved

PIECES = "piece_bpe_32k.model"
SMOOTH = 0.1
#: Words with at least this part of all tokens are sent to every task: as many at most.
FREQUENT = 100_000
FLUSH_WORDS = 500_000


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in rows with ``train``; words of other rows count 0."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        flush = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for block in words.blocks(batches):
            found = words.split(block.column("text"))
            train = np.repeat(block.column("train").to_numpy(zero_copy_only=False), np.diff(found.first))
            vocabulary = found.vocabulary.to_pylist()
            used = np.bincount(found.codes, minlength=len(vocabulary))
            times = np.bincount(found.codes[train], minlength=len(vocabulary))
            for w, u, n in zip(vocabulary, used.tolist(), times.tolist()):
                if u:
                    counts[w] += n
            if len(counts) > FLUSH_WORDS:
                yield flush()
                counts.clear()
        yield flush()

    return map_batches(docs.select("text", "train"), run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_pieces(counted: DataFrame, model: str) -> np.ndarray:
    """Log probability of every piece, from the pieces of all counted words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = lattice.load(model)
        total = np.zeros(vocabulary.get_piece_size())
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()]
            ids = vocabulary.encode(texts, num_threads=1)
            times = np.repeat(batch.column("n").to_numpy(), [len(i) for i in ids])
            total += np.bincount([i for own in ids for i in own], weights=times, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen].astype(np.int64))], ["piece", "n"])

    found = map_batches(counted.where("n > 0"), run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    times = np.full(lattice.load(model).get_piece_size(), SMOOTH)
    times[found["piece"]] += found["n"]
    return np.log(times / times.sum())


def score_documents(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows where ``train`` is true.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (word
    unigram with 0.1 added to each count) and ``score`` (all segmentations into
    pieces).  A null or empty text is the end alone.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                        F.coalesce("train", F.lit(False)).alias("train"))
    counted = saved(count_words(texts), "word-counts")
    ends = texts.where("train").count()
    sums = counted.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    tokens, kinds = (sums["n"] or 0) + ends, sums["v"] + (ends > 0)
    pieces = learn_pieces(counted, model)
    is_end = (ends + SMOOTH) / (tokens + 2 * SMOOTH)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = lattice.Lattice.from_model(model, pieces)
        for batch in batches:
            texts = [lattice.SPACE + w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()]
            values = (own.log_marginals(texts) + np.log1p(-is_end)) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(values)], ["word", "n", "score"])

    scored = saved(map_batches(counted, score, "word binary, n long, score double"), "word-scores")
    base = lambda n: np.log10((n + SMOOTH) / (tokens + SMOOTH * (kinds + 1)))
    often = F.col("n") >= max(tokens / FREQUENT, 1)
    common = {bytes(r["word"]): (1.0, float(base(r["n"])), r["score"]) for r in scored.where(often).collect()}
    end = np.array([ends > 0, base(ends), np.log10(is_end)])

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums over common words for each text, and one for each of its other words."""
        row = TaskContext.get().partitionId() << 33
        for block in words.blocks(batches):
            found = words.split(block.column("text"))
            vocabulary = found.vocabulary.to_pylist()
            values = np.array([common.get(w, (np.nan, 0, 0)) for w in vocabulary] + [(0, 0, 0)], dtype=np.float64)
            rare = np.isnan(values[:, 0])
            values[rare] = 0
            sums = np.add.reduceat(values[np.append(found.codes, len(vocabulary))], found.first[:-1], axis=0)
            sums[np.diff(found.first) == 0] = 0
            sums += end
            document = np.repeat(np.arange(block.num_rows), np.diff(found.first))
            left = rare[found.codes]
            pairs, times = np.unique(document[left] * (len(vocabulary) + 1) + found.codes[left], return_counts=True)
            # A blank before the row number keeps these keys apart from all words.
            keys = [b" %d" % (row + i) for i in range(block.num_rows)]
            keys += found.vocabulary.take(pa.array(pairs % (len(vocabulary) + 1))).to_pylist()
            rows = np.concatenate([np.arange(block.num_rows), pairs // (len(vocabulary) + 1)])
            blank = np.zeros(len(pairs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + rows), block.column("doc_id").take(pa.array(rows)), pa.array(keys, pa.binary()),
                 pa.array(np.concatenate([np.diff(found.first) + 1, blank]).astype(np.int64)),
                 pa.array(np.concatenate([np.zeros(block.num_rows), times]).astype(np.int64)),
                 *[pa.array(np.concatenate([sums[:, k], blank])) for k in range(3)]],
                ["row", "doc_id", "word", "n_tokens", "times", "known", "base", "own"])
            row += block.num_rows

    parts = map_batches(texts.select("doc_id", "text"), add_up,
                        "row long, doc_id long, word binary, n_tokens long, times long, known double, base double, own double")
    joined = parts.join(scored.where(~often), "word", "left")
    rare_base = F.log10((F.coalesce("n", F.lit(0)) + SMOOTH) / F.lit(float(tokens + SMOOTH * (kinds + 1))))
    return (joined.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).cast("long").alias("n_known"),
        F.sum(F.col("base") + F.col("times") * rare_base).alias("base_score"),
        F.sum(F.col("own") + F.col("times") * F.coalesce("score", F.lit(0.0))).alias("score"))
        .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def run_score_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Language-model scores of every document, learned from nine folds of ten."""
    docs = read(spark, folder, "documents").withColumn("train", fold("doc_id", 10) != 0)
    scores = score_documents(docs, model or os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    return scores.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
