"""Token totals, quantiles and truncated totals from one exact length histogram.

Documents are reduced to their encoded length while they are read.  The
histogram over lengths answers every question about a context limit through
running and suffix sums, without touching the texts again.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelstats.llm import word_bpe, words
from reelstats.llm.common import map_batches, read, saved

VOCABULARY = "word_bpe_49k.json"
#: Lengths are summed in ranges this wide first, so no sort sees all of them.
RANGE = 1024


def vocabulary_path(path: str | None) -> str:
    """``path``, or the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def length_histogram(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """Number of documents of each encoded length: ``n_tokens``, ``n_docs``.

    A null or empty text has length 0.
    """
    def lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for block in words.blocks(batches):
            counts.update(map(len, word_bpe.encoder(vocabulary).encode(block.column("text"))))
        word_bpe.encoder(vocabulary).cache.clear()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], ["n_tokens", "n_docs"])

    return (map_batches(docs.select(F.col(text_column).alias("text")), lengths, "n_tokens long, n_docs long")
            .groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What every context limit keeps, one row per occurring length.

    For the limit ``n_tokens``: ``n_docs`` of exactly that length,
    ``docs_within`` at most that long, ``quantile`` (their share of all
    documents), ``tokens_within`` (the tokens of these), ``docs_cut`` (longer
    ones), ``tokens_kept`` if longer ones are truncated at the limit, and
    ``tokens_lost``.  Between two occurring lengths, ``docs_cut`` is constant and
    ``tokens_kept`` grows by it for each token.  An empty histogram gives no row.

    The histogram is saved first: it is read twice, and the texts behind it are
    encoded once.
    """
    rows = (saved(histogram, "length-histogram").withColumn("range", F.floor(F.col("n_tokens") / RANGE))
            .withColumn("tokens", F.col("n_tokens") * F.col("n_docs")))
    later = W.partitionBy().orderBy(F.desc("range")).rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    ranges = (rows.groupBy("range").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
              .select("range", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_later"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_later"),
                      F.sum("d").over(everything).alias("all_docs"), F.sum("t").over(everything).alias("all_tokens")))
    longer = W.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(W.unboundedPreceding, -1)
    cut = F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_later")
    beyond = F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_later")
    return (rows.join(ranges, "range").withColumns({"docs_cut": cut, "tokens_beyond": beyond})
            .select("n_tokens", "n_docs", (F.col("all_docs") - F.col("docs_cut")).alias("docs_within"),
                    ((F.col("all_docs") - F.col("docs_cut")) / F.col("all_docs")).alias("quantile"),
                    (F.col("all_tokens") - F.col("tokens_beyond")).alias("tokens_within"), "docs_cut",
                    (F.col("all_tokens") - F.col("tokens_beyond") + F.col("docs_cut") * F.col("n_tokens"))
                    .alias("tokens_kept"),
                    (F.col("tokens_beyond") - F.col("docs_cut") * F.col("n_tokens")).alias("tokens_lost")))


def run_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Context limits over all documents."""
    return context_limits(length_histogram(read(spark, folder, "documents"), vocabulary_path(vocabulary)))
