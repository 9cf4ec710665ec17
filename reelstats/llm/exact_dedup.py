"""Exact duplicates found by progressive refinement.

Texts can only be equal if they agree in length and in their first
characters.  One pass groups rows by length and, within it, by a hash of the
prefix; only rows in groups of two or more are grouped by the hash of their
whole text.  All steps are built-in functions, and texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import ascii_lower, read, saved, without
from reelstats.operators.skew import lookup_join

PREFIX_CHARS = 256
MAX_BROADCAST_GROUPS = 1_000_000


def hashed_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", hash_all: bool = False,
                 max_broadcast_groups: int = MAX_BROADCAST_GROUPS) -> DataFrame:
    """``doc_id``, ``survives`` and ``text_hash`` of every text.

    A text survives if another one has the same length and prefix hash.  Up to
    ``max_broadcast_groups`` such groups go to the tasks that read the texts, which
    then hash only the survivors, or all texts if ``hash_all`` asks for it.  Beyond
    that all texts are hashed while they are read, and the groups are joined to
    the hashes by key, which moves no text.
    """
    texts = (docs.select(F.col(id_column).alias("doc_id"), ascii_lower(F.col(text_column)).alias("body"))
             .withColumn("n_bytes", F.octet_length("body"))
             .withColumn("stem", F.xxhash64("n_bytes", F.substring("body", 1, PREFIX_CHARS))))
    groups = saved(texts.groupBy("n_bytes", "stem").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                   .select("stem", F.lit(True).alias("survives")).distinct(), "length-prefix-groups")
    digest = F.unhex(F.sha2("body", 256))
    if groups.count() <= max_broadcast_groups:
        found = texts.join(F.broadcast(groups), "stem", "left").withColumn("survives", F.coalesce("survives", F.lit(False)))
        return saved(found.select("doc_id", "survives", (digest if hash_all else F.when(F.col("survives"), digest)).alias("text_hash")),
                     "text-hashes")
    hashed = saved(texts.select("doc_id", "stem", digest.alias("text_hash")), "text-hashes")
    return saved(lookup_join(hashed, groups, "stem", "left", max_broadcast_groups)
                 .select("doc_id", F.coalesce("survives", F.lit(False)).alias("survives"), "text_hash"), "text-hashes")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     hash_all: bool = False,
                     max_broadcast_groups: int = MAX_BROADCAST_GROUPS) -> DataFrame:
    """Which row of every group of equal texts stays.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty.  Returns one row per input row: ``doc_id``, ``keep_id`` (the largest
    id of its group), ``group_size``, ``kept`` and ``text_hash``, the SHA-256 of
    the lower-cased text.  The hash may be null where length and prefix already
    prove a text unique, unless ``hash_all`` asks for it.  A null id stays only
    if its whole group has null ids; rows that repeat the kept id all stay.
    Only texts that survive the comparison of lengths and prefixes are grouped
    (see :func:`hashed_texts`).
    """
    hashed = hashed_texts(docs, id_column, text_column, hash_all, max_broadcast_groups)
    copies = saved(hashed.where("survives").groupBy("text_hash")
                   .agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"))
                   .where("group_size > 1"), "copy-groups")
    joined = lookup_join(hashed, copies, "text_hash", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_hash")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return without(docs, exact_duplicates(docs).where(~F.col("kept")))


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for it and the hash of its text."""
    found = exact_duplicates(read(spark, folder, "documents"), hash_all=True)
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("text_hash")).alias("text_sha256"))
