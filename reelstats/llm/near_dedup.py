"""Near duplicates by one-permutation MinHash, banded buckets and star edges.

One hash of a document's word shingles fills all MinHash slots: the hash range
is divided into slots and each keeps its smallest value.  Empty slots borrow
from a filled one by a fixed random order (optimal densification), so short
texts keep unbiased signatures.  Documents that agree in a whole band of slots
meet in a bucket.

A bucket proposes a star and not all pairs: its most central member against
the others.  Links are confirmed on the full shingle sets.  Members that miss
the centre narrowly are then compared with the others around it through their
edits, so that the star shape loses no component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import words
from reelstats.llm.common import map_batches, read, saved, without
from reelstats.llm.components import connected_components
from reelstats.operators.skew import lookup_join

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
#: At similarity 0.75 a pair misses all buckets with probability 8e-6.
BANDS, BAND_SLOTS = 60, 6
SLOTS = BANDS * BAND_SLOTS
#: Members at least this similar to a centre are looked at again around it.  Less
#: similar ones meet in buckets without that centre: even where all three share a
#: frequent passage, a linked pair is then missed with a probability below 3e-5.
NEAR_PERCENT = 40
#: Members around a centre that one task compares at once.
BLOCK_MEMBERS = 1000
#: Members that meet one copy of their centre's text; a larger star is split.
STAR_MEMBERS = 200
#: BORROW[i] ranks the slots from which an empty slot i may borrow.
BORROW = np.random.default_rng(5).permuted(np.tile(np.arange(SLOTS, dtype=np.uint16), (SLOTS, 1)), axis=1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct 5-word shingles of every text.

    A text with fewer words has its whole sequence as the only shingle, and
    one without words has none.
    """
    found = words.split(texts)
    known = np.array([xxhash.xxh3_64_intdigest(w) for w in found.vocabulary.to_pylist()], dtype=np.uint64)
    hashes = known[found.codes]
    rolled = np.zeros(max(len(hashes) - SHINGLE_WORDS + 1, 0), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[start:end - SHINGLE_WORDS + 1]))
        elif end > start:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())], dtype=np.uint64))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash slots of a sorted, non-empty shingle set."""
    slot = ((shingles >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)).astype(np.int64)
    filled, at = np.unique(slot, return_index=True)
    out = np.zeros(SLOTS, dtype=np.uint64)
    out[filled] = shingles[at]
    if len(filled) < SLOTS:
        empty = np.ones(SLOTS, dtype=bool)
        empty[filled] = False
        lenders = filled[np.argmin(BORROW[np.ix_(empty, filled)], axis=1)]
        out[empty] = out[lenders]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One bucket key per row and band."""
    bands = signatures.reshape(-1, BANDS, BAND_SLOTS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_SLOTS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys.view(np.int64)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in words.blocks(batches):
        sets = shingle_sets(block.column("text"))
        signatures = np.array([signature(s) if len(s) else np.zeros(SLOTS, np.uint64) for s in sets])
        keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(signatures).ravel()), BANDS)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), keys.cast(pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_id", "bands"])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the full shingle sets of centre ``a`` and member ``b``.

    ``n_a`` and ``n_b`` are their sizes and ``lost`` the number of shingles that
    only ``a`` has.  For pairs close enough to be looked at again, ``edits`` lists
    the shingles that one has and the other lacks.
    """
    for block in words.blocks(batches, "text_b"):
        sets = []
        for side in "ab":
            ids, at, where = np.unique(block.column(side).to_numpy(), return_index=True, return_inverse=True)
            known = shingle_sets(block.column(f"text_{side}").take(pa.array(at)))
            sets.append([known[i] for i in where])
        lost, linked, edits = [], [], []
        for x, y in zip(*sets):
            changed = np.setxor1d(x, y, assume_unique=True)
            union = (len(x) + len(y) + len(changed)) // 2
            shared = union - len(changed)
            lost.append(len(x) - shared)
            linked.append(100 * shared >= MIN_SIMILARITY_PERCENT * union)
            edits.append(changed.view(np.int64) if 100 * shared >= NEAR_PERCENT * union else None)
        yield pa.RecordBatch.from_arrays(
            [block.column("a"), block.column("b"), pa.array([len(x) for x in sets[0]], pa.int64()),
             pa.array([len(y) for y in sets[1]], pa.int64()), pa.array(lost, pa.int64()),
             pa.array(linked, pa.bool_()), pa.array(edits, pa.list_(pa.int64()))],
            ["a", "b", "n_a", "n_b", "lost", "linked", "edits"])


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the outsiders and the members of one block around a centre.

    Sizes and edits against the same centre give the exact number of shingles
    that two members share.  One link for each outsider and component suffices.
    """
    x, y = rows[rows.outsider], rows[~rows.outsider]
    if not len(x) or not len(y):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    owner = np.repeat(np.arange(len(rows)), rows.edits.map(len))
    order = np.concatenate([np.flatnonzero(rows.outsider), np.flatnonzero(~rows.outsider)])
    place = np.argsort(order)[owner]
    _, edit, times = np.unique(np.concatenate(rows.edits.to_numpy()), return_inverse=True, return_counts=True)
    place, edit = place[times[edit] > 1], edit[times[edit] > 1]
    edit = np.unique(edit, return_inverse=True)[1]
    same = np.zeros((len(x), len(y)), dtype=np.float32)
    for start in range(0, int(edit.max(initial=-1)) + 1, 2048):
        here = (edit >= start) & (edit < start + 2048)
        has = np.zeros((len(rows), 2048), dtype=np.float32)
        has[place[here], edit[here] - start] = 1
        same += has[:len(x)] @ has[len(x):].T
    column = lambda part, name: part[name].to_numpy()
    shared = (column(x, "n_a") - column(x, "lost"))[:, None] - column(y, "lost") + same
    union = column(x, "n_b")[:, None] + column(y, "n_b") - shared
    linked = (100 * shared >= MIN_SIMILARITY_PERCENT * union) & (column(x, "component")[:, None] != column(y, "component"))
    i, j = np.nonzero(linked)
    found = pd.DataFrame({"a": column(x, "b")[i], "b": column(y, "b")[j], "component": column(y, "component")[j]})
    return found.drop_duplicates(["a", "component"])[["a", "b"]]


def _links_around(star: DataFrame, components: DataFrame) -> DataFrame:
    """Links that a star misses, between members that lie near the same centre.

    Only members outside the centre's own component are compared, with all
    members near it, block by block: no pair is written unless it is a link.
    """
    near = (star.where("edits is not null").join(components.withColumnRenamed("id", "b"), "b", "left")
            .withColumn("component", F.coalesce("component", "b")))
    own = components.select(F.col("id").alias("a"), F.col("component").alias("own"))
    near = lookup_join(near, own, "a", "left").withColumn("outsider", F.col("component") != F.coalesce("own", "a"))
    blocks = lambda n: F.ceil(n / BLOCK_MEMBERS).cast("int")
    sizes = saved(near.groupBy("a").agg(blocks(F.count(F.lit(1))).alias("blocks"),
                                        blocks(F.count_if("outsider")).alias("outsider_blocks"), F.count(F.lit(1)).alias("n"))
                  .where("outsider_blocks > 0 and n > 1").drop("n"), "star-sizes")
    near = saved(lookup_join(near, sizes, "a").drop("own", "linked"), "near-centres")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    mine = lambda n: F.pmod(F.xxhash64("b"), F.col(n)).cast("int")
    members = near.withColumn("outsider", F.lit(False)).withColumn("i", every("outsider_blocks")).withColumn("j", mine("blocks"))
    outsiders = near.where("outsider").withColumn("j", every("blocks")).withColumn("i", mine("outsider_blocks"))
    return saved(members.unionByName(outsiders).groupBy("a", "i", "j").applyInPandas(_meet, "a long, b long"), "links-around")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with the texts of centre ``a`` and member ``b``.

    A centre of very many members is joined in parts, each with its own copy of
    the centre's text, so that no task gets them all.
    """
    large = saved(pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / STAR_MEMBERS).cast("int").alias("parts"))
                  .where("parts > 1"), "large-stars")
    parts = F.coalesce("parts", F.lit(1))
    members = (lookup_join(pairs, large, "a", "left").withColumn("part", F.pmod(F.xxhash64("b"), parts).cast("int"))
               .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    centres = (texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
               .join(pairs.select("a").distinct(), "a", "left_semi").join(large, "a", "left")
               .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts"))
    return members.join(centres, ["a", "part"]).select("a", "b", "text_a", "text_b")


def _linked_sets(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Components of the shingle sets in ``members`` (bucket, id, size)."""
    # The centre of a bucket is the member that meets most others in all its buckets.
    weight = members.groupBy("id").agg(F.sum("size").alias("weight"))
    centres = members.join(weight, "id").groupBy("bucket").agg(F.max_by("id", F.struct("weight", "id")).alias("centre"))
    pairs = saved(members.join(centres, "bucket").where("id <> centre")
                  .select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(), "candidate-pairs")
    star = saved(map_batches(_with_texts(pairs, texts), _compare, "a long, b long, n_a long, n_b long, lost long, linked boolean, "
                             "edits array<long>"), "compared-pairs")
    links = star.where("linked").select("a", "b")
    components = connected_components(links)
    more = _links_around(star, components)
    return components if more.isEmpty() else connected_components(links.unionByName(more))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of texts linked by similar sets of word shingles.

    Words are separated by white space and compared with A to Z in lower case.
    Two texts are linked if the Jaccard similarity of their distinct 5-word
    shingles is 0.75 or more.  Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether that is the row's own id).  A text without words has no
    shingles and no links.  Rows with a null id have a null component and stay.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sketches = saved(map_batches(
        texts, _sketch, "doc_id long, n_shingles long, set_id binary, bands array<long>"), "sketches")
    # Texts with the same shingles are one node, named by their smallest id.
    some = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = saved(some.groupBy("set_id").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")), "shingle-sets")
    nodes = some.join(sets.select(F.col("id").alias("doc_id"), F.col("set_id").alias("of")), "doc_id").where("set_id = of")
    buckets = nodes.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = saved(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-buckets")
    members = saved(buckets.join(shared, "bucket").distinct(), "bucket-members")
    wanted = saved(members.select(F.col("id").alias("doc_id")).distinct(), "linked-candidates")
    candidates = saved(lookup_join(texts, wanted, "doc_id", "inner").groupBy(F.col("doc_id").alias("id"))
                       .agg(F.first("text").alias("text")), "candidate-texts")
    components = _linked_sets(members, candidates)
    named = (sets.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
             .where("copies > 1 or component <> id").select("set_id", "component"))
    joined = lookup_join(sketches.drop("bands"), saved(named, "set-components"), "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    return without(docs, near_duplicates(docs).where("not kept"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(read(spark, folder, "documents"))
