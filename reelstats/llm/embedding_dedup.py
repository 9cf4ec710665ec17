"""Near-duplicate vectors found through randomly rotated binary codes.

A random rotation spreads every vector evenly over all coordinates; the signs
of the rotated coordinates, one bit each, are its code, and a stored factor says
how well the code matches the vector.  Code and factor give an unbiased estimate
of the inner product with any other vector, and bounds on its error.

Codes are stored once.  Blocks of vectors are compared through codes alone; full
vectors are fetched only for those with a pair that may reach the threshold, and
only such pairs are computed exactly, in double precision.  The bounds always
hold, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.common import map_batches, read, saved
from reelstats.llm.components import connected_components
from reelstats.operators.skew import lookup_join

MIN_COSINE = 0.93
BLOCK_VECTORS = 2048
#: Room for rounding in the estimates, which are kept in single precision.
SLACK = 1e-4
#: Most labels whose numbers of blocks are broadcast.
MAX_LABELS = 1_000_000


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """The same random rotation for all vectors of one size."""
    q, r = np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> dict[str, np.ndarray]:
    """Codes of unit vectors (rows), for both roles in a comparison.

    ``bits`` and ``factor`` describe the coded vector.  ``levels`` and ``step`` are the
    rotated vector in 8-bit steps, to compare with the bits of others, and
    ``error`` is the length of what the rounding took away.
    """
    rotated = unit @ rotation(unit.shape[1])
    step = np.abs(rotated).max(axis=1) / 127
    levels = np.rint(rotated / step[:, None]).astype(np.int8)
    return {"bits": np.packbits(rotated >= 0, axis=1), "factor": np.abs(rotated).sum(axis=1) / np.sqrt(unit.shape[1]),
            "levels": levels, "step": step, "error": np.linalg.norm(rotated - levels * step[:, None], axis=1)}


def estimate(levels: np.ndarray, step: np.ndarray, bits: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Unbiased estimates of the inner products of rounded vectors (rows) with coded ones (columns)."""
    size = levels.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    along = levels.astype(np.float32) @ signs.T * (step / np.sqrt(size)).astype(np.float32)[:, None]
    return along / factor.astype(np.float32)


def tolerance(error: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """How far an estimate can lie below the threshold for vectors that reach it.

    A code is ``factor`` times its vector plus a remainder at right angles to it.
    Only the part of the other vector outside the coded one's direction meets
    that remainder, and at the threshold this part has a known length.
    """
    aside = np.sqrt(1 - MIN_COSINE ** 2) * np.sqrt(np.maximum(1 - factor ** 2, 0))
    return ((error[:, None] + aside) / factor + SLACK).astype(np.float32)


def _stack(column: pd.Series, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=dtype).reshape(len(column), -1)


def _candidates(rows: pd.DataFrame) -> pd.DataFrame:
    """Vectors of two blocks with a pair that may be linked, judged by codes.

    ``partners`` has one bit for each such vector of the right block, by rising
    id, that says whether the pair must be computed.
    """
    rows = rows.sort_values("id", ignore_index=True)
    left, right = (rows[rows["side"].isin([side, "both"])] for side in ("left", "right"))
    near = np.zeros((len(left), len(right)), dtype=bool)
    if near.size:
        levels, bits, factor = _stack(left["levels"], np.int8), _stack(right["bits"], np.uint8), right["factor"].to_numpy()
        for start in range(0, len(left), 512):
            part = slice(start, start + 512)
            near[part] = (estimate(levels[part], left["step"].to_numpy()[part], bits, factor)
                          + tolerance(left["error"].to_numpy()[part], factor) >= MIN_COSINE)
    within = bool((rows["side"] == "both").any())
    if within:
        near = np.triu(near, 1)
    wanted = near.any(axis=1), near.any(axis=0)
    if within:
        wanted = (wanted[0] | wanted[1],) * 2
    found = left[wanted[0]].assign(partners=[b.tobytes() for b in np.packbits(near[wanted[0]][:, wanted[1]], axis=1)])
    if not within:
        found = pd.concat([found, right[wanted[1]].assign(partners=None)])
    return found[["label", "size", "i", "j", "side", "id", "partners"]]


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links among the candidates of two blocks: for each vector the linked copies and one
    smaller id that it is connected to."""
    rows = rows.sort_values("id", ignore_index=True)
    unit = _stack(rows["unit"], np.float64)
    left, right = (np.flatnonzero(rows["side"].isin([side, "both"])) for side in ("left", "right"))
    pairs = max((1 << 22) // unit.shape[1], 1)
    a, b = [], []
    for x, partners in zip(left, rows["partners"][left]):
        near = right[np.flatnonzero(np.unpackbits(np.frombuffer(partners, np.uint8), count=len(right)))]
        for start in range(0, len(near), pairs):
            part = near[start:start + pairs]
            good = part[np.einsum("ij,j->i", unit[part], unit[x]) >= MIN_COSINE]
            a.append(np.full(len(good), x))
            b.append(good)
    a, b = np.concatenate([*a, *b]), np.concatenate([*b, *a])  # count both ends
    linked = np.bincount(a, weights=rows["copies"].to_numpy()[b], minlength=len(rows)).astype(np.int64)
    root = np.arange(len(rows))
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        new = new[new]
        if (new == root).all():
            break
        root = new
    keep = linked > 0
    return pd.DataFrame({"id": rows["id"][keep], "linked": linked[keep], "root": rows["id"].to_numpy()[root[keep]]})


def _encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.array([len(u) for u in batch.column("unit").to_pylist()])
        for length in np.unique(lengths):
            some = batch.filter(pa.array(lengths == length))
            codes = encode(_stack(pd.Series(some.column("unit").to_pylist()), np.float64))
            packed = [pa.array([row.tobytes() for row in c], pa.binary()) if c.ndim == 2 else pa.array(c) for c in codes.values()]
            yield pa.RecordBatch.from_arrays(
                [*[some.column(c) for c in ("id", "label")], pa.array(np.full(some.num_rows, length // 8, np.int32)), *packed],
                ["id", "label", "size", *codes])


def pair_blocks(codes: DataFrame) -> DataFrame:
    """``codes`` dealt into blocks, once for each pair of blocks (``i``, ``j``) of the same label that must meet.

    Every row carries only what its side of the comparison needs.
    """
    blocks = codes.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    side = F.when(F.col("own") == F.col("other"), "both").when(F.col("own") < F.col("other"), "left").otherwise("right")
    left, right = F.col("side") != "right", F.col("side") != "left"
    return (codes.join(F.broadcast(blocks) if blocks.count() <= MAX_LABELS else blocks, ["label", "size"])
            .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("side", side)
            .select("label", "size", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "side", "id",
                    *[F.when(left, F.col(c)).alias(c) for c in ("levels", "step", "error")],
                    *[F.when(right, F.col(c)).alias(c) for c in ("bits", "factor")]))


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label") -> DataFrame:
    """Vectors of the same label linked by a cosine of 0.93 or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether that is its own id).  Rows with a null label or id, and vectors
    that are null, empty, zero or hold null or non-finite components, have no
    links.  Vectors of different sizes are not compared.

    Equal vectors are compared once.  Within a label, blocks of codes meet in
    pairs, so a large label is spread over many tasks.
    """
    def normalize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for vector in batch.column("vector").to_pylist():
                x = np.array([np.nan if v is None else v for v in vector or [np.nan]], dtype=np.float64)
                x = x / (np.abs(x).max() or np.nan)
                units.append((x / np.linalg.norm(x)).tobytes() if np.isfinite(x).all() else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(units, pa.binary())],
                                             ["id", "label", "unit"])

    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    units = saved(map_batches(rows, normalize, "id long, label string, unit binary").withColumn(
        "same", F.when(F.col("label").isNotNull() & F.col("id").isNotNull() & F.col("unit").isNotNull(),
                       F.sha2(F.concat(F.encode("label", "utf-8"), F.lit(b"\0"), "unit"), 256))), "unit-vectors")
    distinct = saved(units.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("unit").alias("unit")), "distinct-vectors")
    codes = saved(map_batches(distinct.select("id", "label", "unit"), _encode_batches,
                              "id long, label string, size int, bits binary, factor double, levels binary, step double, error double"),
                  "vector-codes")
    block = ["label", "size", "i", "j"]
    survivors = saved(pair_blocks(codes).groupBy(*block).applyInPandas(
        _candidates, "label string, size int, i int, j int, side string, id long, partners binary"), "candidate-vectors")
    met = saved(survivors.join(distinct.select("id", "copies", "unit"), "id").groupBy(*block)
                .applyInPandas(_links, "id long, linked long, root long"), "vector-links")
    components = connected_components(met.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (distinct.select("same", "id", "copies").join(met.groupBy("id").agg(F.sum("linked").alias("linked")), "id", "left")
             .join(components, "id", "left").where("copies > 1 or linked is not null")
             .select("same", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    joined = lookup_join(units.select("id", "same"), saved(found, "linked-vectors"), "same", "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def run_near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its links and its group."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))
