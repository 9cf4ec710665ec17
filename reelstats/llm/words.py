"""Whole columns of text cut into words with array operations.

Python tasks receive text as Arrow batches.  :func:`blocks` slices them into
pieces of bounded size, and :func:`split` cuts one piece at the borders that a
byte mask names and numbers the distinct words, so that per-word work runs
once for each distinct word of a block and not once for each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 2048

#: White space that separates words: space and the controls tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Byte values with A to Z in lower case; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a block: ``codes[i]`` numbers word i in ``vocabulary``, and
    document d owns the words ``first[d]`` to ``first[d + 1]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; null reads as empty."""
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts) or at[0] == at[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches sliced to about ``size`` bytes of text and at most :data:`BLOCK_ROWS` rows each.

    A longer text makes a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + size, side="right")) - 1)
            end = min(end, start + BLOCK_ROWS)
            yield batch.slice(start, end - start)
            start = end


def cut(data: np.ndarray, edges: np.ndarray, wanted: np.ndarray, at: np.ndarray) -> Words:
    """Words between consecutive ``edges`` of ``data``; ``wanted`` tells which spans count."""
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(edges, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = pieces.dictionary_encode()
    return Words(coded.indices.to_numpy()[wanted], coded.dictionary,
                 np.searchsorted(edges[:-1][wanted], at))


def split(texts: pa.Array, lower: bool = True) -> Words:
    """White-space separated words of every text, A to Z in lower case unless ``lower`` is false."""
    data, at = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, dtype=np.int64), pa.array([], pa.large_binary()), np.zeros(len(at), dtype=np.int64))
    if lower:
        data = LOWER[data]
    space = SPACE[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(space[1:], space[:-1], out=edge[1:-1])
    edge[at] = True
    edges = np.flatnonzero(edge)
    return cut(data, edges, ~space[edges[:-1]], at)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[i] .. starts[i] + lengths[i] - 1 for every i, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)
