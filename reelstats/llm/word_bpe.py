"""Fast token ids for a lower-casing byte-pair vocabulary with word ends.

The tokenizer file decides the ids.  Its merges never cross a word, so each
distinct word is encoded once and the ids are put together with array
operations.  Texts outside Latin-1, where normalization can join characters
across a border, go through the tokenizer whole.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelstats.llm import words

MAX_CACHED_WORDS = 300_000
SPACE, LETTER, NUMBER, OTHER = range(4)


def _kind(code: int) -> int:
    char = chr(code)
    if char.isspace():
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(char)[0], OTHER)


KIND = np.array([_kind(c) for c in range(256)], dtype=np.uint8)
#: White space or not, depending on the library: texts with these take the slow way.
UNSURE = np.zeros(256, dtype=bool)
UNSURE[[0, 0x1C, 0x1D, 0x1E, 0x1F, 0x85]] = True
#: Endings that the vocabulary keeps together with their apostrophe.
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordEncoder:
    """Encodes columns of text with the tokenizer in the file ``path``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, i in vocabulary.items():
            self.ends_word[i] = token.endswith("</w>")
        self.cache: dict[bytes, bytes] = {}

    def _learn(self, new: list[bytes]) -> None:
        """Encode distinct words in one call and cut the ids at the word ends."""
        ids = np.array(self.tokenizer.encode(" ".join(w.decode("latin-1") for w in new), add_special_tokens=False).ids,
                       dtype=np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(new):  # a word that normalization drops or splits
            for word in new:
                one = self.tokenizer.encode(word.decode("latin-1"), add_special_tokens=False).ids
                self.cache[word] = np.array(one, dtype=np.uint32).tobytes()
            return
        raw, start = ids.tobytes(), 0
        for word, end in zip(new, (ends * 4).tolist()):
            self.cache[word] = raw[start:end]
            start = end

    def _latin(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = words.LOWER[np.frombuffer(b"".join(texts), dtype=np.uint8)]
        at = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        if not len(data):
            return np.zeros(0, dtype=np.uint32), at
        kind = KIND[data]
        edge = np.ones(len(data) + 1, dtype=bool)
        np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
        edge[:-1] |= kind == NUMBER
        edge[at] = True
        for p in np.flatnonzero((data == ord("'")) & edge[:-1]).tolist():
            rest = data[p + 1:p + 3].tobytes()
            end = next((p + 1 + len(e) for e in ENDINGS if rest.startswith(e)), 0)
            if end and not edge[p + 2:end].any() and p + 1 not in at:
                edge[p + 1], edge[end] = False, True
        edges = np.flatnonzero(edge)
        found = words.cut(data, edges, kind[edges[:-1]] != SPACE, at)
        vocabulary = found.vocabulary.to_pylist()
        used = np.bincount(found.codes, minlength=len(vocabulary)) > 0
        if len(self.cache) > MAX_CACHED_WORDS:
            self.cache.clear()
        new = [w for w, u in zip(vocabulary, used.tolist()) if u and w not in self.cache]
        if new:
            self._learn(new)
        ids = [self.cache[w] if u else b"" for w, u in zip(vocabulary, used.tolist())]
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
        starts = np.cumsum(lengths) - lengths
        per_word = lengths[found.codes]
        upto = np.concatenate([[0], np.cumsum(per_word)])
        return flat[words.ragged(starts[found.codes], per_word)], upto[found.first]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of every text; null reads as empty."""
        out: list = [None] * len(texts)
        latin, rows = [], []
        for i, text in enumerate(texts.to_pylist()):
            try:
                raw = (text or "").encode("latin-1")
            except UnicodeEncodeError:
                raw = None
            if raw is None or UNSURE[np.frombuffer(raw, dtype=np.uint8)].any():
                out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
            else:
                latin.append(raw)
                rows.append(i)
        ids, at = self._latin(latin)
        for k, i in enumerate(rows):
            out[i] = ids[at[k]:at[k + 1]]
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer file and Python worker."""
    return WordEncoder(path)
