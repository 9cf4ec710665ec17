"""Segmentation lattices over an existing piece vocabulary, many words at once.

A word's lattice has an edge for every piece that occurs in it.  Words of
similar length are handled together: pieces are looked up by a rolling hash
and the recursions run over positions, with one array operation for all words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import sentencepiece

from reelstats.llm.near_dedup import mix

SPACE = "▁"
GROUP_CELLS = 1 << 16
#: Leading bits of a key that tell most strings which are no piece from the pieces.
SIEVE_BITS = 20


@lru_cache(maxsize=2)
def load(path: str) -> sentencepiece.SentencePieceProcessor:
    """One processor for each model file and Python worker."""
    return sentencepiece.SentencePieceProcessor(model_file=path)


class Lattice:
    """Lattices over ``pieces`` with a log score each.

    ``byte_ids`` are the pieces of the 256 bytes, which spell out characters
    that no piece covers.
    """

    def __init__(self, pieces: list[str], scores: np.ndarray, usable: np.ndarray, byte_ids: np.ndarray):
        self.pieces, self.scores, self.byte_ids = pieces, np.asarray(scores, dtype=np.float64), byte_ids
        ids = np.flatnonzero(usable)
        self.longest = max((len(pieces[i]) for i in ids), default=1)
        keys = np.array([self._key(pieces[i]) for i in ids], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], ids[order]
        self.sieve = np.zeros(1 << SIEVE_BITS, dtype=bool)
        self.sieve[keys >> np.uint64(64 - SIEVE_BITS)] = True
        self.by_text = {pieces[i]: int(i) for i in ids}
        self.written = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for byte, i in enumerate(byte_ids.tolist()):
            self.written[i] = bytes([byte])

    @classmethod
    def from_model(cls, path: str, scores: np.ndarray | None = None) -> Lattice:
        """Pieces of a SentencePiece model, with its own scores unless others are given."""
        model = load(path)
        n = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in n]
        special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in n])
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        return cls(pieces, np.array([model.get_score(i) for i in n]) if scores is None else scores, ~special, byte_ids)

    @staticmethod
    def _mixed(codes: np.ndarray) -> np.ndarray:
        return mix(codes.astype(np.uint64) + np.uint64(0x51ED27))

    def _key(self, piece: str) -> int:
        key = 0
        for c in self._mixed(np.frombuffer(piece.encode("utf-32-le"), dtype=np.uint32)).tolist():
            key = (key * 0x9E3779B97F4A7C15 + c) % (1 << 64)
        return key

    def spelled(self, char: str) -> tuple[float, list[int]]:
        """Score and pieces of a character written as bytes."""
        ids = self.byte_ids[list(char.encode("utf-8", "replace"))]
        return float(self.scores[ids].sum()), ids.tolist()

    def spell(self, ids: Iterable[int]) -> bytes:
        """The UTF-8 bytes that piece ids stand for, blanks included."""
        return b"".join([self.written[i] for i in ids])

    def _find(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the piece with each key; minus infinity and -1 where there is none."""
        scores, ids = np.full(key.shape, -np.inf), np.full(key.shape, -1)
        maybe = np.nonzero(self.sieve[key >> np.uint64(64 - SIEVE_BITS)])
        wanted = key[maybe]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = np.where(self.keys[at] == wanted, self.ids[at], -1)
        ids[maybe] = found
        scores[maybe] = np.where(found >= 0, self.scores[found], -np.inf)
        return scores, ids

    def groups(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]]:
        """(word numbers, lengths, scores, piece ids) of words of similar length.

        Entry l - 1 of the lists has a row for every start of a piece of l
        characters and a column for every word: its score, or minus infinity, and its id.  A character
        spelled in bytes has id -1.
        """
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        start = 0
        while start < len(order):
            widest = int(lengths[order[start]] * 1.25) + 2
            end = min(int(np.searchsorted(lengths[order], widest, side="right")), start + max(1, GROUP_CELLS // widest))
            rows = order[start:end]
            wide = int(lengths[rows[-1]])
            text = "".join([words[i].ljust(wide, "\0") for i in rows.tolist()])
            codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
            codes = np.ascontiguousarray(codes.reshape(len(rows), wide).T)
            mixed = self._mixed(codes)
            key = np.zeros_like(mixed)
            scores, ids = [], []
            for size in range(1, min(self.longest, wide) + 1):
                key = key[:wide - size + 1] * np.uint64(0x9E3779B97F4A7C15) + mixed[size - 1:]
                for found, own in zip((scores, ids), self._find(key)):
                    found.append(own)
            unknown = (ids[0] < 0) & (np.arange(wide)[:, None] < lengths[rows])
            for code in np.unique(codes[unknown]).tolist():
                scores[0][unknown & (codes == code)] = self.spelled(chr(code))[0]
            yield rows, lengths[rows], scores, ids
            start = end

    def log_marginals(self, words: list[str]) -> np.ndarray:
        """Log of the summed probability of all segmentations of each word.

        The forward recursion adds, at every position, the paths over all
        pieces that end there.  The empty word has probability 1.
        """
        out = np.zeros(len(words))
        for rows, lengths, scores, _ in self.groups(words):
            forward = np.full((len(scores[0]) + 1, len(rows)), -np.inf)
            forward[0] = 0
            for end in range(1, len(forward)):
                paths = np.stack([forward[end - size] + scores[size - 1][end - size]
                                  for size in range(1, min(end, len(scores)) + 1)])
                best = paths.max(axis=0)
                safe = np.where(np.isfinite(best), best, 0)
                with np.errstate(divide="ignore"):
                    forward[end] = safe + np.log(np.exp(paths - safe).sum(axis=0))
            out[rows] = forward[lengths, np.arange(len(rows))]
        return out
