"""Language identification in two steps: language family, then language.

Both steps are one-versus-one linear support vector machines over hashed byte
trigrams.  The first separates families, whose texts differ strongly; the
others tell the related languages within one family apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import words
from reelstats.llm.common import fold, map_batches, read

UNDETERMINED = "und"
FEATURES = 2048
#: Labelled texts to learn from, shared equally between the languages.
TRAIN_ROWS = 6000
#: Families of common languages by ISO 639-1 code.  A language that is not
#: listed belongs to one more family.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "semitic": ["ar", "he", "mt"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

#: Letters by byte: ASCII in lower case, bytes of other characters as they are, all else a space.
LETTER = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in words.LOWER], dtype=np.uint32)


def features(texts: pa.Array) -> np.ndarray:
    """One row of unit length per text from the square roots of its trigram counts."""
    data, at = words.text_bytes(texts)
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    code = LETTER[data]
    hashed = (code[:-2] * np.uint32(0x9E3779B1) + code[1:-1] * np.uint32(0x85EBCA77) + code[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
    for i, (start, end) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        out[i] = np.sqrt(np.bincount(hashed[start:max(end - 2, start)], minlength=FEATURES))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def has_letter(texts: pa.Array) -> np.ndarray:
    """Which texts have a letter of any script."""
    return np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], dtype=bool)


def separate(x: np.ndarray, y: np.ndarray, steps: int = 200, ridge: float = 1e-4) -> np.ndarray:
    """Weights and offset of a linear support vector machine for labels 1 and -1.

    Minimizes the squared hinge loss, both classes weighing the same, by
    accelerated gradient steps.
    """
    centre = x.mean(axis=0)
    x = np.append(x, np.ones((len(x), 1), np.float32), axis=1)
    x[:, :-1] -= centre
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature gives the step size
        v = x.T @ (share * (x @ (v / np.linalg.norm(v))))
    rate = 1 / (2 * np.linalg.norm(v) * 1.05 + ridge)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ridge * ahead - 2 * x.T @ (share * y * slack))
        ahead, w = new + k / (k + 3) * (new - w), new
    return np.append(w[:-1], w[-1] - w[:-1] @ centre).astype(np.float32)


class OneVersusOne:
    """A machine for every pair of classes; most wins decide, then the margins."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((len(self.pairs), x.shape[1] + 1), np.float32)
        for k, (a, b) in enumerate(self.pairs):
            one, other = labels == self.classes[a], labels == self.classes[b]
            self.weights[k] = separate(x[one | other], np.where(one[one | other], 1, -1).astype(np.float32))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class number and confidence from 0 to 1 for every row."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        wins = np.zeros((len(x), len(self.classes)), np.float32)
        least = np.full((len(x), len(self.classes)), 9, np.float32)
        for k, (a, b) in enumerate(self.pairs):
            for c, m in ((a, margins[:, k]), (b, -margins[:, k])):
                wins[:, c] += (m > 0) + 0.5 * np.tanh(m) / len(self.pairs)
                least[:, c] = np.minimum(least[:, c], m)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * least[np.arange(len(x)), best]))


class LanguageModel:
    """Family machines and, for each family, machines between its languages."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([FAMILY_OF.get(language, "other") for language in languages], dtype=object)
        self.families = OneVersusOne(x, families)
        self.within = [OneVersusOne(x[families == f], languages[families == f]) for f in self.families.classes]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        names = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        written = has_letter(texts)
        if self.within and written.any():
            x = features(texts)
            family, sure = self.families.decide(x)
            for k, machines in enumerate(self.within):
                rows = np.flatnonzero(written & (family == k))
                if len(rows):
                    language, own = machines.decide(x[rows])
                    names[rows] = np.array(machines.classes, dtype=object)[language]
                    scores[rows] = sure[rows] * own
        return names.tolist(), scores


def learn(docs: DataFrame, rows: int = TRAIN_ROWS) -> LanguageModel:
    """Fit the machines on about ``rows`` labelled texts (columns ``doc_id``, ``text``, ``lang``).

    Every language gives the same number, or all it has.  Without any labelled
    text, the model answers ``und`` to everything.
    """
    labelled = docs.where("lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.coalesce(*[F.when(F.col("lang") == c, F.lit(min(1.0, rows / len(counts) / n))) for c, n in counts.items()],
                       F.lit(0.0))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            rows = [r.tobytes() for r in features(block.column("text")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([block.column("lang"), pa.array(rows, pa.binary())], ["lang", "x"])

    found = map_batches(sample.select("lang", "text"), encode, "lang string, x binary").toArrow()
    x = np.frombuffer(b"".join(found["x"].to_pylist()), dtype=np.float16).reshape(-1, FEATURES).astype(np.float32)
    return LanguageModel(x, np.array(found["lang"].to_pylist(), dtype=object))


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Predicted language of every row: ``doc_id``, ``lang_pred``, ``score``, ``written``.

    Only the text counts.  A null text and a text without a letter are not
    ``written``; they are ``und`` with score 0.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            names, scores = model.predict(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names, pa.string()), pa.array(scores),
                                              pa.array(has_letter(block.column("text")))],
                                             ["doc_id", "lang_pred", "score", "written"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return map_batches(texts, run, "doc_id long, lang_pred string, score double, written boolean")


def keep_languages(docs: DataFrame, model: LanguageModel, wanted: list[str] | None = None) -> DataFrame:
    """``docs`` without the texts that are in no language, and with missing ``lang`` values predicted.

    A null text and a text without a letter are in no language.  With ``wanted``,
    only documents of these languages stay.  Each row is judged by itself, so
    repeated and null ids make no difference.  A ``lang`` that a model without any
    labelled text cannot tell stays null.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            block = block.filter(pa.array(has_letter(block.column("text"))))
            lang = np.array(block.column("lang").to_pylist(), dtype=object)
            missing = np.array([name is None for name in lang], dtype=bool)
            names, _ = model.predict(block.column("text").filter(pa.array(missing)))
            lang[missing] = [None if name == UNDETERMINED else name for name in names]
            at = block.schema.get_field_index("lang")
            block = block.set_column(at, block.schema.field(at), pa.array(lang, block.schema.field(at).type))
            yield block if wanted is None else block.filter(pa.array([name in wanted for name in lang], pa.bool_()))

    return map_batches(docs, run, docs.schema)


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the folds other than the held-out one."""
    docs = read(spark, folder, "documents")
    model = learn(docs.where(fold("doc_id", 4) != 2))
    return (identify_languages(docs, model)
            .select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"))
