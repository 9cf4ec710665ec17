"""Text quality judged by a learned decision list over document statistics.

Every text is reduced to a few counts while it is read.  Sequential covering
then learns rules from labelled documents: a rule grows by adding the threshold
that gains most on two thirds of the rows, is pruned on the last third, and
removes the rows it covers before the next rule is learned.  The finished list
is an ordered Spark conditional expression that anyone can read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import words
from reelstats.llm.common import fold, map_batches, read, saved
from reelstats.llm.near_dedup import mix
from reelstats.operators.skew import lookup_join

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
#: Rules are learned from at most this many labelled documents, chosen by a hash of the id.
MAX_LABELLED = 200_000
#: Cut points tried for each statistic when a rule grows.
MAX_CUTS = 256
MAX_RULES, MAX_CONDITIONS = 32, 6
#: A rule needs this precision on the rows it was pruned on, and this many rows to reject.
MIN_PRECISION, MIN_REJECTED = 0.9, 3

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks"]
#: What rules may test: shares of the counts, so that long and short texts are judged alike.
STATISTICS = {
    "chars_per_word": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"), "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"), "repeated_share": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"), "words_per_line": ("n_words", "n_lines"),
}


def _table(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


_SYMBOL, _MARK = _table(SYMBOLS), _table(b"!\"'(),-./:;=?@[\\]^_`{}~+")
_CAPITAL, _DIGIT = _table(bytes(range(65, 91))), _table(b"0123456789")


def _in_each(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of true flags between consecutive positions ``at``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[at])


def repeated_words(codes: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words lie in a 5-word window that their text has twice or more."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = max(len(codes) - WINDOW_WORDS + 1, 0)
    window = mix(owner[:n].astype(np.uint64) + np.uint64(1))
    for k in range(WINDOW_WORDS):
        window = window * np.uint64(0x9E3779B97F4A7C15) + hashes[codes[k:k + n]]
    start = np.flatnonzero(owner[:n] == owner[WINDOW_WORDS - 1:]) if n else np.zeros(0, dtype=np.int64)
    _, which, times = np.unique(mix(window[start]), return_inverse=True, return_counts=True)
    again = start[times[which] > 1]
    cover = np.zeros(len(codes) + 1, dtype=np.int64)
    cover[again] += 1
    cover[again + WINDOW_WORDS] -= 1  # windows start at different words, so no index repeats
    return np.cumsum(cover)[:-1] > 0


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The :data:`COUNTS` of every text.

    Words are separated by white space.  ``word_chars`` counts characters in
    words, ``n_symbols`` the signs ``#*$%&|<>``, ``n_lines`` lines with a word,
    ``n_dup_lines`` those equal to an earlier line and ``n_repeat_words`` words in
    repeated windows.
    """
    data, at = words.text_bytes(texts)
    found = words.split(texts, lower=False)
    hashes = mix(np.arange(len(found.vocabulary), dtype=np.uint64) + np.uint64(0x51ED27))
    visible = ~words.SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    breaks = np.flatnonzero(data == 10)
    edge[breaks] = edge[breaks + 1] = edge[at] = edge[0] = True
    edges = np.flatnonzero(edge)
    written = _in_each(visible, edges) > 0
    lines = words.cut(data, edges, written, at) if len(data) else found
    n_lines, kinds = np.diff(lines.first), len(lines.vocabulary) + 1
    distinct = np.unique(np.repeat(np.arange(len(texts)), n_lines) * kinds + lines.codes) // kinds
    return {
        "n_words": np.diff(found.first), "word_chars": _in_each(visible & ((data & 0xC0) != 0x80), at),
        "n_symbols": _in_each(_SYMBOL[data], at), "n_dup_lines": n_lines - np.bincount(distinct, minlength=len(texts)),
        "n_repeat_words": _in_each(repeated_words(found.codes, hashes, found.first), found.first), "n_lines": n_lines,
        "n_capitals": _in_each(_CAPITAL[data], at), "n_digits": _in_each(_DIGIT[data], at),
        "n_marks": _in_each(_MARK[data], at)}


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the :data:`COUNTS` of every text; all are 0 for a null or empty text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.blocks(batches):
            counts = count_texts(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *[pa.array(counts[name].astype(np.int64)) for name in COUNTS]], ["doc_id", *COUNTS])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return map_batches(texts, run, ", ".join(["doc_id long", *[f"{name} long" for name in COUNTS]]))


def statistic(name: str) -> Column:
    """One of :data:`STATISTICS` as a column over the counts; 0 where there is nothing to divide by."""
    part, whole = STATISTICS[name]
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))


@dataclass(frozen=True)
class Condition:
    """``statistic`` is at least ``cut``, or at most ``cut`` if ``below``."""

    statistic: str
    cut: float
    below: bool

    def column(self) -> Column:
        value = statistic(self.statistic)
        return value <= self.cut if self.below else value >= self.cut

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.statistic] <= self.cut if self.below else values[self.statistic] >= self.cut

    def __str__(self) -> str:
        return f"{self.statistic} {'<=' if self.below else '>='} {self.cut:g}"


class DecisionList:
    """Rules that reject a text, each a conjunction of conditions, tried in order."""

    def __init__(self, rules: list[list[Condition]]):
        self.rules = rules

    def rule(self) -> Column:
        """Number of the first rule that holds, from 1; null where none does and the text stays."""
        verdict = F.when(F.lit(False), F.lit(0))
        for number, conditions in enumerate(self.rules, 1):
            verdict = verdict.when(reduce(and_, [c.column() for c in conditions]), F.lit(number))
        return verdict

    def __str__(self) -> str:
        return "\n".join([f"{k}. reject if {' and '.join(map(str, rule))}" for k, rule in enumerate(self.rules, 1)] + ["keep"])


def _covered(rule: list[Condition], values: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(and_, [c.holds(values) for c in rule], np.ones(len(next(iter(values.values()))), dtype=bool))


def grow(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the condition with the greatest information gain until no good row is covered."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < MAX_CONDITIONS and (~bad[inside]).any() and bad[inside].any():
        before = np.log2(bad[inside].mean())
        best, gain = None, 1e-9
        for name, column in values.items():
            order = np.argsort(column[inside], kind="stable")
            x, y = column[inside][order], bad[inside][order]
            borders = np.flatnonzero(np.diff(x)) + 1
            borders = borders[np.linspace(0, len(borders) - 1, min(len(borders), MAX_CUTS)).astype(int)]
            low = np.concatenate([[0], np.cumsum(y)])[borders]
            for below, hit, size in ((True, low, borders), (False, y.sum() - low, len(x) - borders)):
                gains = hit * (np.log2(np.maximum(hit, 1e-9) / size) - before)
                k = int(gains.argmax()) if len(gains) else -1
                if k >= 0 and gains[k] > gain:
                    best, gain = Condition(name, float((x[borders[k]] + x[borders[k] - 1]) / 2), below), gains[k]
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(values)
    return rule


def prune(rule: list[Condition], values: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Drop final conditions while that does not lower the worth on rows the rule was not grown on."""
    def worth(part: list[Condition]) -> float:
        hit = bad[_covered(part, values)]
        return (2 * hit.sum() - len(hit)) / max(len(hit), 1)

    kept = rule[:max(range(len(rule) + 1), key=lambda n: (worth(rule[:n]), -n))]
    return list({(c.statistic, c.below): c for c in kept}.values())  # a later cut is the tighter one


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, seed: int = 5) -> DecisionList:
    """Ordered rules for the rows marked ``bad``; none if there are too few to learn from."""
    rules: list[list[Condition]] = []
    part = np.random.default_rng(seed).permutation(len(bad)) % 3
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < MAX_RULES and bad[left].sum() >= MIN_REJECTED:
        pick = lambda rows: ({name: column[rows] for name, column in values.items()}, bad[rows])
        rule = grow(*pick(left & (part > 0)))
        rule = prune(rule, *pick(left & (part == 0)))
        hit = _covered(rule, values) & left
        if not rule or bad[hit].sum() < MIN_REJECTED or bad[hit].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~hit
    return DecisionList(rules)


def fails_basics() -> Column:
    """Whether a text has under 10 words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def learn(counted: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DecisionList:
    """A decision list from ``labels`` (``doc_id``, ``quality`` 0 or 1) and counts of texts.

    Texts that fail the basics need no rule and teach none.
    Beyond ``max_labelled`` labelled rows, those with the smallest hash of the id
    are used.  Null labels are left out.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    rows = (lookup_join(counted.where(~fails_basics()), known, "doc_id").select("doc_id", "quality", *[statistic(name).alias(name) for name in STATISTICS])
            .orderBy(F.xxhash64("doc_id"), *STATISTICS, "quality").limit(max_labelled).toPandas())
    return learn_rules({name: rows[name].to_numpy(dtype=float) for name in STATISTICS}, rows["quality"].to_numpy() == 0)


def judge(counted: DataFrame, rules: DecisionList) -> DataFrame:
    """``counted`` with ``base_failed``, ``rule`` (the rule that rejects the text) and ``kept``.

    Texts that fail the basics are not kept, whatever the rules say.
    """
    return (counted.withColumn("base_failed", fails_basics()).withColumn("rule", rules.rule())
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def run_judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, learned from three folds of four."""
    counted = saved(text_statistics(read(spark, folder, "documents")), "text-statistics")
    labels = read(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    return judge(counted, learn(counted, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
