"""Quality counts against a plain count, and learned rules on made-up and held-out documents."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from reelstats.llm import quality_rules
from reelstats.llm.common import fold, read


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    times = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), len(lines)


def test_counts_of_odd_and_random_texts():
    rng = np.random.default_rng(4)
    texts = [None, "", " \n ", "a b c d e " * 3, "one\none\n\n one\n\n", "é|ß #\n中文 &", "x" * 5000, "A a\r\nA a\n", "1, 2; 3!\n"]
    texts += ["".join(rng.choice(["a", "b", " ", "\n", "*", "É"], rng.integers(0, 90))) for _ in range(200)]
    got = quality_rules.count_texts(pa.array(texts))
    assert list(zip(*[got[name].tolist() for name in quality_rules.COUNTS[:6]])) == [plain_counts(t) for t in texts]


def test_rules_cover_what_was_marked():
    """Made-up statistics: bad rows have many signs, or capitals in short lines."""
    rng = np.random.default_rng(2)
    values = {name: rng.random(4000) for name in ("signs", "capitals", "line")}
    bad = (values["signs"] > 0.9) | ((values["capitals"] > 0.8) & (values["line"] < 0.3))
    rules = quality_rules.learn_rules(values, bad).rules
    hit = np.any([quality_rules._covered(rule, values) for rule in rules], axis=0)
    assert (hit == bad).mean() > 0.98 and len(rules) <= 6
    assert quality_rules.learn_rules(values, np.zeros(4000, dtype=bool)).rules == []
    assert quality_rules.learn_rules({name: v[:0] for name, v in values.items()}, bad[:0]).rules == []


def test_verdicts_on_held_out_documents(spark, sf_mid):
    counted = quality_rules.text_statistics(read(spark, sf_mid, "documents"))
    labels = read(spark, sf_mid, "labels")
    judged = quality_rules.judge(counted, quality_rules.learn(counted, labels.where(fold("doc_id", 4) != 2)))
    rows = judged.join(labels, "doc_id").where(fold("doc_id", 4) == 2).collect()
    good, poor = ([r["kept"] for r in rows if r["quality"] == q] for q in (1, 0))
    assert np.mean(good) >= 0.95 and np.mean(poor) <= 0.1


def test_tables_without_rows_labels_or_ids(spark):
    schema = "doc_id long, text string, quality string, rule int"
    docs = spark.createDataFrame([(1, "a b " * 9, "clash", 1), (1, None, "clash", 1), (None, "one two three four five six seven eight nine ten", None, 2)], schema)
    labels = spark.createDataFrame([(1, None), (None, 0)], "doc_id long, quality int")
    for rows, size in ((docs, 3), (docs.limit(0), 0)):
        counted = quality_rules.text_statistics(rows)
        judged = quality_rules.judge(counted, quality_rules.learn(counted, labels)).collect()
        assert len(judged) == size and {r["n_words"]: r["kept"] for r in judged} == ({18: False, 0: False, 10: True} if size else {})
