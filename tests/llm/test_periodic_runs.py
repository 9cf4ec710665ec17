"""Periodic runs against a search of all periods, on small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from reelstats.llm import periodic_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, found by trying every period at every word."""
    found: dict = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_runs_of_random_words(kinds):
    rng = np.random.default_rng(kinds)
    for _ in range(300):
        texts = []
        for n in rng.integers(0, 80, 4).tolist():
            a = rng.integers(0, n + 1)
            tail = rng.integers(0, kinds, (n - a) // int(rng.integers(3, 9)) + 1)
            texts.append(np.concatenate([rng.integers(0, kinds, a), np.resize(tail, n - a)]))
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        start, end, period = periodic_runs.find_runs(np.concatenate(texts), first)
        assert list(zip(start, end - start, period)) == [
            (s + at, length, q) for t, at in zip(texts, first.tolist()) for s, length, q in every_run(t.tolist())]


def test_texts_with_odd_rows_and_a_repeated_id(spark):
    """Made-up texts: nulls, no words, one word many times, nested runs, equal words in other cases."""
    texts = [None, "", " \n\t ", "a b " * 7 + "c", "word " * 50_000, "A a " * 3, "x " + "a a a a a a b " * 4 + "y", "é　é é é é é é", "one two three"]
    docs = spark.createDataFrame([(i % 8, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, length int")
    found = periodic_runs.periodic_runs(docs)
    got = sorted((r["doc_id"], r["collapsed"], [tuple(x) for x in r["runs"]]) for r in found.collect())
    want = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = every_run(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for s, length, q in runs for k in range(s + q, s + length)}
        want.append((i % 8, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), runs))
    assert got == sorted(want)
    rows = {r["doc_id"]: r for r in periodic_runs.summarize_runs(found).where("doc_id in (1, 3)").collect()}
    assert (rows[1]["n_runs"], rows[1]["start"], rows[1]["exponent_milli"]) == (0, None, None)
    assert rows[1]["runs_sha256"] == rows[1]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert tuple(rows[3])[1:5] == (1, 0, 14, 2) and rows[3]["exponent_milli"] == 7000
    assert rows[3]["runs_sha256"] == hashlib.sha256(b"0,14,2\n").hexdigest()
    assert periodic_runs.summarize_runs(periodic_runs.periodic_runs(docs.limit(0))).count() == 0
