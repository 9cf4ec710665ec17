"""Aligned token ids against whole texts encoded and compared token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise

import pytest

from reelstats.llm import token_alignment
from reelstats.llm.common import saved
from reelstats.llm.lm_scoring import PIECES

#: Made-up texts: white space of all kinds, special tokens as text, signs no vocabulary has, one very long word.
TEXTS = [None, "", "one two, don't 's", "▁x y", "a  b", "a \n\n  b  ", "tab\t x", " lead", "\n", "  ", "<|endoftext|> a<s> </s>",
         "　 　x  y", "中文 é’ a", "a\0b", "\U0001F9FF ½ ﬁ", "aaaa" * 5000, "\x1c a \x85 b", "one two, don't 's"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (token_alignment.BYTE_PAIRS, PIECES)]


def compare_tokens(own, text):
    """(ids of both sides, groups, links) of one text, or None if an encoding does not spell it."""
    sides = [own.first.encode(" " + text, add_special_tokens=False).ids, own.second.encode(text)]
    spelled = [[written[i] for i in ids] for written, ids in zip(own.written, sides)]
    if any(b"".join(tokens) != (" " + text).encode() for tokens in spelled):
        return None
    ends = [list(accumulate(map(len, tokens), initial=0)) for tokens in spelled]
    groups = [[",".join(str(i) for i, e in zip(ids, own_ends[1:]) if low < e <= high) for ids, own_ends in zip(sides, ends)]
              for low, high in pairwise(sorted(set(ends[0]) & set(ends[1])))]
    links, j = [], 0
    for a, (low, high) in zip(sides[0], pairwise(ends[0])):
        while ends[1][j + 1] <= low:
            j += 1
        k = j
        while k < len(sides[1]) and ends[1][k] < high:
            links.append((a, sides[1][k]))
            k += 1
    return *map(len, sides), groups, links


@pytest.mark.parametrize("frequent", [1, 100_000])
def test_alignment_of_odd_texts(spark, files, monkeypatch, frequent):
    """Run once with all pair counts sent to the tasks and once with nearly all joined."""
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    own = token_alignment.Aligner(*files)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    aligned = saved(token_alignment.align_texts(docs, *files), "aligned")
    got = {r["doc_id"]: r.asDict() for r in token_alignment.weigh_links(aligned, len(own.written[0])).collect()}
    plain = {i: compare_tokens(own, t) if t else None for i, t in enumerate(TEXTS)}
    count = Counter(link for found in plain.values() if found for link in set(found[3]))
    top: Counter = Counter()
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    assert len(got) == len(TEXTS)
    for i, found in plain.items():
        numbers = [got[i][name] for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
        if found is None:
            assert numbers == [0] * 6 and got[i]["groups_hash"] is None
            continue
        n_a, n_b, groups, links = found
        assert numbers == [n_a, n_b, len(groups), len(links), sum(count[x] == top[x[0]] for x in links), sum(count[x] for x in links)]
        assert got[i]["groups_hash"].lower() == hashlib.sha256(";".join(map("|".join, groups)).encode()).hexdigest()


def test_no_texts(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.weigh_links(token_alignment.align_texts(none, *files), 50257).count() == 0
