"""Column functions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.functions.columns import contains_word, genre_count, genre_pieces, movie_genre_set

# Made-up pieces of tag text: the word in several cases, near misses, letters,
# a combining accent, digits of two scripts, underscore, spaces, punctuation.
TAG_PIECES = ["comedy", "COMEDY", "Comedy", "tragi", "x", "é", "́", "1", "٣", "_",
              " ", "-", "!", "ｃｏｍｅｄｙ", "(", "日"]

GENRE_PIECES = ["Drama", "drama", "Comedy", "", "(no genres listed)", " Sci-Fi", "Film-Noir"]


def _word_char(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd" or ch == "_"


def _touched(before: str) -> bool:
    """Whether ``before`` ends in a word character, with or without accents of its own."""
    while before and unicodedata.category(before[-1]) == "Mn":
        before = before[:-1]
    return bool(before) and _word_char(before[-1])


def _contains_word(text: str, word: str) -> bool:
    low, w = text.lower(), word.lower()
    start = low.find(w)
    while start >= 0:
        end = start + len(w)
        before_ok = not _touched(text[:start])
        after_ok = end == len(text) or not (_word_char(text[end]) or unicodedata.category(text[end]) == "Mn")
        if before_ok and after_ok:
            return True
        start = low.find(w, start + 1)
    return False


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TAG_PIECES), min_size=1, max_size=6).map("".join),
                min_size=40, max_size=80))
def test_whole_word_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "tag string")
    got = [r[0] for r in df.select(contains_word("tag", "comedy")).collect()]
    assert got == [_contains_word(t, "comedy") for t in texts]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(st.sampled_from(GENRE_PIECES), min_size=1, max_size=5).map("|".join),
                min_size=20, max_size=60))
def test_genre_splitting_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "genres string")
    rows = df.select(genre_pieces("genres").alias("p"), genre_count("genres").alias("n"),
                     movie_genre_set("genres").alias("s")).collect()
    for text, row in zip(texts, rows):
        pieces = text.split("|")
        assert row.p == pieces
        assert row.n == len(pieces)
        clean = [p for p in dict.fromkeys(pieces) if p and p != "(no genres listed)"]
        assert row.s == clean
