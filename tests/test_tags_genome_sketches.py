"""Tag, genome and sketch analyses: against DuckDB, brute force and error bounds."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
import pytest

from reelstats.functions.text import normalize_tag
from reelstats.plans import genome as gn
from reelstats.plans import sketches as sk
from reelstats.plans import tags as tg
from tests.compare import assert_same_rows, duckdb_result


def _norm(t):
    if t is None or (isinstance(t, float) and math.isnan(t)):
        return None
    n = " ".join(unicodedata.normalize("NFKC", t).lower().split())
    return n or None


def _tables(d):
    return {t: pd.read_parquet(f"{d}/{t}.parquet") for t in
            ["movies", "ratings", "tags", "genome_tags", "genome_scores"]}


def _movie_genres(movies):
    rows = []
    for mid, g in zip(movies.movieId, movies.genres):
        if g is None:
            continue
        for piece in dict.fromkeys(g.split("|")):
            if piece and piece != "(no genres listed)":
                rows.append((mid, piece))
    return pd.DataFrame(rows, columns=["movieId", "genre"])


@pytest.fixture(scope="module")
def odd_pd(odd_dir):
    t = _tables(odd_dir)
    tags = t["tags"].copy()
    tags["tag"] = [_norm(x) for x in tags["tag"]]
    t["ntags"] = tags[tags["tag"].notna()]
    return t


def test_normalize_tag(spark):
    # Made-up tag texts: full-width letters, decomposed accents, odd spaces.
    texts = ["  Dark   Comedy ", "ＣＯＭＥＤＹ", "écomedy", "éCOMEDY", "\tx　y ", "", "   ", None]
    df = spark.createDataFrame([(t,) for t in texts], "tag string")
    got = [r[0] for r in df.select(normalize_tag("tag")).collect()]
    assert got == ["dark comedy", "comedy", "écomedy", "écomedy", "x y", None, None, None]


def test_tag_frequency(spark, odd_dir, odd_pd):
    t = odd_pd["ntags"]
    want = t.groupby("tag").agg(tag_count=("userId", "size"), movie_count=("movieId", "nunique"),
                                user_count=("userId", "nunique")).reset_index()
    assert_same_rows(tg.run_tag_frequency(spark, odd_dir), want)


def test_top_tags_per_movie(spark, odd_dir, odd_pd):
    t = odd_pd["ntags"]
    per = t.groupby(["movieId", "tag"]).userId.nunique().reset_index(name="user_count")
    per = per.sort_values(["movieId", "user_count", "tag"], ascending=[True, False, True])
    per["rank"] = per.groupby("movieId").cumcount() + 1
    want = per[per["rank"] <= 3][["movieId", "rank", "tag", "user_count"]]
    assert_same_rows(tg.run_top_tags_per_movie(spark, odd_dir), want)


def test_tag_genre_profile(spark, odd_dir, odd_pd):
    t = odd_pd["ntags"].merge(_movie_genres(odd_pd["movies"]), on="movieId")
    per = t.groupby(["genre", "tag"]).size().reset_index(name="tag_count")
    per = per.sort_values(["genre", "tag_count", "tag"], ascending=[True, False, True])
    per["rank"] = per.groupby("genre").cumcount() + 1
    want = per[per["rank"] <= 5][["genre", "rank", "tag", "tag_count"]]
    assert_same_rows(tg.run_tag_genre_profile(spark, odd_dir), want)


def test_tag_rating_profile(spark, odd_dir, odd_pd):
    pairs = odd_pd["ntags"][["tag", "movieId"]].drop_duplicates()
    r = odd_pd["ratings"].dropna(subset=["rating"])
    per_movie = r.groupby("movieId").rating.agg(["size", "sum"]).reset_index()
    j = pairs.merge(per_movie, on="movieId", how="left").fillna({"size": 0})
    g = j.groupby("tag").agg(movie_count=("movieId", "size"), rating_count=("size", "sum"),
                             s=("sum", "sum")).reset_index()
    g = g[g.movie_count >= 20]
    g["rating_count"] = g["rating_count"].astype("int64")
    g["avg_rating"] = [s / c if c else None for s, c in zip(g.s, g.rating_count)]
    assert_same_rows(tg.run_tag_rating_profile(spark, odd_dir),
                     g[["tag", "movie_count", "rating_count", "avg_rating"]])


def test_tag_genome_overlap(spark, odd_dir, odd_pd):
    t = odd_pd["ntags"].groupby("tag").agg(tag_count=("userId", "size"),
                                           movie_count=("movieId", "nunique")).reset_index()
    v = odd_pd["genome_tags"].copy()
    v["norm"] = [_norm(x) for x in v.tag]
    j = v.merge(t.rename(columns={"tag": "norm"}), on="norm", how="left").fillna(
        {"tag_count": 0, "movie_count": 0})
    j["tag_count"] = j.tag_count.astype("int64")
    j["movie_count"] = j.movie_count.astype("int64")
    assert_same_rows(tg.run_tag_genome_overlap(spark, odd_dir),
                     j[["tagId", "tag", "tag_count", "movie_count"]])


@pytest.mark.parametrize("name,job,sql", [
    ("genome_top_tags", gn.run_genome_top_tags, gn.GENOME_TOP_TAGS_SQL),
    ("genome_tag_summary", gn.run_genome_tag_summary, gn.GENOME_TAG_SUMMARY_SQL),
], ids=["genome_top_tags", "genome_tag_summary"])
def test_genome_matches_duckdb(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duckdb_result(odd_dir, sql))


def _check_similar(got: pd.DataFrame, want: pd.DataFrame, tol=1e-9):
    assert len(got) == len(want)
    g = got.sort_values(["movieId", "rank"]).reset_index(drop=True)
    w = want.sort_values(["movieId", "rank"]).reset_index(drop=True)
    assert (g.movieId.values == w.movieId.values).all()
    assert (g["rank"].values == w["rank"].values).all()
    assert ((g.similarity - w.similarity).abs() <= tol).all()
    assert ((g.similarity >= 0) & (g.similarity <= 1)).all()
    exact = (g.similar_movieId.values == w.similar_movieId.values)
    # A different partner is only allowed where similarities tie within tolerance.
    for i in (~exact).nonzero()[0]:
        near = w[(w.movieId == w.movieId[i]) & ((w.similarity - w.similarity[i]).abs() <= tol)]
        assert g.similar_movieId[i] in set(near.similar_movieId) or len(near) > 1


@pytest.mark.parametrize("block_rows", [2048, 7])
def test_similar_movies_match_brute_force(spark, odd_dir, block_rows):
    from reelstats.sources.tables import Catalog
    got = gn.similar_movies_genome(Catalog(spark, odd_dir).genome_scores, 10, block_rows).toPandas()
    _check_similar(got, duckdb_result(odd_dir, gn.SIMILAR_MOVIES_GENOME_SQL))


def test_similarity_with_zero_and_sparse_vectors(spark):
    rows = [(1, 1, 1.0), (1, 2, 0.0), (2, 1, 2.0), (3, 2, 1.0), (4, 1, 0.0)]
    df = spark.createDataFrame(rows, "movieId long, tagId long, relevance double")
    got = {(r.movieId, r.rank): (r.similar_movieId, round(r.similarity, 12))
           for r in gn.similar_movies_genome(df, 3, block_rows=2).collect()}
    assert got[(1, 1)] == (2, 1.0)
    assert got[(1, 2)] == (3, 0.0) and got[(1, 3)] == (4, 0.0)
    assert got[(4, 1)] == (1, 0.0)


def _within(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 2)


def test_approx_distinct_raters(spark, sf_mid):
    exact = duckdb_result(sf_mid, "SELECT movieId, count(DISTINCT userId) AS n FROM ratings GROUP BY 1")
    got = sk.run_approx_distinct_raters(spark, sf_mid).toPandas().merge(exact, on="movieId")
    assert len(got) == len(exact)
    assert all(_within(e, n) for e, n in zip(got.approx_user_count, got.n))


def test_approx_genre_users(spark, odd_dir):
    exact = duckdb_result(odd_dir, """
        SELECT g.genre, count(*) AS c, count(DISTINCT r.userId) AS n FROM ratings r
        JOIN (SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies) g USING (movieId)
        WHERE r.rating IS NOT NULL GROUP BY 1""")
    got = sk.run_approx_genre_users(spark, odd_dir).toPandas().merge(exact, on="genre")
    assert len(got) == len(exact)
    assert (got.rating_count == got.c).all()
    assert all(_within(e, n) for e, n in zip(got.approx_user_count, got.n))


def test_approx_movies_tagged_count(spark, odd_dir):
    from reelstats.plans.reports import MOVIES_TAGGED_COUNT_SQL
    exact = duckdb_result(odd_dir, MOVIES_TAGGED_COUNT_SQL).movie_count[0]
    assert _within(sk.run_approx_movies_tagged_count(spark, odd_dir).first()[0], exact)
    from reelstats.sources.tables import Catalog
    assert sk.approx_movies_tagged_count(Catalog(spark, odd_dir).tags, "zzzz").first()[0] == 0


def test_approx_rating_quantiles(spark, odd_dir, odd_pd):
    r = odd_pd["ratings"].dropna(subset=["rating"])
    m = odd_pd["movies"]
    pieces = [(mid, p) for mid, g in zip(m.movieId, m.genres) if g is not None
              for p in dict.fromkeys(g.split("|"))]
    j = r.merge(pd.DataFrame(pieces, columns=["movieId", "genre"]), on="movieId")
    got = sk.run_approx_rating_quantiles(spark, odd_dir).toPandas().set_index("genre")
    assert set(got.index) == set(j.genre)
    for genre, grp in j.groupby("genre"):
        vals = sorted(grp.rating)
        n = len(vals)
        assert got.loc[genre, "rating_count"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "median_rating"), (0.9, "p90_rating")):
            pos = math.ceil(q * n)
            allowed = set(vals[max(0, pos - 1 - slack):min(n, pos + slack)])
            assert got.loc[genre, col] in allowed


def test_approx_top_movies(spark, sf_mid):
    exact = duckdb_result(sf_mid, "SELECT movieId, count(*) AS c FROM ratings GROUP BY 1")
    n = exact.c.sum()
    got = sk.run_approx_top_movies(spark, sf_mid).toPandas()
    must = set(exact[exact.c >= 0.01 * n].movieId)
    never = set(exact[exact.c < 0.005 * n].movieId)
    assert must <= set(got.movieId) and not (set(got.movieId) & never)
    j = got.merge(exact, on="movieId")
    assert ((j.approx_count - j.c).abs() <= 0.001 * n).all()
    assert 415 in must


def test_normalization_of_control_and_space_characters(spark):
    # Made-up texts: every ASCII control and space character around words, plus non-ASCII ones.
    texts = [f"{chr(i)}A{chr(i)}{chr(i)}b{chr(i)}" for i in range(0, 128)]
    texts += ["  MiXeD   Case\\t", "x\x1cy", "\x85z ", "Ｆｕｌｌ", "é", " a ", ""]
    df = spark.createDataFrame([(t,) for t in texts], "tag string")
    got = [r[0] for r in df.select(normalize_tag("tag")).collect()]
    assert got == [_norm(t) for t in texts]


def test_ties_within_and_across_strips_of_a_block(spark, monkeypatch):
    """Similarities are held for three rows at a time; ties go to the smaller id."""
    from reelstats.operators import similarity
    monkeypatch.setattr(similarity, "STRIP_ROWS", 3)
    rows = [(m, t, float((m * t) % 4)) for m in range(40) for t in range(1, 4)]
    df = spark.createDataFrame(rows, "movieId long, tagId long, relevance double")
    got = {(r.movieId, r.rank): r.similar_movieId for r in gn.similar_movies_genome(df, 3, block_rows=10).collect()}
    assert [got[0, r] for r in (1, 2, 3)] == [1, 2, 3]   # an all-zero profile is equally far from all others
    assert [got[5, r] for r in (1, 2, 3)] == [1, 9, 13]
