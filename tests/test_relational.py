"""Relational steps, scalar functions and scans, against DuckDB and by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstats.functions.columns import contains_word, date_text_to_epoch, midnight_epoch
from reelstats.operators.skew import frequent_keys, salted_join
from reelstats.plans import relational as rel
from reelstats.plans import scalars, scans
from reelstats.sources.csv_sink import read_single_csv, write_single_csv
from reelstats.sources.tables import SCHEMAS, read_csv_table
from tests.compare import assert_same_rows, duckdb_result

CASES = [
    ("project_columns", rel.run_project_columns, rel.PROJECT_COLUMNS_SQL, False),
    ("derive_columns", rel.run_derive_columns, rel.DERIVE_COLUMNS_SQL, False),
    ("filter_regex", rel.run_filter_regex, rel.FILTER_REGEX_SQL, False),
    ("filter_word", rel.run_filter_word, rel.FILTER_WORD_SQL, False),
    ("filter_not_contains", rel.run_filter_not_contains, rel.FILTER_NOT_CONTAINS_SQL, False),
    ("filter_date_range", rel.run_filter_date_range, rel.FILTER_DATE_RANGE_SQL, False),
    ("join_left", rel.run_join_left, rel.JOIN_LEFT_SQL, False),
    ("join_inner", rel.run_join_inner, rel.JOIN_INNER_SQL, False),
    ("join_top_n", rel.run_join_top_n, rel.JOIN_TOP_N_SQL, False),
    ("group_sum", rel.run_group_sum, rel.GROUP_SUM_SQL, False),
    ("group_count", rel.run_group_count, rel.GROUP_COUNT_SQL, False),
    ("group_avg", rel.run_group_avg, rel.GROUP_AVG_SQL, False),
    ("global_avg", rel.run_global_avg, rel.GLOBAL_AVG_SQL, False),
    ("global_sum", rel.run_global_sum, rel.GLOBAL_SUM_SQL, False),
    ("distinct_values", rel.run_distinct_values, rel.DISTINCT_VALUES_SQL, False),
    ("dedup_by_key", rel.run_dedup_by_key, rel.DEDUP_BY_KEY_SQL, False),
    ("sort_asc", rel.run_sort_asc, rel.SORT_ASC_SQL, True),
    ("sort_desc", rel.run_sort_desc, rel.SORT_DESC_SQL, True),
    ("top_n", rel.run_top_n, rel.TOP_N_SQL, True),
    ("extract_regex", scalars.run_extract_regex, scalars.EXTRACT_REGEX_SQL, False),
    ("split_delimited", scalars.run_split_delimited, scalars.SPLIT_DELIMITED_SQL, False),
    ("array_length", scalars.run_array_length, scalars.ARRAY_LENGTH_SQL, False),
    ("explode_array", scalars.run_explode_array, scalars.EXPLODE_ARRAY_SQL, False),
    ("explode_array_outer", scalars.run_explode_array_outer, scalars.EXPLODE_ARRAY_OUTER_SQL, False),
    ("scan_movies", scans.run_scan_movies, scans.SCAN_MOVIES_SQL, False),
    ("scan_ratings", scans.run_scan_ratings, scans.SCAN_RATINGS_SQL, False),
    ("scan_tags", scans.run_scan_tags, scans.SCAN_TAGS_SQL, False),
    ("scan_links", scans.run_scan_links, scans.SCAN_LINKS_SQL, False),
    ("scan_genome_scores", scans.run_scan_genome_scores, scans.SCAN_GENOME_SCORES_SQL, False),
    ("scan_genome_tags", scans.run_scan_genome_tags, scans.SCAN_GENOME_TAGS_SQL, False),
    ("sink_csv", scans.run_sink_csv, scans.SINK_CSV_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name, job, sql, ordered):
    assert_same_rows(job(spark, odd_dir), duckdb_result(odd_dir, sql), ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered",
                         [c for c in CASES if c[0] in ("join_left", "sort_asc", "top_n", "group_avg")],
                         ids=["join_left", "group_avg", "sort_asc", "top_n"])
def test_matches_duckdb(spark, sf_mid, name, job, sql, ordered):
    assert_same_rows(job(spark, sf_mid), duckdb_result(sf_mid, sql), ordered=ordered)


# Made-up tag texts: phrases, case variants and near misses of a word.
WORD_CASES = [
    ("Comedy", True), ("dark comedy", True), ("COMEDY-drama", True), ("Comedy!", True),
    (" comedy ", True), ("comedy (sort of)", True), ("tragicomedy", False),
    ("comedy_club", False), ("comedyish", False), ("écomedy", False),
    ("écomedy", False), ("ｃｏｍｅｄｙ", False), ("", False), (None, False),
    ("comedy1", False), ("١comedy", False), ("日本comedy", False), ("a.comedy", True),
    ("a \u0301comedy", True), ("\u0301comedy", True), ("e\u0301\u0302comedy", False), ("comedy\u0301", False), ("\u0915\u093ecomedy", True),
]


def test_whole_word_match(spark):
    df = spark.createDataFrame([(t,) for t, _ in WORD_CASES], "tag string")
    got = [r[0] for r in df.select(contains_word("tag", "comedy")).collect()]
    assert got == [want for _, want in WORD_CASES]


def test_date_bounds_in_any_zone():
    assert midnight_epoch("03/05/2012") == 1330905600
    assert midnight_epoch("3/5/2012") == 1330905600
    assert midnight_epoch("08/27/2012") == 1346025600
    assert midnight_epoch("3/5/2012", "America/Denver") == 1330930800
    for bad in ["02/30/2012", "13/01/2012", "2012-03-05", ""]:
        with pytest.raises(ValueError):
            midnight_epoch(bad)


def test_date_texts_to_epoch_column(spark):
    df = spark.createDataFrame([("3/5/2012",), ("03/05/2012",), ("12/31/1999",), (None,)], "d string")
    got = [r[0] for r in df.select(date_text_to_epoch("d")).collect()]
    assert got == [1330905600, 1330905600, 946598400, None]
    bad = spark.createDataFrame([("02/30/2012",)], "d string")
    with pytest.raises(Exception):
        bad.select(date_text_to_epoch("d")).collect()


def test_salted_join_equals_plain_join(spark):
    big = spark.createDataFrame(
        [(i, 1 if i % 3 else i % 50, float(i % 7)) for i in range(3000)] + [(9000, 777, None)],
        "userId long, movieId long, rating double")
    small = spark.createDataFrame([(k, f"g{k}") for k in range(0, 50)] + [(1, "again")],
                                  "movieId long, genres string")
    hot = frequent_keys(big, "movieId", share=0.05, sample_fraction=0.5)
    assert 1 in hot
    for how in ("inner", "left"):
        want = sorted(map(tuple, big.join(small, "movieId", how).collect()), key=repr)
        got = sorted(map(tuple, salted_join(big, small, "movieId", how, hot, salts=8).collect()), key=repr)
        assert got == want


def test_lookup_join_takes_either_path_with_the_same_result(spark):
    from reelstats.operators.skew import lookup_join
    big = spark.createDataFrame([(i, 1 if i % 3 else i % 40) for i in range(4000)], "userId long, movieId long")
    small = spark.createDataFrame([(k, f"g{k}") for k in range(0, 30)], "movieId long, genres string")
    want = sorted(map(tuple, big.join(small, "movieId", "left").collect()), key=repr)
    for bound in (0, 1000):   # 0 forces the salted shuffle join
        got = lookup_join(big, small, "movieId", "left", max_broadcast_rows=bound)
        assert sorted(map(tuple, got.collect()), key=repr) == want


def test_frequent_keys_of_empty_input(spark):
    empty = spark.createDataFrame([], "movieId long")
    assert frequent_keys(empty, "movieId") == []


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up titles with quotes, commas, spaces, line breaks and non-Latin text.
    rows = [(1, ' lead, "q" ', "A|B"), (2, "", None), (3, "Ünïcode 日本", "x\ny"),
            (4, '""', " "), (None, None, "")]
    df = spark.createDataFrame(rows, SCHEMAS["movies"])
    folder = os.path.join(scratch, "out")
    for _ in range(2):   # the second write replaces the first
        write_single_csv(df, folder)
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    back = read_single_csv(spark, folder, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_empty_result_writes_header_only(spark, scratch):
    folder = os.path.join(scratch, "empty")
    write_single_csv(spark.createDataFrame([], SCHEMAS["movies"]), folder)
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
        assert fh.read().strip() == "movieId,title,genres"


def test_csv_reader_binds_by_position_and_nulls_bad_values(spark, scratch):
    path = os.path.join(scratch, "links.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a,b,c\n1,0100001,501\n2,0100002,\nx,3,4\n5\n")
    got = [tuple(r) for r in read_csv_table(spark, path, "links").collect()]
    assert got == [(1, 100001, 501), (2, 100002, None), (None, 3, 4), (5, None, None)]


def test_sort_order_is_binary(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "Z", "y"), (3, " X", None), (4, None, "Y")],
                               SCHEMAS["movies"])
    assert [r.movieId for r in rel.sort_asc(df).collect()] == [4, 3, 2, 1]
    assert [r.movieId for r in rel.sort_desc(df).collect()] == [2, 1, 4, 3]


def test_release_year_rules(spark):
    from reelstats.plans.reports import releases_per_year
    # Made-up titles: two years, a span, square brackets, five digits, an alias.
    titles = ["X (1984) (2001)", "Long Season (2007-2013)", "Garden [1999]", "Odd (19995)",
              "Harbor, The (1995)", "Alias (Other Name) (1995)", "  lower case (2010)  ", "No Year"]
    movies = spark.createDataFrame([(i, t, "Drama") for i, t in enumerate(titles)], SCHEMAS["movies"])
    assert [tuple(r) for r in releases_per_year(movies).collect()] == [(1984, 1), (1995, 2), (2010, 1)]
    labels = [r.year_label for r in scalars.extract_regex(movies).orderBy("movieId").collect()]
    assert labels == ["(1984)", "", "", "", "(1995)", "(1995)", "(2010)", ""]


def test_combination_ties_go_to_the_smaller_text_with_null_last(spark):
    from reelstats.plans.reports import top_genre_combinations
    movies = spark.createDataFrame([(1, "a", "B"), (2, "b", None), (3, "c", "A"), (4, "d", "C")],
                                   SCHEMAS["movies"])
    ratings = spark.createDataFrame([(1, m, 4.0, 0) for m in (1, 2, 3, 4)], SCHEMAS["ratings"])
    got = [r.genres for r in top_genre_combinations(ratings, movies, 4).collect()]
    assert got == ["A", "B", "C", None]


def test_all_tables_read_back_from_a_csv_export(spark, odd_dir, scratch):
    from reelstats.sources.tables import CSV_FILES, Catalog
    parquet = Catalog(spark, odd_dir)
    for name, file_name in CSV_FILES.items():
        write_single_csv(parquet.table(name), os.path.join(scratch, file_name))
    csv = Catalog(spark, scratch, fmt="csv")
    for name in CSV_FILES:
        got, want = csv.table(name), parquet.table(name)
        assert got.schema == want.schema
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
