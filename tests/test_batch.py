"""The seven-report job end to end, from Parquet and from a CSV export."""

from __future__ import annotations

import os

import pytest

from reelstats.__main__ import main
from reelstats.plans import reports
from reelstats.plans.batch import REPORT_NAMES, write_all_reports
from reelstats.sources.csv_sink import write_single_csv
from reelstats.sources.tables import Catalog
from tests.compare import assert_same_rows, duckdb_result

REPORT_SQL = [reports.RELEASES_PER_YEAR_SQL, reports.AVG_GENRES_PER_MOVIE_SQL,
              reports.GENRES_BY_RATING_SQL, reports.TOP_GENRE_COMBINATIONS_SQL,
              reports.MOVIES_TAGGED_COUNT_SQL, reports.MOVIES_PER_GENRE_SQL,
              reports.POPULAR_MOVIES_IN_RANGE_SQL]


def _parts(folder):
    return [f for f in os.listdir(folder) if f.startswith("part-")]


def test_reports_written_twice_from_parquet(spark, odd_dir, scratch):
    out = os.path.join(scratch, "answers")
    for _ in range(2):
        counts = {r.report: r.row_count for r in write_all_reports(spark, odd_dir, out).collect()}
    assert list(counts) == REPORT_NAMES
    for name, sql in zip(REPORT_NAMES, REPORT_SQL):
        folder = os.path.join(out, name)
        assert len(_parts(folder)) == 1
        assert counts[name] == len(duckdb_result(odd_dir, sql))
        with open(os.path.join(folder, _parts(folder)[0]), encoding="utf-8") as fh:
            header = fh.readline().strip()
        assert header == ",".join(duckdb_result(odd_dir, sql).columns)


def test_report_contents_match(spark, odd_dir, scratch):
    from reelstats.plans.batch import report_frames
    frames = report_frames(Catalog(spark, odd_dir))
    for frame, sql in zip(frames, REPORT_SQL):
        assert_same_rows(frame, duckdb_result(odd_dir, sql), ordered=True)


def test_reports_from_a_csv_export(spark, odd_dir, scratch):
    src = os.path.join(scratch, "csv")
    c = Catalog(spark, odd_dir)
    for name, df in (("movies", c.movies), ("ratings", c.ratings), ("tags", c.tags)):
        write_single_csv(df, os.path.join(src, f"{name}.csv"))
    out = os.path.join(scratch, "answers")
    counts = {r.report: r.row_count for r in write_all_reports(spark, src, out).collect()}
    for name, sql in zip(REPORT_NAMES, REPORT_SQL):
        assert counts[name] == len(duckdb_result(odd_dir, sql))


def test_usage_message_without_two_locations(capsys):
    assert main([]) == 1
    assert main(["only-one"]) == 1
    assert "usage" in capsys.readouterr().err


@pytest.mark.parametrize("args", [["a", "b", "c"]])
def test_usage_message_with_three_locations(args, capsys):
    assert main(args) == 1
