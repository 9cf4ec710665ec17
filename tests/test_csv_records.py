"""CSV files with quoted line breaks, read in blocks of a few bytes."""

from __future__ import annotations

import csv

import numpy as np
import pytest

from reelstats.sources.csv_records import csv_records
from reelstats.sources.csv_sink import write_and_read_back, write_single_csv
from reelstats.sources.imports import import_csv_tables
from reelstats.sources.tables import CSV_FILES, SCHEMAS, read_csv_table

#: Made-up tags: line breaks, quotes, commas, blank and empty texts, marker characters.
TEXTS = ["plain", 'say "hi"', "two\nlines", "\n\n", 'a\n"b",\nc', " outer ", "", None, ",", '"', "\ue000", "\ue000\ue001", "é\r\nx", "long " * 40]


@pytest.fixture
def small_blocks(spark):
    changed = {"spark.sql.files.maxPartitionBytes": "700b", "spark.sql.files.openCostInBytes": "0"}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name in changed:
        spark.conf.unset(name)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_several_tasks_read_one_file(spark, scratch, small_blocks, ending):
    rng = np.random.default_rng(6)
    rows = [(i, i % 7, TEXTS[k], i) for i, k in enumerate(rng.integers(0, len(TEXTS), 600).tolist())]
    rows[300] = (300, 0, "over\nmany " * 300, 300)  # one record covers several blocks
    quoted = [(*r[:2], csv_field(r[2]), r[3]) for r in rows]
    with open(f"{scratch}/tags.csv", "w", newline="") as out:
        out.write("userId,movieId,tag,timestamp" + ending + "".join(",".join(map(str, r)) + ending for r in quoted))
    read = read_csv_table(spark, f"{scratch}/tags.csv", "tags")
    assert read.rdd.getNumPartitions() > 10
    assert sorted(map(tuple, read.collect())) == rows
    with open(f"{scratch}/tags.csv", newline="") as written:
        assert csv_records(spark, f"{scratch}/tags.csv").count() == len(list(csv.reader(written))) - 1


def csv_field(text):
    return "" if text is None else '"' + text.replace('"', '""') + '"'


def test_every_text_survives_the_csv_sink(spark, scratch):
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(TEXTS)], SCHEMAS["movies"])
    assert sorted(map(tuple, write_and_read_back(spark, df, f"{scratch}/out").collect())) == [(i, t, t) for i, t in enumerate(TEXTS)]
    assert write_and_read_back(spark, df.limit(0), f"{scratch}/none").count() == 0


def test_import_replaces_typed_tables_and_counts_values(spark, scratch):
    rows = {name: [] for name in SCHEMAS} | {"tags": [(i % 3, i, t, 5) for i, t in enumerate([*TEXTS, "plain", " plain"])]}
    for name, schema in SCHEMAS.items():
        write_single_csv(spark.createDataFrame(rows[name], schema), f"{scratch}/{CSV_FILES[name]}")
    first, again = ({(r["table_name"], r["column_name"]): tuple(r)[2:] for r in import_csv_tables(spark, scratch, f"{scratch}/stored").collect()}
                    for _ in range(2))
    assert len(first) == 19 and first == again and first["movies", "title"] == (0, 0, 0)
    kinds, n = {t for t in TEXTS if t} | {" plain"}, len(rows["tags"])
    assert first["tags", "tag"] == (n, sum(not t for t in TEXTS), len(kinds)) and first["tags", "userId"] == (n, 0, 3)
    assert {r["tag"] for r in spark.read.parquet(f"{scratch}/stored/tags.parquet").collect()} == kinds | {None}
