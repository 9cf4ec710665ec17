"""Declared schemas of the six catalog tables and typed readers for them.

Every job reads its inputs through :func:`read_table`, so a table is always
seen with the declared column names and types, whatever format it is stored
in.  Parquet binds columns by name and CSV by position; in both cases a value
that does not fit its declared type becomes NULL instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.sources.csv_records import csv_records

# Declared schema of each table, in file column order.
SCHEMAS: dict[str, T.StructType] = {
    "movies": T.StructType([
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "ratings": T.StructType([
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]),
    "tags": T.StructType([
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]),
    "links": T.StructType([
        T.StructField("movieId", T.LongType()),
        T.StructField("imdbId", T.LongType()),
        T.StructField("tmdbId", T.LongType()),
    ]),
    "genome_scores": T.StructType([
        T.StructField("movieId", T.LongType()),
        T.StructField("tagId", T.LongType()),
        T.StructField("relevance", T.DoubleType()),
    ]),
    "genome_tags": T.StructType([
        T.StructField("tagId", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]),
}

# File names of the tables in a CSV export of the catalog.
CSV_FILES: dict[str, str] = {
    "movies": "movies.csv",
    "ratings": "ratings.csv",
    "tags": "tags.csv",
    "links": "links.csv",
    "genome_scores": "genome-scores.csv",
    "genome_tags": "genome-tags.csv",
}


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` inside the folder ``location``."""
    if fmt == "csv":
        return f"{location.rstrip('/')}/{CSV_FILES[name]}"
    return f"{location.rstrip('/')}/{name}.parquet"


def feed_path(location: str, name: str) -> str:
    """Path of table ``name`` for a streaming read.

    Spark's file stream source needs a folder or a glob pattern; the last
    character is written as a one-letter class, which turns the path into a
    pattern that matches the table whether it is one file or a folder of
    part files.
    """
    path = table_path(location, name)
    return f"{path[:-1]}[{path[-1]}]"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name.

    Columns are cast with ``try_cast`` so that a stored value of another type
    becomes NULL when it does not fit; a missing column reads as NULL.  Casts
    between equal types vanish in the optimizer, so the scan still prunes
    columns and pushes filters.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(cols)


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return conform(spark.read.parquet(path), SCHEMAS[name])


# Marker for a quoted empty CSV field while reading.  Spark's reader would
# otherwise turn "" into NULL, losing the difference between the two.
EMPTY_MARK = "\ue000"


# How a NULL is written in a table of one column, where an empty field would be
# a blank line, which CSV readers skip.
LONE_NULL = "\\N"


def spans_lines(schema: T.StructType) -> bool:
    """Whether a CSV record of ``schema`` may hold line breaks: only text fields can."""
    return any(isinstance(f.dataType, T.StringType) for f in schema.fields)


def restore_empty_strings(df: DataFrame) -> DataFrame:
    """Turn the empty-field marker back into '' in every string column."""
    return df.select([
        (F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name))
         if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
        for f in df.schema.fields])


def parse_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """CSV ``records`` as typed columns.

    The empty-field marker is made unmistakable first: a marker character of the
    data gets a second one behind it, which is taken away again afterwards.
    """
    inner = EMPTY_MARK + "\ue001"
    options = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "emptyValue": EMPTY_MARK,
               "nullValue": LONE_NULL if len(schema) == 1 else "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = records.select(F.from_csv(F.replace("record", F.lit(EMPTY_MARK), F.lit(inner)), ddl, options).alias("r")).select("r.*")
    return restore_empty_strings(parsed).select([
        F.replace(F.col(f.name), F.lit(inner), F.lit(EMPTY_MARK)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def read_csv_table(spark: SparkSession, path: str, name: str,
                   escape: str = '"', schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV export with one header line, binding columns by position.

    The header's names are ignored, malformed fields become NULL, extra
    fields are dropped.  A quoted empty field ("") is the empty string and an
    unquoted empty field is NULL.  ``escape='"'`` reads RFC 4180 quoting
    (inner quotes doubled); pass ``escape='\\\\'`` for backslash-escaped files.

    Large files are read by several tasks, also where quoted fields hold line
    breaks (see :mod:`reelstats.sources.csv_records`).  Only backslash-escaped
    files with text fields are read by one task each.
    """
    schema = schema or SCHEMAS[name]
    if spans_lines(schema) and escape == '"':
        return parse_records(csv_records(spark, path), schema)
    raw = (spark.read.schema(schema)
           .option("header", True)
           .option("mode", "PERMISSIVE")
           .option("quote", '"')
           .option("escape", escape)
           .option("multiLine", spans_lines(schema))
           .option("nullValue", LONE_NULL if len(schema) == 1 else "")
           .option("emptyValue", EMPTY_MARK)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return restore_empty_strings(raw)


def read_table(spark: SparkSession, location: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from the folder ``location`` with its declared schema."""
    path = table_path(location, name, fmt)
    if fmt == "csv":
        return read_csv_table(spark, path, name)
    if fmt == "parquet":
        return read_parquet_table(spark, path, name)
    raise ValueError(f"unknown table format {fmt!r}; use 'parquet' or 'csv'")


class Catalog:
    """Lazy access to the tables of one data folder.

    ``Catalog(spark, "/data/catalog").ratings`` is a DataFrame over the
    rating table with its declared schema.  Nothing is read until an action
    runs, and each attribute builds a fresh scan so that Catalyst can prune
    columns and push filters per query.
    """

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name, self.fmt)

    @property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def tags(self) -> DataFrame:
        return self.table("tags")

    @property
    def links(self) -> DataFrame:
        return self.table("links")

    @property
    def genome_scores(self) -> DataFrame:
        return self.table("genome_scores")

    @property
    def genome_tags(self) -> DataFrame:
        return self.table("genome_tags")
