"""Writing a result as one CSV file with a header, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelstats.sources.tables import LONE_NULL, read_csv_table


def write_csv(df: DataFrame, folder: str) -> None:
    """Replace ``folder`` with ``df`` as CSV, one part file with a header for each partition.

    Values are written as :func:`write_single_csv` describes.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("quote", '"')
       .option("escape", '"')
       .option("nullValue", LONE_NULL if len(df.columns) == 1 else "")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(folder))


def write_single_csv(df: DataFrame, folder: str, keep_order: bool = False) -> None:
    """Replace ``folder`` with exactly one header CSV part file holding ``df``.

    Fields with commas, quotes or line breaks are quoted and inner quotes
    doubled (RFC 4180); nothing is trimmed; NULL is written as an empty
    unquoted field and the empty string as ``""``; in a table of one column NULL is
    ``\\N``, because a blank line would not count as a row.  An empty ``df`` still
    produces one file holding only the header.

    ``keep_order=True`` keeps the row order of a sorted ``df`` by merging its
    partitions in place (``coalesce``), which runs the last stage as one task.
    Otherwise the rows are shuffled into one partition so that everything
    upstream of the write stays parallel.
    """
    write_csv(df.coalesce(1) if keep_order else df.repartition(1), folder)


def read_single_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_single_csv` with ``schema``.

    Empty strings and NULLs come back as they were written.
    """
    return read_csv_table(spark, folder, "", schema=schema)


def write_and_read_back(spark: SparkSession, df: DataFrame, folder: str,
                        keep_order: bool = False) -> DataFrame:
    """Write ``df`` with :func:`write_single_csv` and return the folder read back with its schema."""
    write_single_csv(df, folder, keep_order)
    return read_single_csv(spark, folder, df.schema)
