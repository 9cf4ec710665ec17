"""Small helpers shared by the operators on training text."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.skew import lookup_join
from reelstats.sources.workspace import run_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and columns
    they do not use are not read.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` for a function of this package.

    The package goes to the executors with the first such call of a session,
    as ``--py-files`` would send it, so they need no installed copy.
    """
    context = df.sparkSession.sparkContext
    package = Path(__file__).parents[1]
    archive = f"{package.name}.zip"
    if package.is_dir() and not any(f.endswith(f"/{archive}") for f in context.listFiles):
        made = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        # The worker lives on and runs other tasks, so freed memory goes back to the system.
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return df.mapInArrow(run, schema)


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case, every other character as it is; null reads as empty."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def fold(id_column: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(0))


def without(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose id is in ``dropped``; null ids stay.

    The ids are saved first, so that the join knows their number and leaves
    the texts where they are while the list is small enough to broadcast.
    """
    gone = saved(dropped.select(F.col(id_column)).where(F.col(id_column).isNotNull()).distinct()
                 .withColumn("_gone", F.lit(True)), "dropped-ids")
    return lookup_join(docs, gone, id_column, "left").where(F.col("_gone").isNull()).select(docs.columns)
