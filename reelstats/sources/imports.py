"""Importing a CSV export once into typed tables, with a profile of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.sources.tables import SCHEMAS, read_parquet_table, read_table, table_path


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: rows of the table, nulls and distinct values."""
    counts = [F.count(F.lit(1)).alias("rows")]
    for name in df.columns:
        counts += [F.count(name).alias(f"{name}_filled"), F.count_distinct(name).alias(f"{name}_kinds")]
    columns = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.col("rows").alias("row_count"),
                                 (F.col("rows") - F.col(f"{name}_filled")).alias("null_count"), F.col(f"{name}_kinds").alias("distinct_count"))
                        for name in df.columns])
    return df.agg(*counts).select(F.inline(columns))


def import_csv_tables(spark: SparkSession, csv_dir: str, table_dir: str) -> DataFrame:
    """Store the six CSV files of ``csv_dir`` as typed Parquet tables in ``table_dir``; return their profile.

    Earlier tables are replaced.  Empty text becomes null; all other values are
    stored as they are.
    """
    profiles = []
    for name, schema in SCHEMAS.items():
        typed = read_table(spark, csv_dir, name, "csv").select([
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields])
        stored = table_path(table_dir, name)
        typed.write.mode("overwrite").parquet(stored)
        profiles.append(profile_columns(read_parquet_table(spark, stored, name), name))
    return reduce(DataFrame.unionByName, profiles)
