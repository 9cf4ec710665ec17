"""A persistent current-ratings table kept up to date by latest-wins upserts.

The table is a folder of Parquet parts, one per merged batch, plus a small
progress log naming the merged batches:

    <root>/part=<label>/...        rows of one batch, already reduced per key
    <root>/_progress/...           one JSON record per merged label

Reading resolves the parts with the latest-wins rule (greatest timestamp,
then greatest rating) in one partial aggregation.  Merging a batch writes its
part with ``mode("overwrite")``, so writing the same label again replaces it:
a batch replayed after a failure, or merged twice, changes nothing.  The
progress log lets a stopped run resume at the next unmerged batch.
:meth:`CurrentRatingsTable.compact` folds all parts into one snapshot part.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.sources.tables import SCHEMAS

KEY = ["userId", "movieId"]
COLUMNS = ["userId", "movieId", "rating", "timestamp"]


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (userId, movieId): greatest timestamp, then greatest rating; NULL ratings ignored."""
    return (rows.filter(F.col("rating").isNotNull())
            .groupBy(*KEY)
            .agg(F.max(F.struct("timestamp", "rating")).alias("_w"))
            .select(*KEY, F.col("_w.rating").alias("rating"), F.col("_w.timestamp").alias("timestamp")))


class CurrentRatingsTable:
    """Latest-wins table of (userId, movieId, rating, timestamp) under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _progress(self) -> str:
        return f"{self.root}/_progress"

    def _log(self) -> list:
        try:
            return self.spark.read.schema("label string, supersedes array<string>").json(
                self._progress).collect()
        except AnalysisException:
            return []

    def _record(self, label: str, supersedes: list[str]) -> None:
        # Appending one small file is the commit point of a merge or compaction.
        # The row is built from literals, which needs no Python worker.
        (self.spark.range(1, numPartitions=1)
         .select(F.lit(label).alias("label"), F.array(*map(F.lit, supersedes)).cast("array<string>").alias("supersedes"))
         .write.mode("append").json(self._progress))

    def merged_labels(self) -> set[str]:
        """Labels of every batch merged so far, including those folded into a snapshot."""
        return {r.label for r in self._log()}

    def active_labels(self) -> set[str]:
        """Labels of the parts a read combines: merged and not folded into a later snapshot."""
        log = self._log()
        gone = {x for r in log for x in (r.supersedes or [])}
        return {r.label for r in log} - gone

    def merge(self, batch: DataFrame, label: str, known: set[str] | None = None) -> None:
        """Upsert ``batch`` under ``label``; idempotent for the same label and rows.

        ``known`` may pass the already merged labels to save reading the log.
        """
        self.write_part(batch, label)
        if label not in (self.merged_labels() if known is None else known):
            self.add_part(label)

    def write_part(self, batch: DataFrame, label: str) -> None:
        """Write the part of ``batch``; a new part counts only once :meth:`add_part` has recorded it."""
        if "=" in label or "/" in label:
            raise ValueError("a batch label may not contain '=' or '/'")
        (latest_per_key(batch.select(*COLUMNS))
         .write.mode("overwrite").parquet(f"{self.root}/part={label}"))

    def add_part(self, label: str) -> None:
        """Make a written part count, which completes its merge."""
        self._record(label, [])

    def read(self) -> DataFrame:
        """The current table: one row per (userId, movieId)."""
        schema = T.StructType(SCHEMAS["ratings"].fields + [T.StructField("part", T.StringType())])
        labels = self.active_labels()
        if not labels:
            return latest_per_key(self.spark.createDataFrame([], SCHEMAS["ratings"]))
        parts = (self.spark.read.schema(schema).parquet(self.root)
                 .filter(F.col("part").isin(sorted(labels))))
        # A part holds a pair once, so reducing the rows before the shuffle would only sort them in vain.
        return latest_per_key(parts.select(*COLUMNS).repartition(*KEY))

    def compact(self, label: str) -> None:
        """Fold the active parts into one snapshot part named ``label``.

        The snapshot is staged, written as a part, and then recorded as
        superseding the folded parts; until that record is appended, reads
        keep using the old parts, so a failure at any point leaves a
        consistent table.
        """
        folded = sorted(self.active_labels())
        tmp = f"{self.root}/.staging-{label}"   # dot folders are skipped by reads
        self.read().write.mode("overwrite").parquet(tmp)
        (self.spark.read.schema(SCHEMAS["ratings"]).parquet(tmp)
         .write.mode("overwrite").parquet(f"{self.root}/part={label}"))
        self._record(label, [x for x in folded if x != label])
