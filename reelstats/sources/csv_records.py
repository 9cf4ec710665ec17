"""CSV records cut at their true borders, so that many tasks can read one file.

A quoted field may hold line breaks, and then a line is not a record.  Quotes
come in pairs inside a record, so a line ends a record exactly when an even
number of quotes lies before its end.  One pass counts the quotes of every block
of a file; from these sums each task knows whether its block begins inside a
record.  Pieces of a record that crosses from one block into the next are put
together afterwards; there are at most two for each block.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ship this module's functions with the tasks that run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PIECES = "record string, file string, block long, whole boolean, opens boolean"


def _joined(begins_inside: dict[int, bool]):
    """A task that turns lines into records; ``begins_inside`` has every block by the hash of file and start."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, inside, held, place = None, False, [], None  # place: file, block and whether the record began there

        def made(records, places, whole):
            columns = [pa.array(c, t) for c, t in zip(zip(*places), (pa.string(), pa.int64(), pa.bool_()))] if places else [
                pa.nulls(len(records), t) for t in (pa.string(), pa.int64(), pa.bool_())]
            return pa.RecordBatch.from_arrays(
                [records if isinstance(records, pa.Array) else pa.array(records, pa.string()), *columns[:2],
                 pa.array(np.full(len(records), whole)), columns[2]], ["record", "file", "block", "whole", "opens"])

        for batch in batches:
            lines, keys = batch.column("value"), batch.column("key").to_numpy()
            odd = pc.count_substring(lines, '"').to_numpy() % 2
            borders = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, end in zip(borders, borders[1:]):
                if start == end:
                    continue
                here = lambda: (batch.column("file")[start].as_py(), batch.column("block")[start].as_py())
                header = 0
                if keys[start] != key:
                    if held:
                        yield made(["\n".join(held)], [place], False)
                    key, held = keys[start], []
                    inside = begins_inside[key]  # a block that the first pass did not see is an error
                    place = (*here(), False) if inside else None
                    header = int(here()[1] == 0)
                after = (np.cumsum(odd[start:end]) + inside) % 2 == 1
                before = np.concatenate([[inside], after[:-1]])
                single = ~before & ~after
                single[:header] = False
                if single.any():
                    yield made(lines.take(pa.array(start + np.flatnonzero(single))), None, True)
                for i in np.flatnonzero(before | after).tolist():
                    if not before[i]:
                        place = (*here(), True)
                    held.append(lines[start + i].as_py())
                    if not after[i]:
                        yield made(["\n".join(held)], [place], place[2])
                        held = []
                inside = bool(after[-1])
        if held:
            yield made(["\n".join(held)], [place], False)

    return run


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record): the data records of the CSV files at ``path``, without each file's header line.

    Quotes must be balanced within a record, as in RFC 4180, and the header may
    not hold line breaks.  Blank lines are no records.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    lines = lines.withColumn("key", F.xxhash64("file", "block"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = (lines.groupBy("file", "block", "key").agg(F.sum(quotes).alias("quotes"))
              .select("key", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside")).collect())
    begins_inside = {r["key"]: r["inside"] for r in blocks}
    pieces = lines.mapInArrow(_joined(begins_inside), _PIECES)
    records = pieces.where("whole").select("record")
    if any(begins_inside.values()):
        order = Window.partitionBy("file").orderBy("block", "opens")
        cut = pieces.where("not whole").withColumn("n", F.sum(F.col("opens").cast("int")).over(order))
        parts = F.array_sort(F.collect_list(F.struct("block", "opens", "record")))
        records = records.unionByName(cut.groupBy("file", "n").agg(F.array_join(F.transform(parts, lambda p: p["record"]), "\n").alias("record"))
                                      .select("record"))
    ended = F.when(F.col("record").endswith("\r"), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))
    return records.select(ended.alias("record")).where("record <> ''")
