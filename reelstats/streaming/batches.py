"""Merging batches of new ratings into the current-ratings table, resumably."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from reelstats.sources.current_table import CurrentRatingsTable

#: So many batches are written at the same time; a small one alone leaves most of a cluster idle.
WRITTEN_AT_ONCE = 4


def merge_batches(table: CurrentRatingsTable, batches: Iterable[tuple[str, DataFrame]],
                  compact_every: int | None = None) -> DataFrame:
    """Merge ``batches`` (label, rows) into ``table`` in the given order; return the table.

    Batches whose label the table has already recorded are skipped, so a run
    that stopped part way resumes at the next batch; merging a batch again
    would change nothing anyway.  The parts of a few batches are written at the
    same time, but each joins the table only after all batches before it.  With
    ``compact_every=k`` the table folds its parts into one after every k merged
    batches, which keeps reads short for long histories.
    """
    done = table.merged_labels()
    begun, writing = 0, deque()
    with ThreadPoolExecutor(WRITTEN_AT_ONCE) as pool:
        for label, rows in batches:
            if label in done:
                continue
            done.add(label)
            begun += 1
            writing.append((label, pool.submit(table.write_part, rows, label)))
            fold = compact_every and begun % compact_every == 0
            _add_written(table, writing, 0 if fold else WRITTEN_AT_ONCE - 1)
            if fold:
                table.compact(f"{label}-snapshot")
        _add_written(table, writing, 0)
    return table.read()


def _add_written(table: CurrentRatingsTable, writing: deque, leave: int) -> None:
    """Wait for the oldest parts and add them in order, until ``leave`` are still being written."""
    while len(writing) > leave:
        label, part = writing.popleft()
        part.result()
        table.add_part(label)
