"""Sessionization of event rows that stays parallel for very active keys.

A session is a maximal run of a key's events, in time order, in which each
event is at most ``gap`` seconds after the previous one.  The obvious plan,
a window over each key ordered by time, puts all events of one key in one
task.  Here the events are first cut into sessions inside fixed time chunks
per key (a window over ``(key, chunk)``), and the resulting partial sessions,
far fewer than events, are then joined up across chunk borders by a second
window over the key.  Both steps are built-in window functions.

The summary of sessions does this only for keys that hold a large share of the
events.  All others are shuffled once by their key and summed up where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.skew import frequent_keys
from reelstats.sources.workspace import shared_root

_PART = ["_chunk", "_local"]


def _runs(df: DataFrame, part: list[str], start: str, end: str, gap: int, out: str) -> DataFrame:
    """Number runs: a new run starts where ``start`` exceeds every earlier ``end`` by more than gap."""
    w = Window.partitionBy(*part).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    new_run = (prev_end.isNull() | (F.col(start) - prev_end > F.lit(gap))).cast("int")
    return (df.withColumn("_new", new_run)
              .withColumn(out, F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .drop("_new"))


def _local_sessions(events: DataFrame, key: str, ts: str, gap: int, chunk_seconds: int) -> DataFrame:
    """Events numbered by their session inside each (key, time chunk).

    Any chunking gives the same sessions once partial sessions are joined
    across chunk borders.
    """
    if gap < 0:
        raise ValueError("gap must not be negative")
    rows = (events.withColumn("_chunk", F.floor(F.col(ts) / F.lit(max(int(chunk_seconds), 1))))
                  .withColumn("_end", F.col(ts)))
    return _runs(rows, [key, "_chunk"], ts, "_end", gap, "_local").drop("_end")


def _session_starts(partial: DataFrame, key: str, gap: int) -> DataFrame:
    """Map each partial session (key, chunk, local) to the start of its whole session."""
    merged = _runs(partial, [key], "_p_start", "_p_end", gap, "_global")
    return (merged.withColumn("session_start",
                              F.min("_p_start").over(Window.partitionBy(key, "_global")))
            .select(key, *_PART, "session_start"))


def sessionize(events: DataFrame, key: str, ts: str, gap: int,
               chunk_seconds: int = 86400) -> DataFrame:
    """Label each event with its session: returns ``events`` plus ``session_start``.

    ``session_start`` is the least timestamp of the session, which identifies
    it within the key.  Events with equal timestamps share a session.
    """
    local = _local_sessions(events, key, ts, gap, chunk_seconds)
    partial = (local.groupBy(key, *_PART)
               .agg(F.min(ts).alias("_p_start"), F.max(ts).alias("_p_end")))
    return local.join(_session_starts(partial, key, gap), [key, *_PART]).drop(*_PART)


def _plain_summary(events: DataFrame, key: str, ts: str, gap: int, item: str | None) -> DataFrame:
    """:func:`session_summary` with all events of a key in one task, in a single shuffle."""
    w = Window.partitionBy(key).orderBy(ts)
    goes_on = F.coalesce(F.col(ts) - F.lag(ts).over(w) <= F.lit(gap), F.lit(False))
    started = (events.withColumn("_first", F.when(~goes_on, F.col(ts)))
               .withColumn("session_start", F.max("_first").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    aggs = [F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("event_count")]
    if item:
        aggs.append(F.count_distinct(item).alias("item_count"))
    return started.groupBy(key, "session_start").agg(*aggs)


def _chunked_summary(events: DataFrame, key: str, ts: str, gap: int, item: str | None, chunk_seconds: int) -> DataFrame:
    """:func:`session_summary` with the events of each key spread over many tasks.

    Repeated events are counted once per (key, time, item) first; then events
    are reduced per (partial session, item) once and the reduction is
    checkpointed to the session's checkpoint folder; both the session
    boundaries and the final counts read it, so the events are scanned,
    shuffled and sorted a single time, and a lost executor does not send the
    job back to the raw events.
    """
    shared_root(events.sparkSession)   # makes sure a checkpoint folder is set
    items = [item] if item else []
    # Exact repeats of (key, time, item) collapse map-side before any shuffle.
    weighted = events.groupBy(key, ts, *items).agg(F.count(F.lit(1)).alias("_w"))
    local = _local_sessions(weighted, key, ts, gap, chunk_seconds)
    reduced = (local.groupBy(key, *_PART, *items)
               .agg(F.min(ts).alias("_s"), F.max(ts).alias("_e"), F.sum("_w").alias("_n"))
               .checkpoint(eager=True))
    partial = (reduced.groupBy(key, *_PART)
               .agg(F.min("_s").alias("_p_start"), F.max("_e").alias("_p_end")))
    labelled = reduced.join(_session_starts(partial, key, gap), [key, *_PART])
    aggs = [F.max("_e").alias("session_end"), F.sum("_n").alias("event_count")]
    if item:
        aggs.append(F.count_distinct(item).alias("item_count"))
    return labelled.groupBy(key, "session_start").agg(*aggs)


def session_summary(events: DataFrame, key: str, ts: str, gap: int,
                    item: str | None = None, chunk_seconds: int = 86400,
                    hot_chunk_seconds: int = 60) -> DataFrame:
    """One row per session: key, session_start, session_end, event_count[, item_count].

    Events are shuffled once, by their key.  Only keys holding at least 1% of
    the events (a bounded, sampled list) are cut into chunks, of
    ``hot_chunk_seconds`` or ``chunk_seconds``, whichever is less.
    """
    if gap < 0:
        raise ValueError("gap must not be negative")
    hot = frequent_keys(events, key)
    if not hot:
        return _plain_summary(events, key, ts, gap, item)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return _plain_summary(events.where(~is_hot), key, ts, gap, item).unionByName(
        _chunked_summary(events.where(is_hot), key, ts, gap, item, min(chunk_seconds, hot_chunk_seconds)))
