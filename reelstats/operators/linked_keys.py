"""Joining up records that share a key, directly or through other records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.skew import lookup_join
from reelstats.sources.workspace import shared_root


def linked_by_keys(members: DataFrame) -> DataFrame:
    """(id, root): the smallest id that each id of ``members`` (id, key) is linked with.

    Two ids are linked when they share a key, or through a chain of such pairs.
    Ids that share no key with another id are left out.  In each round every key
    offers its smallest root to its members and to their present roots, and every
    id then takes over the root of its root, so long chains shrink quickly.  Only
    keys with several ids take part, and a key held by very many ids is spread
    over tasks.
    """
    shared_root(members.sparkSession)   # makes sure a checkpoint folder is set
    members = members.where("id is not null and key is not null").select("id", "key").distinct()
    several = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = lookup_join(members, several, "key").select("id", "key").checkpoint(eager=True)
    roots = members.select("id", F.col("id").alias("root")).distinct()
    changed = True
    while changed:
        held = lookup_join(members, roots, "id")
        offered = held.groupBy("key").agg(F.min("root").alias("offer"))
        told = lookup_join(held, offered, "key").select(F.explode(F.array("id", "root")).alias("id"), "offer")
        taken = told.groupBy("id").agg(F.min("offer").alias("root")).checkpoint(eager=True)
        higher = taken.select(F.col("id").alias("root"), F.col("root").alias("higher"))
        new = lookup_join(taken, higher, "root").select("id", F.col("higher").alias("root")).checkpoint(eager=True)
        changed = not new.join(roots, ["id", "root"], "left_anti").isEmpty()
        roots = new
    return roots
