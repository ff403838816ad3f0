"""Expiring de-duplication: emit a key's first record and suppress repeats until it expires.

A kept record ``r`` suppresses a later record ``v`` of its key while ``v``'s
watermark is below ``r.event + ttl`` and ``v`` arrived less than ``ttl``
after ``r``.  Suppressed records never extend the expiry, so the kept records
of a key form a chain: each kept record points to the first later record of
its key that it no longer suppresses.  Both expiry tests are monotone along a
key's records (watermark and arrival only grow), so that pointer is an as-of
lookup, done with ordered scans.  The chains are then followed by pointer
doubling: in round ``k`` every reached record jumps ``2**k`` links ahead and
every pointer is composed with itself.  A record whose chain ends before that
leaves the tables, so short chains, which most keys have, take part in the first
rounds only.  Each round is a join on unique record
ids, so a key with many records is spread over the cluster like any other,
and the number of rounds grows with the logarithm of the longest chain.
Every round's tables are written to the shared checkpoint folder, which keeps
plans small and lets a lost executor resume from the last round.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .lateness import watermark_before
from .scan import Agg, carry, with_bucket


def _stage(df: DataFrame, root: str, name: str) -> DataFrame:
    path = os.path.join(root, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _first_at_least(views: DataFrame, probes: DataFrame, key: str, cuts: list[float],
                    value: str, threshold: str, out: str) -> DataFrame:
    """For each probe, the smallest ``id`` among views of its key with ``value >= threshold``.

    ``value`` must not decrease with ``id`` within a key.
    """
    table = views.select(key, F.col(value).alias("__v"), F.lit(1).alias("__kind"), F.col("id").alias("__id"),
                         F.lit(None).cast("long").alias("__probe"))
    asks = probes.select(key, F.col(threshold).alias("__v"), F.lit(0).alias("__kind"),
                         F.lit(None).cast("long").alias("__id"), F.col("id").alias("__probe"))
    both = with_bucket(table.unionByName(asks), "__b", "__v", cuts)
    both = carry(both, [key], "__b", ["__v", "__kind"], {out: Agg("min", F.col("__id"))},
                 reverse=True)
    return both.where(F.col("__kind") == 0).select(F.col("__probe").alias("id"), out)


def follow(jumps: DataFrame, firsts: DataFrame, root: str) -> DataFrame:
    """``id`` of all records on the chains that begin at ``firsts``; some may come twice.

    ``jumps`` leads from each ``id`` to the next one, ``jump``, and has no row for the end of a
    chain.  Each round's tables are written below ``root``.
    """
    jumps = _stage(jumps, root, "jumps-0")
    reached = new = _stage(firsts, root, "reached-0")
    going = _stage(new.join(jumps, "id"), root, "going-0")
    k = 0
    while True:
        k += 1
        # Chains do not meet or return while arrivals are in order; elsewhere a record counts once.
        ahead = going.select(F.col("jump").alias("id")).distinct()
        new = _stage(ahead.join(going, "id", "left_anti"), root, f"reached-{k}")
        if new.isEmpty():
            return reached
        reached = reached.unionByName(new)
        doubled = jumps.alias("a").join(jumps.alias("b"), F.col("a.jump") == F.col("b.id")).select("a.id", "b.jump")
        jumps = _stage(doubled, root, f"jumps-{k}")
        going = _stage(going.select("id").unionByName(new).join(jumps, "id"), root, f"going-{k}")


def expiring_dedup(views: DataFrame, key: str, ttl_ms: int, bound_ms: int,
                   seq_cuts: list[float], time_cuts: list[float]) -> DataFrame:
    """Records kept by the expiring de-duplication.

    ``views`` carry ``seq`` (unique, arrival order), ``key``, ``event_ms`` and
    ``arrival_ms``.  The watermark before a record is the greatest earlier
    ``event_ms`` of all keys minus ``bound_ms``.  Returns the kept rows of
    ``views``.
    """
    spark = views.sparkSession
    root = os.path.join(checkpoint_dir(spark).removeprefix("file:"), f"rillet-dedup-{uuid.uuid4().hex}")
    v = with_bucket(views, "__b", "seq", seq_cuts)
    v = watermark_before(v, ["seq"], "__b", "event_ms", bound_ms)
    v = v.withColumn("id", F.col("seq")).drop("__b")
    # successor of each record within its key
    v = with_bucket(v, "__b", "seq", seq_cuts)
    v = carry(v, [key], "__b", ["seq"], {"succ": Agg("min", F.col("seq"))}, reverse=True).drop("__b")
    v = _stage(v, root, "views")

    probes = v.select(key, "id", (F.col("event_ms") + ttl_ms).alias("__by_event"),
                      (F.col("arrival_ms") + ttl_ms).alias("__by_arrival"))
    with_wm = v.where(F.col("watermark").isNotNull())
    by_event = _first_at_least(with_wm, probes, key, time_cuts, "watermark", "__by_event", "__e")
    by_arrival = _first_at_least(v, probes, key, time_cuts, "arrival_ms", "__by_arrival", "__a")
    links = (v.select("id", "succ").join(by_event, "id", "left").join(by_arrival, "id", "left")
             .withColumn("__e", F.when(F.col("__e").isNotNull() & F.col("succ").isNotNull(),
                                       F.greatest("__e", "succ")))
             .select("id", F.least("__e", "__a").alias("jump")))
    firsts = v.groupBy(key).agg(F.min("id").alias("id")).select("id")
    reached = follow(links.where(F.col("jump").isNotNull()), firsts, root)
    return v.join(reached, "id", "left_semi").drop("id", "succ")
