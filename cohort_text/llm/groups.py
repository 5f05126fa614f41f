"""Grouping of similar items from the buckets they share, without listing the pairs
inside a bucket.

Items that fall in one bucket may be similar.  Every member is compared with the bucket's
smallest member only.  Distances obey the triangle inequality, so these comparisons also
tell which other pairs could still be links between different groups; only those few are
compared afterwards.  No pair that shares a bucket and is a link is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohort_text.llm.rows import saved, small


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step: larger (or smaller) neighbours of each node move to its smallest."""
    if large:
        near = edges.union(edges.select("b", "a")).toDF("u", "v")
    else:
        near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    # Written before the join, so that the partitions of a hot node can be split.
    lowest = saved(near.groupBy("u").agg(F.min("v").alias("v"))
                   .select("u", F.least("u", "v").alias("m")), "star")
    moved = near.join(lowest, "u")
    if large:
        moved = moved.filter("v > u").select("v", "m")
    else:
        moved = moved.select("v", "m").union(lowest.select("u", "m"))
    return moved.toDF("a", "b").filter("a <> b").distinct()


def _finished(edges: DataFrame) -> bool:
    """Whether every larger end has one edge only, to an id that is no larger end itself."""
    ends = edges.selectExpr("a as id", "1 as up", "0 as down").union(edges.selectExpr("b", "0", "1"))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.sum("down").alias("down")) \
        .filter("up > 1 or up = 1 and down > 0").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges(a, b)`` that is not its component's
    smallest: ``component`` is the smallest id reachable over the edges."""
    edges = saved(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    while not _finished(edges):
        edges = saved(_star(saved(_star(edges, True), "edges"), False), "edges")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def linked_groups(members: DataFrame, plausible: Callable[[Column, Column], Column],
                  compare: Callable[[DataFrame], DataFrame],
                  remaining: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components of the links among items that share a bucket, as :func:`components`.

    ``members(bucket, id, sketch)`` lists the buckets of each item.  Only pairs whose
    sketches are ``plausible`` are compared: ``compare`` takes pairs ``(a, b)`` and returns
    ``(a, b, distance, reach_a, reach_b)`` with a true metric as the distance.  A pair is a
    link if its distance is within the greater reach of its items.

    ``remaining`` takes the items ``(id, g)`` that may have links outside their group ``g``
    and returns pairs ``(a, b)`` with every such link.  Without it, those that share a
    bucket are paired.
    """
    # Most buckets hold one item; only keys are moved to find the others.
    shared = saved(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket"), "shared")
    members = saved(members.join(small(shared), "bucket"), "members")
    pivots = saved(members.groupBy("bucket").agg(F.min(F.struct("id", "sketch")).alias("p"))
                   .select("bucket", F.col("p.id").alias("pivot"), F.col("p.sketch").alias("pivot_sketch")), "pivots")
    placed = saved(members.join(small(pivots), "bucket").select(
        "bucket", "id", "sketch", "pivot", plausible(F.col("sketch"), F.col("pivot_sketch")).alias("near")), "placed")
    pairs = saved(placed.filter("near and id <> pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
    linked = "distance <= greatest(reach_a, reach_b)"
    seen = saved(compare(pairs), "compared")
    links = seen.filter(linked).select("a", "b")
    first = saved(components(links), "components")

    # Pairs that are still open lie in buckets with members outside the pivot's group.
    known = saved(placed.join(small(first).toDF("id", "g"), "id", "left").join(small(first).toDF("pivot", "pg"), "pivot", "left")
                  .join(small(seen.select(F.col("a").alias("pivot"), F.col("b").alias("id"), "distance", F.col("reach_b").alias("reach"))),
                        ["pivot", "id"], "left")
                  .select("bucket", "id", "sketch", "distance", "reach", F.coalesce("g", "id").alias("g"),
                          F.coalesce("pg", "pivot").alias("pg")), "known")
    outside = saved(known.filter("g <> pg").groupBy("bucket").agg(
        F.min(F.coalesce("distance", F.lit(0.0))).alias("nearest"), F.max("reach").alias("widest")), "outside")
    open_ = saved(known.join(small(outside), "bucket").filter(
        "g <> pg or distance is null or distance >= nearest - greatest(reach, widest)")
        .select("bucket", "id", "sketch", "distance", "reach", "g"), "open")
    if remaining:
        rest = saved(remaining(open_.select("id", "g").distinct()), "pairs")
    else:
        x, y = (open_.toDF("bucket", *[f"{c}_{s}" for c in ("id", "sketch", "distance", "reach", "g")]) for s in "xy")
        rest = saved(x.join(y, "bucket").filter(
            plausible(F.col("sketch_x"), F.col("sketch_y")) & F.expr(
                "id_x < id_y and g_x <> g_y and coalesce(abs(distance_x - distance_y) <= greatest(reach_x, reach_y), true)"))
            .select(F.col("id_x").alias("a"), F.col("id_y").alias("b")).distinct(), "pairs")
    if rest.isEmpty():
        return first
    more = saved(compare(rest), "compared").filter(linked).select("a", "b")
    return first if more.isEmpty() else components(first.toDF("a", "b").union(more))
