"""Mixing of sources to target weights.

Each source gets a target number of words.  Words are handed out in equal blocks by the
Sainte-Lague method: the next block goes to the source with the highest quotient of its
target and an odd number that grows with the blocks it has.  A source's blocks are dealt to
its shards in the same way, and each shard takes its blocks from its documents in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohort_text.llm.rows import saved, small

# Words of the mix for each word of the corpus, and the weights of the sources in turn.
SHARE, WEIGHTS = 1.5, (3, 1, 2)
# Times that a text may be taken.
MAX_REPEATS = 2
BLOCK_WORDS = 64
# Documents of a shard, about.
SHARD_ROWS = 50_000


def apportion(parties: DataFrame, group: list[str], key: str) -> DataFrame:
    """``parties(group..., key, weight, seats)`` with ``quota``, each party's part of its group's
    ``seats``: those with the highest quotients ``weight / 1, weight / 3, weight / 5...``.

    No party is more than one seat from its bounds for certain, so only the quotients
    between these bounds are ranked.  A group without weight gets no seats.
    """
    whole, n = Window.partitionBy(*group), F.count(F.lit(1)).over(Window.partitionBy(*group))
    share = F.try_divide("weight", F.sum("weight").over(whole))
    bounded = parties.withColumns({
        "__low": F.coalesce(F.greatest(F.lit(0), F.ceil(share * (F.col("seats") - n / 2)) - 2), F.lit(0)).cast("long"),
        "__high": F.when(F.col("weight") > 0, F.floor(share * (F.col("seats") + n / 2)) + 2).otherwise(0).cast("long")})
    bounded = bounded.withColumn("__left", F.col("seats") - F.sum("__low").over(whole))
    seats = bounded.select("*", F.explode(F.expr("if(__high > __low, sequence(__low + 1, __high), array(null))")).alias("__seat"))
    best = Window.partitionBy(*group).orderBy(F.desc_nulls_last(F.col("weight") / (2 * F.col("__seat") - 1)), key)
    won = seats.withColumn("__won", F.col("__seat").isNotNull() & (F.row_number().over(best) <= F.col("__left")))
    return won.groupBy(*parties.columns).agg((F.first("__low") + F.sum(F.col("__won").cast("long"))).alias("quota"))


def with_targets(sources: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sources(source, source_size, ...)`` with ``place``, their order by code point (null last),
    and ``target``: the mix divided by weight, where none exceeds ``MAX_REPEATS`` times its size."""
    # One row per source: a single task puts them in order.
    weighed = sources.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))) \
        .withColumn("__weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))) \
        .withColumn("__most", F.col("source_size") * MAX_REPEATS)
    # Sources fill up in this order while the level of words per weight rises.
    order = Window.orderBy(F.col("__most") / F.col("__weight"), "place")
    before = F.coalesce(F.sum("__most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(Window.partitionBy()) * share - before) / F.sum("__weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return weighed.withColumn("__level", level).withColumn("__level", F.max("__level").over(Window.partitionBy())) \
        .withColumn("target", F.least(F.col("__most").cast("double"), F.col("__weight") * F.col("__level"))).drop("__weight", "__most", "__level")


def mix(docs: DataFrame, share: float = SHARE, weights: tuple[int, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, spans, taken)`` per row of
    ``docs(doc_id, text, source)``.

    ``size`` counts the words between white space.  The mix takes ``copies`` whole copies of a
    text and the words from ``first`` to before ``last`` of each of ``spans`` once more: ``taken``
    words in all.  Null sources form one source; null, empty and blank texts have no words, and
    nothing is taken of them.  Equal rows count one by one.  The same rows and seed give the same
    mix, however they are stored.
    """
    sized = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")), "sized")
    sources = with_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")), share, weights)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    sources = saved(apportion(sources.withColumns({"weight": F.col("target"), "seats": blocks, "all": F.lit(0)}), ["all"], "place")
                    .select("place", F.col("source").alias("name"), "source_size", "target", "quota",
                            F.ceil(F.col("rows") / SHARD_ROWS).alias("shards")), "sources")
    placed = saved(sized.join(small(sources), F.col("source").eqNullSafe(F.col("name")))
                   .withColumn("shard", F.pmod(F.xxhash64("draw"), "shards")).drop("name", "shards"), "placed")
    shards = placed.groupBy("place", "shard").agg(F.sum("size").alias("weight"), F.first("quota").alias("seats"))
    shards = saved(apportion(shards, ["place"], "shard").select(
        "place", "shard", F.col("weight").alias("shard_size"), F.least(F.col("quota") * BLOCK_WORDS, F.col("weight") * MAX_REPEATS).alias("words"),
        (F.pmod(F.xxhash64(F.lit(seed), "place", "shard"), F.greatest(F.ceil(F.col("weight") / BLOCK_WORDS), F.lit(1))) * BLOCK_WORDS).alias("start")), "shards")
    # The shard's texts form a ring in the order of their draws; its blocks follow each other from a drawn start.
    line = Window.partitionBy("place", "shard").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ring = placed.drop("quota").withColumn("at", F.coalesce(F.sum("size").over(line), F.lit(0))).join(small(shards), ["place", "shard"]) \
        .withColumns({"copies": F.expr("if(shard_size > 0, words div shard_size, 0)").cast("int"),
                      "end": F.expr("if(shard_size > 0, start + words % shard_size, 0)")})
    spans = F.expr("""filter(array(
        struct(greatest(start - at, 0) as first, least(end - at, size) as last),
        struct(0L as first, least(end - shard_size - at, size) as last)), x -> x.first < x.last)""")
    return ring.withColumn("spans", spans).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "spans",
        (F.col("copies") * F.col("size") + F.expr("aggregate(spans, 0L, (n, x) -> n + x.last - x.first)")).alias("taken"))
