"""Mix sources to target weights by capped water-filling.

Every source gets a share of the mix by weight, but never more than
``max_epochs`` times what it holds; what a capped source can't use is shared
among the others by weight until none is above its cap.  A source's target is
then met by whole repetitions of every document and one seeded extra repetition
of some of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm import carried
from finpanel.llm.carried import packed, unpacked

#: Words are what white space separates.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one window group holds on average, whatever the source's size.
GROUP_ROWS = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Weights dealt out in turn to the sources in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.get(turn, rank % len(weights)))


def water_fill(sources: DataFrame, budget: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Adds ``target`` to one row per source (``source_size``, ``weight``).

    The mix takes ``budget`` times the size of all sources.  Sources reach their
    cap in the order of cap over weight, so the level at which the rest stands
    follows from running sums over that order, without iterating.  A source
    without words or weight gets 0.
    """
    cap = max_epochs * F.col("source_size")
    order = Window.orderBy(F.col("_full_at"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    filled = (
        sources.withColumn("_cap", F.when(F.col("weight") > 0, cap).otherwise(0.0))
        .withColumn("_full_at", F.when(F.col("weight") > 0, F.col("_cap") / F.col("weight")).otherwise(0.0))
        .withColumn("_budget", budget * F.sum("source_size").over(every))
        .withColumn("_left", F.col("_budget") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_weights", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_capped", F.col("_full_at") * F.col("_weights") <= F.col("_left")))
    level = (F.max("_budget").over(every)
             - F.coalesce(F.sum(F.when(F.col("_capped"), F.col("_cap"))).over(every), F.lit(0.0))
             ) / F.sum(F.when(~F.col("_capped"), F.col("weight"))).over(every)
    return (filled.withColumn("target", F.when(F.col("_capped"), F.col("_cap"))
                              .otherwise(F.least(F.col("_cap"), level * F.col("weight"))))
            .drop("_cap", "_full_at", "_budget", "_left", "_weights", "_capped"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17, carry: Sequence[str] = ()) -> DataFrame:
    """How often the mix repeats each document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; of other columns those named
    in ``carry`` are returned too.  All documents of a source are repeated the whole number of times that its target holds its size.  For
    the rest, documents follow each other in a seeded order and get one more copy
    as long as at least half of it fits, so a source misses its target by at most
    half of one document.  Running sums are taken in groups of about
    ``GROUP_ROWS`` documents and then over the groups, so a source with a third of
    all rows doesn't meet in one task.  The same rows and seed give the same mix.
    A null text has size 0; null sources form one source; an empty table gives
    an empty result.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *packed(carry))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    plan = (water_fill(cyclic_weights(sources, weights), budget, max_epochs)
            .withColumn("_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                        .otherwise(0.0))
            .withColumn("_whole", F.floor("_rate"))
            .withColumn("_extra", F.col("target") - F.col("_whole") * F.col("source_size"))
            .withColumn("_groups", F.ceil(F.col("_docs") / GROUP_ROWS))
            .withColumnRenamed("source", "_source"))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    dealt = (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_order", order)
             .withColumn("_group", F.pmod(F.shiftright("_order", 20), F.col("_groups"))))
    sums = dealt.groupBy("_source", "_group").agg(F.sum("size").alias("_held"))
    earlier = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("_source").alias("_s"), F.col("_group").alias("_g"),
                          F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy("_source", "_group").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("_offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    mixed = (dealt.join(offsets, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_group") == F.col("_g")))
             .withColumn("copies", F.col("_whole") + (start + F.col("size") / 2 <= F.col("_extra")).cast("long")))
    return unpacked(mixed.select("doc_id", "source", "size", "source_size", "target", "copies",
                                 *([carried.NAME] if carry else [])), carry)
