"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Links that one task writes, so that a small graph doesn't leave many small files.
TASK_ROWS = 500_000


def _with_lowest(ties: DataFrame, parts: int) -> DataFrame:
    """``ties`` with ``low``, the smallest ``to`` of their node.

    A node may have a large part of all ties.  They stay in ``parts`` groups, and only the
    smallest of each group meet.
    """
    parted = ties.withColumn("part", F.pmod(F.xxhash64("to"), F.lit(parts)).cast("int"))
    lowest = parted.groupBy("node", "part").agg(F.min("to").alias("low")).withColumn(
        "low", F.min("low").over(Window.partitionBy("node")))
    return parted.join(lowest, ["node", "part"]).drop("part")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on the smallest it knows.  The number of
    passes grows with the logarithm of the longest chain; each pass is written to
    the checkpoint folder, so a lost executor doesn't repeat earlier ones.
    """
    tied = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where(
        "node != to").distinct().checkpoint()
    before = None
    while before != (state := tied.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()):
        before, tasks = state, state[0] // TASK_ROWS + 1
        both = tied.unionByName(tied.select(F.col("to").alias("node"), F.col("node").alias("to"))).coalesce(tasks)
        large = _with_lowest(both, tasks).where("to > node").select(
            F.col("to").alias("node"), F.least("low", "node").alias("to")).coalesce(tasks)
        small = _with_lowest(large, tasks).select(
            F.explode(F.array(F.struct("node", F.col("low").alias("to")),
                              F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("tie"))
        tied = small.select("tie.*").where("node != to").coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    roots = tied.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return tied.select("node", F.col("to").alias("component")).unionByName(roots)
