"""Positions in a linked list whose elements lie scattered over a cluster.

Each pass deals the elements into blocks and puts every chain within a block
together as one element, so the list gets shorter until one block holds the
rest.  The passes are then read backwards: an element stands where its chain
begins, plus its distance from there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements of a block, and of a list that is short enough for one.
BLOCK, LAST = 250_000, 60_000

_PLACED = ("a long, b long, head_a long, head_b long, ahead long, "
           "is_end boolean, next_a long, next_b long, length long")


def _put_together(table: pa.Table) -> pa.Table:
    """The head of each element's chain within the block, and how far ahead of it that head stands."""
    a, b, length = (table[x].to_numpy() for x in ("a", "b", "length"))
    follows = table["next_a"].is_valid().to_numpy()
    next_a, next_b = (table[x].fill_null(0).to_numpy() for x in ("next_a", "next_b"))
    groups, group = np.unique(a, return_inverse=True)
    width = max(b.max(), next_b.max()) + 1
    keys = group * width + b
    order = np.argsort(keys)
    keys = keys[order]
    near = np.minimum(np.searchsorted(groups, next_a), len(groups) - 1)
    wanted = near * width + next_b
    found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    inside = follows & (groups[near] == next_a) & (keys[found] == wanted)
    head, ahead = np.arange(len(a)), np.zeros(len(a), np.int64)
    head[order[found[inside]]] = np.flatnonzero(inside)
    ahead[order[found[inside]]] = length[inside]
    while (further := head[head]).tolist() != head.tolist():
        ahead += ahead[head]
        head = further
    return pa.table({"a": a, "b": b, "head_a": a[head], "head_b": b[head], "ahead": ahead, "is_end": ~inside,
                     "next_a": table["next_a"], "next_b": table["next_b"], "length": length})


def _paired(step: int) -> Column:
    """A key that half of the elements share with the next one: heads with tails, by a coin thrown for each."""
    def coin(a: str, b: str) -> Column:
        return F.xxhash64(F.lit(step), a, b) % 2 == 0

    with_next = F.coalesce(coin("a", "b") & ~coin("next_a", "next_b") & F.col("next_a").isNotNull(), F.lit(False))
    return F.when(with_next, F.xxhash64("next_a", "next_b")).otherwise(F.xxhash64("a", "b"))


def positions(links: DataFrame, near: Column, block: int = BLOCK, last: int = LAST) -> DataFrame:
    """``a``, ``b`` and ``position`` (0, 1, ...) of every element of one list.

    An element is the pair (``a``, ``b``) and names the one after it in ``next_a``
    and ``next_b``, which are null at the end; ``b`` is never negative.  Elements
    with equal ``near`` come into one block in the first pass: the more they follow
    each other, the shorter the list becomes at once.  Later passes put at least
    a quarter away on average, whatever the list.
    """
    tasks = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links, passes = links.withColumn("length", F.lit(1).cast("long")), []
    while True:
        size = links.count()
        blocks = 1 if size <= last else max(tasks, -(-size // block))
        unit = F.xxhash64(near) if not passes else _paired(len(passes))
        dealt = links.withColumn("block", F.pmod(unit, F.lit(blocks)))
        placed = dealt.groupBy("block").applyInArrow(_put_together, _PLACED).checkpoint()
        if blocks == 1:
            break
        passes.append(placed)
        links = placed.where("is_end").select(F.col("head_a").alias("a"), F.col("head_b").alias("b"), "next_a", "next_b",
                                              (F.col("ahead") + F.col("length")).alias("length"))
    found = placed.select("a", "b", F.col("ahead").alias("position"))
    for placed in reversed(passes):
        heads = found.select(F.col("a").alias("head_a"), F.col("b").alias("head_b"), "position")
        found = placed.join(heads, ["head_a", "head_b"]).select("a", "b", (F.col("position") + F.col("ahead")).alias("position"))
    return found
