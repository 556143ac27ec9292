"""Turns of conversations in order, numbered without gathering a long conversation in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A conversation is dealt out by stretches of this many turn numbers.
SPAN = 10_000


def running(rows: DataFrame, values: Sequence[str], fold: Callable[[str], Column],
            both: Callable[[Column, Column], Column], order: Sequence[str | Column]) -> DataFrame:
    """``rows`` with each of ``values`` folded over the conversation's rows up to this one.

    Each stretch (``conv_id``, ``span``) is folded on its own and takes over what the
    stretches before it come to, so only one row per stretch meets the others.
    """
    within = Window.partitionBy("conv_id", "span").orderBy(*order)
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("conv_id", "span").agg(*(fold(x).alias(x) for x in values))
    before = spans.select("conv_id", "span", *(F.coalesce(fold(x).over(earlier), F.lit(0)).alias(f"_{x}") for x in values))
    joined = rows.join(before, ["conv_id", "span"])
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumns({x: both(F.col(f"_{x}"), fold(x).over(upto)) for x in values}).drop(*(f"_{x}" for x in values))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``span``, ``at`` (1, 2, ...), ``turn``, ``role`` and ``text`` with two hashes of both.

    Turns come by ``turn``, nulls first, then by role and text.  A null role or text
    is empty; rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    number = F.col("turn").cast("long")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), number.alias("turn"), role.alias("role"), text.alias("text"),
        F.xxhash64(F.lit(1), role, text).alias("hash_a"), F.xxhash64(F.lit(2), role, text).alias("hash_b"),
        F.coalesce(F.floor(number / SPAN), F.lit(-1 << 60)).alias("span"), F.lit(1).cast("long").alias("at"))
    return running(rows, ["at"], F.sum, lambda a, b: a + b, [F.col("turn").asc_nulls_first(), "role", "text"])
