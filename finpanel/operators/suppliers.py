"""A second supplier's statement figures beside the panel's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.functions.numeric import div, rnd
from finpanel.sources.statements import latest_cells, statement_cells

#: How many of each unit make one crore.
UNITS = {"crore": 1.0, "lakh": 1e2, "rupees": 1e7, "paise": 1e9}


def supplier_comparison(lines: DataFrame, other_lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Every panel cell that the other supplier delivered, with the unit its amount seems to be in.

    The unit is the one that brings both values within a factor of two; what is left
    is ``gap_pct``.  ``agrees`` allows a gap of ``tolerance`` either way.  Nothing is
    corrected.
    """
    cell, c = ["company_id", "year", "metric"], F.col
    ours = latest_cells(statement_cells(lines)).select(*cell, c("value").alias("our_value"))
    theirs = latest_cells(statement_cells(other_lines)).select(*cell, c("value").alias("their_value"))
    ratio = div("their_value", "our_value")
    size = F.coalesce(*(F.when((ratio / n).between(0.5, 2.0), F.lit(n)) for n in UNITS.values()))
    df = theirs.join(ours, cell, "left").withColumn("_size", size).withColumn("_gap", F.lit(100.0) * (ratio / c("_size") - 1))
    unit = F.coalesce(*(F.when(c("_size") == n, F.lit(name)) for name, n in UNITS.items()))
    both_zero = (c("our_value") == 0) & (c("their_value") == 0)
    return df.select(*cell, "our_value", "their_value", unit.alias("unit"), rnd("_gap", 2).alias("gap_pct"),
                     (F.coalesce(F.abs("_gap") <= 100 * tolerance, F.lit(False)) | F.coalesce(both_zero, F.lit(False))).alias("agrees"))
