"""Valuations with different years left out of the history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.functions.numeric import rnd
from finpanel.operators import assumptions, ratios, valuation
from finpanel.session import materialize

WINDOWS = {"none": (), "2020-2021": (2020, 2021), "2020-2022": (2020, 2021, 2022)}
USUAL = "2020-2021"


def shock_window_values(panel: DataFrame, market_inputs: DataFrame, windows: Mapping[str, Sequence[int]] = WINDOWS,
                        usual: str = USUAL) -> DataFrame:
    """Each company's values per share with the years of each window left out of its growth, margin and reinvestment.

    ``years_left`` counts the yearly growths outside the window and ``base_gap``
    compares with the ``usual`` window.  Values are NULL unless every preflight
    check passes.
    """
    c, enriched = F.col, ratios.ratio_panel(panel)
    anchors, growth = valuation.anchor_inputs(panel), assumptions.add_growth(panel)

    def valued(window: str) -> DataFrame:
        years = list(windows[window])
        left = growth.groupBy("company_id").agg(
            F.count(F.when(~c("year").isin(years) if years else F.lit(True), c("growth"))).alias("years_left"))
        locked = valuation.passed_all(assumptions.locked_from_panel(panel, enriched, market_inputs, years))
        values = valuation.dcf_valuation(locked.where("passed").join(anchors, "company_id")).groupBy("company_id").agg(*(
            F.max(F.when(c("scenario") == s, rnd("value_per_share", 2))).alias(f"value_{s}") for s in valuation.SCENARIOS))
        return left.join(locked, "company_id").join(values, "company_id", "left").select(
            "company_id", F.lit(window).alias("window"), "years_left", "growth_base", "margin_base", "passed",
            *(f"value_{s}" for s in valuation.SCENARIOS))

    usual_value = F.max(F.when(c("window") == usual, c("value_base"))).over(ratios.by_company())
    # Each window is stored by itself: in one plan, a task would hold the sorted rows of every window's steps at once.
    every = reduce(DataFrame.unionByName, (materialize(valued(window)) for window in windows))
    return every.withColumn("base_gap", rnd(c("value_base") - usual_value, 2))
