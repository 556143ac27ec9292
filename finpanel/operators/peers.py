"""Companies among the others of their sector.

There are few sectors, so a sector's companies grow with the data.  Ranks and
medians are therefore read from counts per distinct value, which are summed up in
narrow value ranges first: no task gets all companies of a sector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.numeric import div
from finpanel.operators.assumptions import anchor_rows, market_snapshot
from finpanel.operators.ratios import add_profit_lines, add_turnover_days, by_year
from finpanel.operators.valuation import RUPEES_PER_CRORE

#: Value ranges per unit whose counts are summed up on their own.
RANGES_PER_UNIT = 100.0

PEER_METRICS = ("sales_growth", "ebitda_margin", "cash_conversion_cycle", "roce", "debt_to_ebitda")


def company_sectors(companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """``company_id`` and ``sector_code`` of the companies whose sector is known, in any spelling of its code."""
    return companies.select("company_id", F.upper(F.trim("sector_code")).alias("sector_code")).join(
        sectors.select("sector_code"), "sector_code", "left_semi")


def value_counts(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Per group and distinct ``value``: ``copies``, how many are ``below`` and the group's ``size``."""
    counts = rows.groupBy(*group, value).agg(F.count("*").alias("copies")).withColumn(
        "range", F.floor(F.col(value) * RANGES_PER_UNIT))
    ranges = counts.groupBy(*group, "range").agg(F.sum("copies").alias("held"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*group, "range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
                           F.sum("held").over(whole).alias("size"))
    in_range = Window.partitionBy(*group, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return counts.join(ranges, [*group, "range"]).select(
        *group, value, "copies", (F.col("before") + F.coalesce(F.sum("copies").over(in_range), F.lit(0))).alias("below"), "size")


def nth_value(value: str, position: Column) -> Column:
    """Aggregate over ``value_counts``: the value at a position (from 1) in rising order."""
    here = (F.col("below") < position) & (position <= F.col("below") + F.col("copies"))
    return F.max(F.when(here, F.col(value)))


def sector_peers(ratio_panel: DataFrame, companies: DataFrame, sectors: DataFrame, metrics=PEER_METRICS) -> DataFrame:
    """Each company's yearly ratios with the median of its sector and its rank, highest first."""
    group = ["sector_code", "year", "metric"]
    pairs = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics))
    rows = (ratio_panel.select("company_id", "year", F.inline(pairs)).where("value is not null")
            .join(company_sectors(companies, sectors), "company_id"))
    counts = value_counts(rows, group, "value")
    half = F.floor((F.col("size") + 1) / 2)
    medians = counts.groupBy(*group).agg(
        ((nth_value("value", half) + nth_value("value", F.floor(F.col("size") / 2) + 1)) / 2).alias("sector_median"))
    ranks = counts.select(*group, "value", F.col("size").alias("n_peers"),
                          (F.col("size") - F.col("below") - F.col("copies") + 1).cast("int").alias("peer_rank"))
    return rows.join(ranks, [*group, "value"]).join(medians, group).select(
        "company_id", "year", "metric", "sector_code", "value", "n_peers", "sector_median", "peer_rank")


def sector_trends(panel: DataFrame, companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Each sector's sales, growth, margin, return and concentration per year, in percent of sums over its companies.

    Growth compares the companies that report sales for both this calendar year and
    the one before, so entering or leaving the panel doesn't move it.
    """
    c = F.col
    df = add_turnover_days(add_profit_lines(panel))
    last_year = F.when(F.lag("year").over(by_year()) == c("year") - 1, F.lag("sales").over(by_year()))
    df = df.withColumn("last_sales", last_year).join(company_sectors(companies, sectors), "company_id")

    def share(part: str, whole: str) -> Column:
        both = c(part).isNotNull() & c(whole).isNotNull()
        return F.lit(100.0) * F.try_divide(F.sum(F.when(both, c(part))), F.sum(F.when(both, c(whole))))

    return df.groupBy("sector_code", "year").agg(
        F.count("*").alias("n_companies"), F.sum("sales").alias("sales"), (share("sales", "last_sales") - 100).alias("sales_growth"),
        share("ebitda", "sales").alias("ebitda_margin"), share("ebit", "capital_employed").alias("roce"),
        (F.lit(100.0) * F.try_divide(F.max("sales"), F.sum("sales"))).alias("top_share"))


def others_median(multiples: DataFrame) -> DataFrame:
    """``company_id``, ``n_peers`` and ``peer_multiple``: the median without the company's own multiple.

    Without one value, the positions from it on move up by one, so the four values
    around a sector's middle tell the median for each of its companies.
    """
    known = multiples.where("market_multiple is not null")
    counts = value_counts(known, ["sector_code"], "market_multiple")
    half = F.floor(F.col("size") / 2)
    middle = counts.groupBy("sector_code").agg(
        F.max("size").alias("size"), *(nth_value("market_multiple", half + i).alias(f"_{i}") for i in range(3)))
    c = F.col
    own, even = c("market_multiple"), c("size") % 2 == 0

    def without_own(position: int) -> Column:
        """The value at size // 2 + position once the company's own is gone."""
        return F.when(own <= c(f"_{position}"), c(f"_{position + 1}")).otherwise(c(f"_{position}"))

    # An even number leaves one middle value, at size // 2; an odd one two, there and one further.
    others = F.when(even, without_own(0)).otherwise((without_own(0) + without_own(1)) / 2)
    whole = F.when(even, (c("_0") + c("_1")) / 2).otherwise(c("_1"))
    return multiples.join(middle, "sector_code", "left").select(
        "company_id", (F.coalesce("size", F.lit(0)) - own.isNotNull().cast("long")).alias("n_peers"),
        F.when(own.isNull(), whole).when(c("size") > 1, others).alias("peer_multiple"))


def peer_valuation(panel: DataFrame, profit: DataFrame, valued: DataFrame, market_inputs: DataFrame,
                   companies: DataFrame, sectors: DataFrame, unit: float = RUPEES_PER_CRORE) -> DataFrame:
    """Value per share at the median market multiple of the sector's other companies, beside the base case's.

    A peer needs a market multiple in its latest snapshot, but no statements.
    """
    c = F.col
    multiples = company_sectors(companies, sectors).join(
        market_snapshot(market_inputs).select("company_id", "market_multiple"), "company_id", "left")
    latest = anchor_rows(panel).select("company_id", "debt", "cash_operating", "equity_shares").join(
        anchor_rows(profit).select("company_id", "ebitda"), "company_id")
    base = valued.where("scenario = 'base'").select("company_id", c("value_per_share").alias("dcf_value"))
    df = others_median(multiples).join(latest, "company_id").join(base, "company_id", "left")
    df = df.withColumn("peer_ev", c("peer_multiple") * c("ebitda"))
    df = df.withColumn("peer_value", div((c("peer_ev") - c("debt") + c("cash_operating")) * unit, c("equity_shares")))
    return df.select("company_id", "n_peers", "peer_multiple", "peer_ev", "peer_value", "dcf_value",
                     div("dcf_value", "peer_value").alias("dcf_to_peer"))
