"""Trends over each company's history: summaries, compound growth and ROCE windows.

Inputs are the enriched panel (``ratios.ratio_panel``) or the plain panel.
Every aggregate is grouped by ``company_id`` and every window partitioned by
it, so they reuse the panel's company partitioning without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from finpanel.functions.numeric import flag
from finpanel.operators.ratios import KEY, add_profit_lines, by_company, by_year, latest_first

def roce_desc() -> WindowSpec:
    """A company's rows by ROCE, highest first, NULLs last."""
    return Window.partitionBy("company_id").orderBy(F.col("roce").desc_nulls_last())


# ------------------------------------------------------------- summaries

def _scaled(c: str, places: int) -> Column:
    """A rounded ratio as a whole number of 10^-places units.

    It stays a double: a ratio over a balance that is zero but for a rounding
    error has more units than an integer type holds.
    """
    return F.rint(F.col(c) * F.lit(10.0 ** places))


def exact_mean_rounded(c: str, places: int = 4) -> Column:
    """Mean of already rounded values, rounded to ``places`` (halves to even).

    The values are summed as whole numbers, exact up to 2^53, and divided once, so
    the result does not depend on summation order, which decides the last digit at ties.
    """
    scale = F.lit(10.0 ** places)
    return F.rint(F.try_divide(F.sum(_scaled(c, places)), F.count(c).cast("double"))) / scale


def exact_median_rounded(c: str, places: int = 4) -> Column:
    """Median (mean of the two middle values) of rounded values, rounded again."""
    scale = F.lit(10.0 ** places)
    return F.rint(F.median(_scaled(c, places))) / scale


SUMMARY_COLUMNS = ("sales_growth", "ebitda_margin", "net_margin", "debtor_turnover", "roce")


def ratio_summary(ratio_panel: DataFrame, columns=SUMMARY_COLUMNS) -> DataFrame:
    """Per company, the rounded mean and median of headline ratios."""
    aggs = []
    for c in columns:
        aggs += [exact_mean_rounded(c).alias(f"{c}_mean"),
                 exact_median_rounded(c).alias(f"{c}_median")]
    return ratio_panel.groupBy("company_id").agg(*aggs)


ERA_COLUMNS = ("sales_growth", "ebitda_margin", "roce", "cash_conversion_cycle", "debt_to_ebitda")


def era_summary(ratio_panel: DataFrame, columns=ERA_COLUMNS) -> DataFrame:
    """Per company and era, the number of years and rounded mean of each ratio."""
    return ratio_panel.groupBy("company_id", "era").agg(
        F.count("*").alias("years"), *[exact_mean_rounded(c).alias(c) for c in columns])


# ------------------------------------------------------------------ CAGR

CAGR_METRICS = ("sales", "ebitda", "net_profit", "debt", "selling_admin", "debtors", "inventory")


def cagr_metrics(panel: DataFrame, metrics=CAGR_METRICS) -> DataFrame:
    """Compound annual growth from the first to the last panel row of each company.

    Rows count, not calendar years.  NULL for a single row, a missing or zero
    first value, a missing last value, or a sign change.
    """
    df = add_profit_lines(panel)
    n = F.count("*")
    aggs = [n.alias("years")]
    for m in metrics:
        ratio = F.try_divide(F.max_by(m, "year"), F.min_by(m, "year"))
        cagr = F.when((n >= 2) & (ratio >= 0),
                      F.pow(ratio, F.lit(1.0) / (n - 1).cast("double")) - 1)
        aggs.append(cagr.alias(f"{m}_cagr"))
    return df.groupBy("company_id").agg(*aggs)


def cagr_flags(cagr: DataFrame) -> DataFrame:
    """Debt outgrowing EBITDA, selling costs or inventory outgrowing sales."""
    c = F.col
    return cagr.select(
        "company_id",
        flag(c("debt_cagr") > c("ebitda_cagr")).alias("debt_outpaces_ebitda"),
        flag(c("selling_admin_cagr") > c("sales_cagr")).alias("sga_outpaces_sales"),
        flag(c("inventory_cagr") > c("sales_cagr")).alias("inventory_outpaces_sales"),
    )


# ---------------------------------------------------------- ROCE windows

def roce_screen(ratio_panel: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Company years with ROCE above a threshold, beside the company's mean ROCE."""
    return (ratio_panel
            .select(*KEY, "roce", F.avg("roce").over(by_company()).alias("mean_roce"))
            .where(F.col("roce") > threshold))


def roce_change_pp() -> Column:
    return (F.col("roce") - F.lag("roce").over(by_year())) * 100


def large_roce_changes(ratio_panel: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Company years whose ROCE moved more than ``threshold`` points from the previous row."""
    return (ratio_panel.select(*KEY, "roce", roce_change_pp().alias("roce_change_pp"))
            .where(F.abs("roce_change_pp") > threshold))


def roce_year_rank(ratio_panel: DataFrame) -> DataFrame:
    """Unique row number (ties by year) and gapped rank of each year by ROCE."""
    by_roce_year = Window.partitionBy("company_id").orderBy(
        F.col("roce").desc_nulls_last(), F.col("year"))
    return ratio_panel.select(
        *KEY, "roce",
        F.row_number().over(by_roce_year).alias("row_num"),
        F.rank().over(roce_desc()).alias("roce_rank"),
    )


def roce_bucket_rank(ratio_panel: DataFrame) -> DataFrame:
    """Above-mean ('high') and other ('low') years, ranked by ROCE within each bucket."""
    df = ratio_panel.select(*KEY, "roce", F.avg("roce").over(by_company()).alias("mean_roce"))
    df = df.withColumn("bucket", F.when(F.col("roce") > F.col("mean_roce"), F.lit("high"))
                       .otherwise(F.lit("low")))
    in_bucket = Window.partitionBy("company_id", "bucket").orderBy(F.col("roce").desc_nulls_last())
    return df.withColumn("bucket_rank", F.rank().over(in_bucket))


def roce_quartiles(ratio_panel: DataFrame, n: int = 4) -> DataFrame:
    """Equal-count ROCE tiles within each company; tile 1 holds the best years."""
    w = Window.partitionBy("company_id").orderBy(F.col("roce").desc_nulls_last(), F.col("year"))
    return ratio_panel.select(*KEY, "roce", F.ntile(n).over(w).alias("roce_quartile"))


def next_year_roce(ratio_panel: DataFrame) -> DataFrame:
    return ratio_panel.select(*KEY, "roce", F.lead("roce").over(by_year()).alias("next_roce"))


def roce_moving_average(ratio_panel: DataFrame, n: int = 3) -> DataFrame:
    """Trailing mean of ROCE over this and the previous n-1 rows."""
    trailing = by_year().rowsBetween(-(n - 1), Window.currentRow)
    return ratio_panel.select(*KEY, "roce", F.avg("roce").over(trailing).alias("avg3"))


def roce_trend(ratio_panel: DataFrame, band: float = 3.0) -> DataFrame:
    """'improving' above +band points, 'declining' below -band, else 'stable'."""
    df = ratio_panel.select(*KEY, "roce", roce_change_pp().alias("roce_change_pp"))
    ch = F.col("roce_change_pp")
    return df.withColumn("trend", F.when(ch > band, F.lit("improving"))
                         .when(ch < -band, F.lit("declining")).otherwise(F.lit("stable")))


# -------------------------------------------------------- top-k and peaks

def latest_years(ratio_panel: DataFrame, n: int = 1) -> DataFrame:
    """Each company's n latest panel rows; missing values stay missing."""
    return (ratio_panel.withColumn("_rn", F.row_number().over(latest_first()))
            .where(F.col("_rn") <= n)
            .select(*KEY, "sales", "ebitda", "debt", "net_profit"))


def peak_sales_year(panel: DataFrame) -> DataFrame:
    """Year of highest sales per company; the earliest year wins ties."""
    best = F.max(F.struct(F.col("sales"), (-F.col("year")).alias("neg_year")))
    return (panel.where(F.col("sales").isNotNull())
            .groupBy("company_id").agg(best.alias("b"))
            .select("company_id", (-F.col("b.neg_year")).cast("int").alias("peak_year"),
                    F.col("b.sales").alias("peak_sales")))


def top_roce_years(ratio_panel: DataFrame, k: int = 10) -> DataFrame:
    """The k company years with the highest ROCE across all companies.

    A distributed top-k (each task keeps its best k, then one merge of at most
    k rows per task); the position is numbered on those k rows only.
    """
    order = [F.col("roce").desc(), F.col("company_id"), F.col("year")]
    top = (ratio_panel.where(F.col("roce").isNotNull())
           .select("company_id", "year", "roce").orderBy(*order).limit(k))
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
