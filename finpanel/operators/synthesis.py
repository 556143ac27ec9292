"""One synthesis row per company, assembled from the stage results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _by_scenario(df: DataFrame, value: str, prefix: str) -> DataFrame:
    c = F.col
    return df.groupBy("company_id").agg(*[
        F.max(F.when(c("scenario") == s, c(value))).alias(f"{prefix}_{s}")
        for s in ("bear", "base", "bull")])


def company_synthesis(companies: DataFrame, wacc: DataFrame, margin_stats: DataFrame,
                      margin_driver: DataFrame, locked: DataFrame, valuation: DataFrame,
                      ranking: DataFrame, summary: DataFrame, multiples: DataFrame) -> DataFrame:
    """Capital cost, margin band and driver, reinvestment, scenario values, ranked
    drivers, bootstrap range and multiples; a part missing for a company is NULL."""
    c = F.col
    ranked = ranking.groupBy("company_id").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("rank", "driver"))), lambda s: s["driver"]),
        ", ").alias("ranked_drivers"))
    df = (companies.select("company_id", "ticker")
          .join(wacc.select("company_id", "ke", "kd_after_tax", "wacc"), "company_id", "left")
          .join(margin_stats.select("company_id", "margin_min", "margin_max"), "company_id", "left")
          .join(locked.select("company_id", "capex_pct", "dep_pct"), "company_id", "left")
          .join(_by_scenario(valuation, "value_per_share", "value"), "company_id", "left")
          .join(_by_scenario(multiples, "implied_ev_ebitda", "multiple"), "company_id", "left")
          .join(summary.select("company_id", c("p5").alias("bootstrap_p5"),
                               c("p95").alias("bootstrap_p95")), "company_id", "left")
          .join(margin_driver.select("company_id", "driver"), "company_id", "left")
          .join(ranked, "company_id", "left"))
    return df.select(
        "company_id", "ticker", "ke", "kd_after_tax", "wacc", "margin_min", "margin_max",
        "capex_pct", "dep_pct", "value_bear", "value_base", "value_bull", "multiple_bear",
        "multiple_base", "multiple_bull", "bootstrap_p5", "bootstrap_p95", "driver",
        "ranked_drivers")
