"""The forecasting method tried on each company's past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.numeric import div, rnd
from finpanel.operators.assumptions import add_growth, add_margin
from finpanel.operators.ratios import SHOCK_YEARS, add_profit_lines, by_year
from finpanel.operators.valuation import HORIZON, SCENARIOS, dcf_forecast


def past_assumptions(panel: DataFrame, shock_years=SHOCK_YEARS, terminal_growth: float = 4.0) -> DataFrame:
    """What a forecast made in each panel year would have assumed, as inputs of ``dcf_forecast``.

    The quartiles of growth and margin run over the company's rows up to that
    year, which is a growing window over its history.
    """
    df = add_margin(add_growth(add_profit_lines(panel)))
    history = by_year().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    usual = ~F.col("year").isin(list(shock_years))
    quartiles = {x: F.percentile(F.when(usual, F.col(x)), [0.25, 0.5, 0.75]).over(history) for x in ("growth", "margin")}
    df = df.select("company_id", F.col("year").alias("anchor_year"), F.col("sales").alias("sales0"),
                   *(q.alias(f"_{x}") for x, q in quartiles.items()))
    rates = [rnd(F.col(f"_{x}")[i], 2).alias(f"{x}_{s}") for x in quartiles for i, s in enumerate(SCENARIOS)]
    # Sales and EBITDA don't depend on the other inputs.
    unused = [F.lit(0.0).alias(x) for x in ("wacc", "dep_pct", "capex_pct", "tax_rate", "nwc0")]
    return df.select("company_id", "anchor_year", "sales0", *rates, F.lit(terminal_growth).alias("tg"), *unused)


def forecast_backtest(panel: DataFrame, shock_years=SHOCK_YEARS, terminal_growth: float = 4.0) -> DataFrame:
    """Forecasts from every past year beside the sales and EBITDA that followed, up to five years on.

    ``in_range`` tells whether actual sales lay between the bear and the bull case.
    """
    c = F.col
    cases = dcf_forecast(past_assumptions(panel, shock_years, terminal_growth), HORIZON)

    def of(scenario: str, item: str):
        return F.max(F.when(c("scenario") == scenario, c(item)))

    forecast = cases.groupBy("company_id", (c("year") - c("t")).alias("anchor_year"), "year").agg(
        of("base", "sales").alias("forecast_sales"), of("base", "ebitda").alias("forecast_ebitda"),
        of("bear", "sales").alias("_low"), of("bull", "sales").alias("_high"))
    actual = add_profit_lines(panel).select("company_id", "year", c("sales").alias("actual_sales"),
                                            c("ebitda").alias("actual_ebitda"))
    error = F.lit(100.0) * (div("forecast_sales", "actual_sales") - 1)
    return forecast.join(actual, ["company_id", "year"]).select(
        "company_id", "anchor_year", "year", (c("year") - c("anchor_year")).alias("years_ahead"),
        "forecast_sales", "actual_sales", error.alias("sales_error_pct"), "forecast_ebitda", "actual_ebitda",
        F.when(c("_low").isNotNull() & c("_high").isNotNull(), c("actual_sales").between(c("_low"), c("_high"))).alias("in_range"))
