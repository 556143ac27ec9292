"""Forecast assumptions per company: growth and margin statistics, scenario
quantiles, reinvestment, tax, cost of capital and the locked assumption row.

Every statistic is a per-company aggregate over that company's years, so a
group is bounded by the length of a company's history; exact percentiles are
therefore safe at any number of companies.  Quantiles interpolate linearly
between order statistics and standard deviations are the sample form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from finpanel.functions.numeric import div, flag, pct, rnd
from finpanel.operators.ratios import (
    COST_LINES, KEY, SHOCK_YEARS, add_cost_structure, add_profit_lines, by_year, latest_first,
)


def recent_first() -> WindowSpec:
    """Running frame over a company's rows, latest year first."""
    return latest_first().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _shock(shock_years) -> Column:
    return F.col("year").isin(list(shock_years))


def growth_pct(sales: Column, previous_sales: Column) -> Column:
    """100 x (sales / previous - 1), NULL for NULL operands or zero previous sales."""
    return F.lit(100.0) * (div(sales, previous_sales) - 1)


def add_growth(panel: DataFrame) -> DataFrame:
    return panel.withColumn("growth", growth_pct(F.col("sales"), F.lag("sales").over(by_year())))


def add_margin(df: DataFrame) -> DataFrame:
    return df.withColumn("margin", pct("ebitda", "sales"))


def _quantiles(c: Column | str, qs) -> Column:
    return F.percentile(c, list(qs))


# ------------------------------------------------------------ growth stats

def growth_stats(panel: DataFrame, shock_years=SHOCK_YEARS) -> DataFrame:
    """Sales growth summary for forecasting, in percent and unrounded.

    ``growth_last3_mean`` averages the three latest non-NULL growths.
    ``growth_last3_mean_ex_shock`` first drops shock-year rows and recomputes
    growth over the remaining rows (filter, then lag), which one window pass
    does by carrying the previous non-shock row's sales forward.
    """
    shock = _shock(shock_years)
    prev_kept = F.last(F.when(~shock, F.struct(F.col("sales").alias("s"))), ignorenulls=True).over(
        by_year().rowsBetween(Window.unboundedPreceding, -1))
    df = add_growth(panel).withColumn(
        "growth_ex", F.when(~shock, growth_pct(F.col("sales"), prev_kept["s"])))
    df = df.withColumns({
        "_k": F.count("growth").over(recent_first()),
        "_kx": F.count("growth_ex").over(recent_first()),
    })
    q = _quantiles("growth", (0.25, 0.5, 0.75))
    out = df.groupBy("company_id").agg(
        F.avg("growth").alias("growth_mean"),
        F.avg(F.when(F.col("_k") <= 3, F.col("growth"))).alias("growth_last3_mean"),
        F.median("growth").alias("growth_median"),
        F.stddev_samp("growth").alias("growth_std"),
        q.alias("_q"),
        F.avg(F.when(F.col("_kx") <= 3, F.col("growth_ex"))).alias("growth_last3_mean_ex_shock"),
    )
    return out.select(
        "company_id", "growth_mean", "growth_last3_mean", "growth_median", "growth_std",
        F.col("_q")[0].alias("growth_p25"), F.col("_q")[1].alias("growth_p50"),
        F.col("_q")[2].alias("growth_p75"), "growth_last3_mean_ex_shock")


# ------------------------------------------------------------ margin stats

def margin_stats(panel: DataFrame) -> DataFrame:
    """EBITDA margin summary in percent; the recent mean covers the three latest rows."""
    df = add_margin(add_profit_lines(panel)).withColumn("_rn", F.row_number().over(latest_first()))
    q = _quantiles("margin", (0.25, 0.5, 0.75))
    out = df.groupBy("company_id").agg(
        F.avg("margin").alias("margin_mean"),
        F.avg(F.when(F.col("_rn") <= 3, F.col("margin"))).alias("margin_last3_mean"),
        F.median("margin").alias("margin_median"),
        F.stddev_samp("margin").alias("margin_std"),
        q.alias("_q"),
        F.min("margin").alias("margin_min"),
        F.max("margin").alias("margin_max"),
    )
    return out.select(
        "company_id", "margin_mean", "margin_last3_mean", "margin_median", "margin_std",
        F.col("_q")[0].alias("margin_p25"), F.col("_q")[1].alias("margin_p50"),
        F.col("_q")[2].alias("margin_p75"), "margin_min", "margin_max")


# ------------------------------------------------------ growth distribution

DECILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def growth_distribution(panel: DataFrame) -> DataFrame:
    """Count, mean, spread, range and deciles of yearly sales growth."""
    df = add_growth(panel)
    out = df.groupBy("company_id").agg(
        F.count("growth").alias("n"),
        F.avg("growth").alias("growth_mean"),
        F.stddev_samp("growth").alias("growth_std"),
        F.min("growth").alias("growth_min"),
        F.max("growth").alias("growth_max"),
        _quantiles("growth", DECILES).alias("_q"),
    )
    names = ["growth_p10", "growth_p25", "growth_p50", "growth_p75", "growth_p90"]
    return out.select("company_id", "n", "growth_mean", "growth_std", "growth_min", "growth_max",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


# --------------------------------------------------------- exclusion impact

def exclusion_impact(panel: DataFrame, shock_years=SHOCK_YEARS) -> DataFrame:
    """How far removing shock years moves growth quartiles and the median margin.

    Growth is computed over all rows first; removal only drops rows.
    """
    shock = _shock(shock_years)
    df = add_margin(add_growth(add_profit_lines(panel)))
    qs = (0.25, 0.5, 0.75)
    out = df.groupBy("company_id").agg(
        _quantiles("growth", qs).alias("_ga"),
        _quantiles(F.when(~shock, F.col("growth")), qs).alias("_gx"),
        F.percentile("margin", 0.5).alias("margin_p50_all"),
        F.percentile(F.when(~shock, F.col("margin")), 0.5).alias("margin_p50_ex"),
    )
    cols = ["company_id"]
    for i, q in enumerate(("p25", "p50", "p75")):
        a, x = F.col("_ga")[i], F.col("_gx")[i]
        cols += [a.alias(f"growth_{q}_all"), x.alias(f"growth_{q}_ex"),
                 F.abs(a - x).alias(f"growth_{q}_gap")]
    gap = F.abs(F.col("margin_p50_all") - F.col("margin_p50_ex"))
    cols += ["margin_p50_all", "margin_p50_ex", gap.alias("margin_p50_gap"),
             (gap < 1).alias("margin_gap_small"), F.lit("excluded").alias("decision")]
    return out.select(*cols)


# ------------------------------------------------------- scenario quantiles

def scenario_quantiles(panel: DataFrame, shock_years=SHOCK_YEARS) -> DataFrame:
    """Bear, base and bull growth and margin: P25, P50 and P75 of non-shock years.

    Growth is computed over all rows, then shock-year rows are dropped
    (lag, then filter).
    """
    shock = _shock(shock_years)
    df = add_margin(add_growth(add_profit_lines(panel)))
    qs = (0.25, 0.5, 0.75)
    out = df.groupBy("company_id").agg(
        _quantiles(F.when(~shock, F.col("growth")), qs).alias("_g"),
        _quantiles(F.when(~shock, F.col("margin")), qs).alias("_m"),
    )
    return out.select(
        "company_id",
        *[F.col("_g")[i].alias(f"growth_{s}") for i, s in enumerate(("bear", "base", "bull"))],
        *[F.col("_m")[i].alias(f"margin_{s}") for i, s in enumerate(("bear", "base", "bull"))],
    )


# ------------------------------------------------------------ margin driver

def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over complete pairs; NULL for fewer than two pairs or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def margin_driver(panel: DataFrame, lines=COST_LINES) -> DataFrame:
    """The cost line whose yearly change in share of sales correlates lowest (most
    negatively) with the change in EBITDA margin; the first listed line wins ties.

    Correlations that agree to nine places tie: the rest is rounding noise."""
    df = add_cost_structure(add_profit_lines(panel), lines)
    def change(c: str) -> Column:
        return F.col(c) - F.lag(c).over(by_year())

    df = df.select("company_id", change("ebitda_margin_pct").alias("d_margin"),
                   *[change(f"{line}_pct_sales").alias(f"d_{line}") for line in lines])
    agg = df.groupBy("company_id").agg(
        *[pearson(F.col("d_margin"), F.col(f"d_{line}")).alias(f"c_{line}") for line in lines])
    cands = F.array(*[
        F.struct(F.round(f"c_{line}", 9).alias("rounded"), F.lit(i).alias("pos"), F.lit(line).alias("line"),
                 F.col(f"c_{line}").alias("corr"))
        for i, line in enumerate(lines)])
    best = F.array_min(F.filter(cands, lambda s: s["corr"].isNotNull()))
    return (agg.select("company_id", best.alias("b"))
            .where(F.col("b").isNotNull())
            .select("company_id", F.col("b.line").alias("driver"), F.col("b.corr").alias("driver_corr")))


# ------------------------------------------------------------- forward days

def forward_days(ratio_panel: DataFrame, n: int = 3) -> DataFrame:
    """Means of debtor, inventory and payables days over each company's n latest rows."""
    df = ratio_panel.withColumn("_rn", F.row_number().over(latest_first()))
    def recent(c: str) -> Column:
        return F.avg(F.when(F.col("_rn") <= n, F.col(c)))

    return df.groupBy("company_id").agg(
        recent("debtor_days").alias("dso_fwd"),
        recent("inventory_days").alias("dio_fwd"),
        recent("payables_days").alias("dpo_fwd"))


# ------------------------------------------------------- reinvestment rates

def reinvestment_rates(ratio_panel: DataFrame, shock_years=SHOCK_YEARS, n: int = 3) -> DataFrame:
    """Forward capex and depreciation as percent of sales from the n latest non-shock years."""
    shock = _shock(shock_years)
    df = ratio_panel.withColumns({
        "_capex_pct": pct("capex", "sales"),
        "_dep_pct": pct("depreciation", "sales"),
        "_rn": F.row_number().over(latest_first()),
        "_kept": F.sum(F.when(~shock, 1).otherwise(0)).over(recent_first()),
    })
    recent_kept = ~shock & (F.col("_kept") <= n)
    return df.groupBy("company_id").agg(
        F.avg(F.when(recent_kept, F.col("_capex_pct"))).alias("capex_pct_fwd"),
        F.avg(F.when(recent_kept, F.col("_dep_pct"))).alias("dep_pct_fwd"),
        F.avg(F.when(F.col("_rn") <= n, F.col("capex_pct_sales"))).alias("capex_frac_last3"))


# --------------------------------------------------------- tax and debt cost

def effective_tax(panel: DataFrame) -> DataFrame:
    """100 x mean of tax / ebt over profitable years (a mean of ratios)."""
    ok = (F.col("ebt") > 0) & F.col("tax").isNotNull()
    return panel.groupBy("company_id").agg(
        (F.lit(100.0) * F.avg(F.when(ok, F.col("tax") / F.col("ebt")))).alias("tax_rate_implied"))


def cost_of_debt(panel: DataFrame) -> DataFrame:
    """100 x mean of interest / debt over years with interest and non-zero debt."""
    ok = F.col("interest").isNotNull() & F.col("debt").isNotNull() & (F.col("debt") != 0)
    return panel.groupBy("company_id").agg(
        (F.lit(100.0) * F.avg(F.when(ok, F.col("interest") / F.col("debt")))).alias("kd_implied"))


# ----------------------------------------------------------- market inputs

SNAPSHOT_COLUMNS = ("rf", "beta", "erp", "kd", "tax_for_kd", "face_value", "market_multiple")


def market_snapshot(market_inputs: DataFrame) -> DataFrame:
    """Each company's latest market snapshot (greatest as_of; equal rows are copies)."""
    latest = F.max(F.struct("as_of", *SNAPSHOT_COLUMNS)).alias("s")
    return (market_inputs.groupBy("company_id").agg(latest)
            .select("company_id", "s.*"))


def resolved_inputs(market_inputs: DataFrame, kd: DataFrame, tax: DataFrame) -> DataFrame:
    """Supplied cost of debt and debt tax win unless blank or zero; else the implied ones."""
    c = F.col
    snap = market_snapshot(market_inputs)
    df = snap.join(kd, "company_id", "left").join(tax, "company_id", "left")
    kd_ok = c("kd").isNotNull() & (c("kd") != 0)
    tax_ok = c("tax_for_kd").isNotNull() & (c("tax_for_kd") != 0)
    return df.select(
        "company_id", "as_of", "rf", "beta", "erp", "face_value", "market_multiple",
        F.when(kd_ok, c("kd")).otherwise(c("kd_implied")).alias("kd_used"),
        F.when(tax_ok, c("tax_for_kd")).otherwise(rnd("tax_rate_implied", 2)).alias("tax_for_kd_used"),
        F.when(kd_ok, F.lit("supplied")).otherwise(F.lit("implied")).alias("kd_source"),
        F.when(tax_ok, F.lit("supplied")).otherwise(F.lit("implied")).alias("tax_source"),
    )


def anchor_rows(df: DataFrame) -> DataFrame:
    """Each company's latest panel row by year (values kept even when missing)."""
    return (df.withColumn("_rn", F.row_number().over(latest_first()))
            .where(F.col("_rn") == 1).drop("_rn"))


def wacc(resolved: DataFrame, panel: DataFrame) -> DataFrame:
    """Weighted average cost of capital on latest book equity and debt, in percent."""
    c = F.col
    anchor = anchor_rows(panel).select(
        "company_id",
        (c("reserves") + c("equity_share_cap")).alias("equity_book"),
        c("debt").alias("debt_book"))
    df = resolved.join(anchor, "company_id", "inner")
    total = c("equity_book") + c("debt_book")
    df = df.withColumns({
        "ke": c("rf") + c("beta") * c("erp"),
        "kd_after_tax": c("kd_used") * (1 - c("tax_for_kd_used") / 100),
        "e_weight": div(c("equity_book"), total),
        "d_weight": div(c("debt_book"), total),
    })
    return df.select(
        "company_id", "ke", "kd_after_tax", "equity_book", "debt_book", "e_weight", "d_weight",
        (c("e_weight") * c("ke") + c("d_weight") * c("kd_after_tax")).alias("wacc"))


def terminal_growth(wacc_df: DataFrame, cap: float = 4.0, buffer: float = 2.0) -> DataFrame:
    """Terminal growth = min(cap, rounded WACC - buffer), checked below WACC."""
    locked = rnd("wacc", 2)
    tg = F.when(locked.isNotNull(), F.least(F.lit(cap), locked - F.lit(buffer)))
    return wacc_df.select(
        "company_id", locked.alias("wacc_locked"), tg.alias("tg"),
        flag(tg < locked).alias("tg_below_wacc"))


LOCKED_COLUMNS = ("wacc", "growth_bear", "growth_base", "growth_bull", "margin_bear",
                  "margin_base", "margin_bull", "tg", "dep_pct", "capex_pct", "tax_rate")


def locked_assumptions(companies: DataFrame, tg: DataFrame, scenarios: DataFrame,
                       reinvest: DataFrame, tax: DataFrame) -> DataFrame:
    """One row of 2-place assumptions per company; a missing part leaves NULLs.

    ``companies`` lists the companies with a panel row.  The parts are all
    keyed and partitioned by ``company_id``, so these are co-partitioned joins.
    """
    df = (companies.join(tg, "company_id", "left")
          .join(scenarios, "company_id", "left")
          .join(reinvest, "company_id", "left")
          .join(tax, "company_id", "left"))
    src = {
        "wacc": "wacc_locked", "growth_bear": "growth_bear", "growth_base": "growth_base",
        "growth_bull": "growth_bull", "margin_bear": "margin_bear", "margin_base": "margin_base",
        "margin_bull": "margin_bull", "tg": "tg", "dep_pct": "dep_pct_fwd",
        "capex_pct": "capex_pct_fwd", "tax_rate": "tax_rate_implied",
    }
    return df.select("company_id", *[rnd(src[k], 2).alias(k) for k in LOCKED_COLUMNS])


def locked_from_panel(panel: DataFrame, ratio_panel: DataFrame, market_inputs: DataFrame,
                      shock_years=SHOCK_YEARS) -> DataFrame:
    """Locked assumptions derived end to end from the panel and market snapshots."""
    tax = effective_tax(panel)
    resolved = resolved_inputs(market_inputs, cost_of_debt(panel), tax)
    tg = terminal_growth(wacc(resolved, panel))
    companies = panel.select("company_id").distinct()
    return locked_assumptions(companies, tg, scenario_quantiles(panel, shock_years),
                              reinvestment_rates(ratio_panel, shock_years), tax)
