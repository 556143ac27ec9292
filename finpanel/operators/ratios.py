"""Derived statement lines, ratios and flags per company year.

Every operator takes the panel (one row per company_id and year) and keeps one
row per panel row.  The ``add_*`` functions append columns so that
``ratio_panel`` can chain them into the enriched panel inside one plan; the
named operators project the columns a report needs.

All windows are partitioned by ``company_id``: a company's history never leaks
into another's, and one shuffle on the company serves every lag, running
count and whole-history statistic below.  "Previous row" always means the
company's panel row with the next lower year, whatever the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from finpanel.functions.numeric import div, flag, pct, rnd

KEY = ["company_id", "year"]

def by_company() -> WindowSpec:
    """All of a company's rows."""
    return Window.partitionBy("company_id")


def by_year() -> WindowSpec:
    """A company's rows in year order."""
    return Window.partitionBy("company_id").orderBy("year")


def latest_first() -> WindowSpec:
    """A company's rows, latest year first."""
    return Window.partitionBy("company_id").orderBy(F.col("year").desc())

SHOCK_YEARS = (2020, 2021)

COST_LINES = (
    "raw_material_cost", "power_fuel", "other_mfr_exp", "employee_cost",
    "selling_admin", "other_expenses",
)


def prev(c: str) -> Column:
    """The value of ``c`` in the company's previous panel row."""
    return F.lag(c).over(by_year())


# ---------------------------------------------------------------- profit lines

def add_profit_lines(panel: DataFrame) -> DataFrame:
    c = F.col
    cogs = (c("raw_material_cost") + c("power_fuel") + c("other_mfr_exp")
            + c("employee_cost") - c("change_in_inventory"))
    gross = c("sales") - c("cogs")
    ebitda = c("gross_profit") - c("selling_admin") - c("other_expenses")
    return (panel.withColumn("cogs", cogs)
            .withColumn("gross_profit", gross)
            .withColumn("ebitda", ebitda)
            .withColumn("ebit", c("ebitda") - c("depreciation")))


def profit_lines(panel: DataFrame) -> DataFrame:
    """Cost of goods sold, gross profit, EBITDA and EBIT; EBT and net profit are inputs."""
    return add_profit_lines(panel).select(
        *KEY, "sales", "cogs", "gross_profit", "ebitda", "ebit", "ebt", "net_profit")


# ------------------------------------------------------------ margins, growth

MARGINS = {
    "gross_margin": "gross_profit", "ebitda_margin": "ebitda", "ebit_margin": "ebit",
    "ebt_margin": "ebt", "net_margin": "net_profit",
}
GROWTHS = {
    "sales_growth": "sales", "ebitda_growth": "ebitda", "ebit_growth": "ebit",
    "net_profit_growth": "net_profit",
}


def add_margin_growth(df: DataFrame) -> DataFrame:
    """Rounded margins over sales and rounded year-over-year growth."""
    cols = {name: rnd(div(src, "sales"), 4) for name, src in MARGINS.items()}
    cols.update({name: rnd(div(src, prev(src)) - 1, 4) for name, src in GROWTHS.items()})
    return df.withColumns(cols)


def margin_growth(panel: DataFrame) -> DataFrame:
    return add_margin_growth(add_profit_lines(panel)).select(*KEY, *MARGINS, *GROWTHS)


# ----------------------------------------------------------- turnover, days

TURNOVERS = {
    "debtor_turnover": "avg_debtors", "inventory_turnover": "inventory",
    "creditor_turnover": "payables", "fixed_asset_turnover": "fixed_assets",
    "capital_turnover": "capital_employed",
}
DAYS = {
    "debtor_days": ("debtor_turnover", "avg_debtors"),
    "inventory_days": ("inventory_turnover", "inventory"),
    "payables_days": ("creditor_turnover", "payables"),
}


def days_from_turnover(turnover: Column, balance: Column, sales: Column) -> Column:
    """365 / rounded turnover, rounded; a zero balance against real sales is 0 days."""
    return (F.when((balance == 0) & sales.isNotNull() & (sales != 0), F.lit(0.0))
            .otherwise(rnd(div(F.lit(365.0), turnover), 0)))


def add_turnover_days(df: DataFrame) -> DataFrame:
    c = F.col
    df = df.withColumns({
        "avg_debtors": (c("debtors") + prev("debtors")) / 2,
        "capital_employed": (F.coalesce(c("equity_share_cap"), F.lit(0.0))
                             + F.coalesce(c("reserves"), F.lit(0.0))
                             + F.coalesce(c("debt"), F.lit(0.0))),
    })
    df = df.withColumns({t: rnd(div("sales", d), 2) for t, d in TURNOVERS.items()})
    df = df.withColumns({
        d: days_from_turnover(c(t), c(b), c("sales")) for d, (t, b) in DAYS.items()})
    return df.withColumn(
        "cash_conversion_cycle", c("debtor_days") + c("inventory_days") - c("payables_days"))


def turnover_days(panel: DataFrame) -> DataFrame:
    return add_turnover_days(panel).select(
        *KEY, "avg_debtors", "capital_employed", *TURNOVERS, *DAYS, "cash_conversion_cycle")


# ------------------------------------------------------ returns and leverage

def credit_signal(d2e: Column, debt: Column, ebitda: Column,
                  stress: float = 3.0, watch: float = 1.5) -> Column:
    """Three-level credit signal on the rounded debt to EBITDA.

    Above ``stress`` is 'Stress', above ``watch`` 'Watch', else 'Healthy'
    (missing or negative leverage included); positive debt against an EBITDA
    of exactly zero is 'Stress'.
    """
    return (F.when(d2e > stress, F.lit("Stress"))
            .when(d2e > watch, F.lit("Watch"))
            .when(d2e.isNull() & (debt > 0) & (ebitda == 0), F.lit("Stress"))
            .otherwise(F.lit("Healthy")))


def add_return_leverage(df: DataFrame, stress: float = 3.0, watch: float = 1.5) -> DataFrame:
    c = F.col
    df = df.withColumns({
        "roce": rnd(div("ebit", "capital_employed"), 4),
        "interest_coverage": rnd(div("ebit", "interest"), 2),
        "debt_to_ebitda": rnd(div("debt", "ebitda"), 1),
    })
    return df.withColumn(
        "credit", credit_signal(c("debt_to_ebitda"), c("debt"), c("ebitda"), stress, watch))


def return_leverage(panel: DataFrame, stress: float = 3.0, watch: float = 1.5) -> DataFrame:
    df = add_turnover_days(add_profit_lines(panel))
    return add_return_leverage(df, stress, watch).select(
        *KEY, "roce", "interest_coverage", "debt_to_ebitda", "credit")


# ------------------------------------------------------------------- eras

def era(year: Column, shock_years=SHOCK_YEARS) -> Column:
    """'COVID' in a shock year, 'Recovery' after all of them, else 'Pre-COVID'."""
    return (F.when(year.isin(list(shock_years)), F.lit("COVID"))
            .when(year > max(shock_years), F.lit("Recovery"))
            .otherwise(F.lit("Pre-COVID")))


def era_labels(panel: DataFrame, shock_years=SHOCK_YEARS) -> DataFrame:
    return panel.select(*KEY, era(F.col("year"), shock_years).alias("era"))


# -------------------------------------------------------------- anomalies

def outlier_flag(c: str, threshold: float = 1.5) -> Column:
    """|x - company mean| > threshold x company sample std; NULL inputs give false."""
    mean = F.avg(c).over(by_company())
    std = F.stddev_samp(c).over(by_company())
    return flag(F.abs(F.col(c) - mean) > F.lit(threshold) * std)


def add_anomaly_flags(df: DataFrame, threshold: float = 1.5) -> DataFrame:
    return df.withColumns({
        "roce_flag": outlier_flag("roce", threshold),
        "cash_conversion_cycle_flag": outlier_flag("cash_conversion_cycle", threshold),
    })


def anomaly_flags(panel: DataFrame, threshold: float = 1.5) -> DataFrame:
    df = add_return_leverage(add_turnover_days(add_profit_lines(panel)))
    return add_anomaly_flags(df, threshold).select(
        *KEY, "roce_flag", "cash_conversion_cycle_flag")


# ------------------------------------------------------- capex and NWC

def add_capex_nwc(df: DataFrame) -> DataFrame:
    c = F.col
    df = df.withColumns({
        "capex": c("fixed_assets") - prev("fixed_assets") + c("depreciation"),
        "nwc": c("debtors") + c("inventory") + c("cash_operating") - c("payables"),
    })
    return df.withColumns({
        "dNWC": c("nwc") - prev("nwc"),
        "capex_pct_sales": div("capex", "sales"),
    })


def capex_nwc(panel: DataFrame) -> DataFrame:
    return add_capex_nwc(panel).select(*KEY, "capex", "nwc", "dNWC", "capex_pct_sales")


# --------------------------------------------------------- enriched panel

def ratio_panel(panel: DataFrame, shock_years=SHOCK_YEARS, anomaly_threshold: float = 1.5,
                stress: float = 3.0, watch: float = 1.5) -> DataFrame:
    """The enriched panel: raw lines plus every derived line, ratio, label and flag."""
    df = add_profit_lines(panel)
    df = add_margin_growth(df)
    df = add_turnover_days(df)
    df = add_return_leverage(df, stress, watch)
    df = df.withColumn("era", era(F.col("year"), shock_years))
    df = add_anomaly_flags(df, anomaly_threshold)
    return add_capex_nwc(df)


# ----------------------------------------------------------- sales fill

def sales_fill(panel: DataFrame) -> DataFrame:
    """Forward-fill missing sales in year order, never backwards."""
    running = by_year().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.last("sales", ignorenulls=True).over(running)
    return panel.select(
        *KEY,
        filled.alias("sales_filled"),
        (F.col("sales").isNull() & filled.isNotNull()).alias("was_filled"),
    )


def sales_gaps(filled: DataFrame) -> DataFrame:
    """Companies failing the no-gap check: some year has no sales even after filling."""
    return (filled.where(F.col("sales_filled").isNull())
            .groupBy("company_id")
            .agg(F.count("*").alias("unfilled_years"), F.min("year").alias("first_year")))


# -------------------------------------------------------- cost structure

def add_cost_structure(df: DataFrame, lines=COST_LINES) -> DataFrame:
    cols = {"ebitda_margin_pct": pct("ebitda", "sales")}
    cols.update({f"{line}_pct_sales": pct(line, "sales") for line in lines})
    return df.withColumns(cols)


def cost_structure(panel: DataFrame, lines=COST_LINES) -> DataFrame:
    """EBITDA margin and each cost line as a percentage of sales, unrounded."""
    df = add_cost_structure(add_profit_lines(panel), lines)
    return df.select(*KEY, "ebitda_margin_pct", *[f"{line}_pct_sales" for line in lines])


# ----------------------------------------------------- fallback turnovers

def fallback_turnovers(panel: DataFrame) -> DataFrame:
    """First-pass turnovers with per-company fallbacks chosen by what the company reports.

    The numerator is credit_sales when any of the company's rows has it, else
    sales; the creditor denominator is payables when any row has it, else
    other_liabilities, else none (NULL turnover and source).
    """
    c = F.col
    has_credit = F.count("credit_sales").over(by_company()) > 0
    has_payables = F.count("payables").over(by_company()) > 0
    has_other = F.count("other_liabilities").over(by_company()) > 0
    df = panel.withColumns({
        "avg_debtors": (c("debtors") + prev("debtors")) / 2,
        "numerator_source": F.when(has_credit, F.lit("credit_sales")).otherwise(F.lit("sales")),
        "creditor_source": (F.when(has_payables, F.lit("payables"))
                            .when(has_other, F.lit("other_liabilities"))),
    })
    numerator = F.when(c("numerator_source") == "credit_sales", c("credit_sales")).otherwise(c("sales"))
    denominator = (F.when(c("creditor_source") == "payables", c("payables"))
                   .when(c("creditor_source") == "other_liabilities", c("other_liabilities")))
    return df.select(
        *KEY,
        rnd(div(numerator, c("avg_debtors")), 2).alias("debtor_turnover"),
        rnd(div(numerator, c("inventory")), 2).alias("inventory_turnover"),
        rnd(div(c("sales"), denominator), 2).alias("creditor_turnover"),
        "numerator_source", "creditor_source",
    )


# ------------------------------------------------ debtor basis, inventory

def debtor_basis(panel: DataFrame) -> DataFrame:
    """Average debtors where known, else year-end debtors."""
    df = panel.withColumn("avg_debtors", (F.col("debtors") + prev("debtors")) / 2)
    return df.select(
        *KEY,
        F.coalesce("avg_debtors", "debtors").alias("debtor_basis"),
        F.when(F.col("avg_debtors").isNotNull(), F.lit("average"))
        .when(F.col("debtors").isNotNull(), F.lit("closing")).alias("basis_source"),
    )


def safe_inventory_turnover(panel: DataFrame) -> DataFrame:
    """Unrounded sales / inventory; NULL instead of failing on a zero inventory."""
    return panel.select(*KEY, div("sales", "inventory").alias("inventory_turnover_raw"))
