"""Discounted cash flow valuation per company and scenario.

The forecast is a short fixed horizon, so the model is written once as a
chain of projections over t = 1..n (``add_forecast`` and ``add_value``).  The
same projections value scenarios, grid cells, driver perturbations and
bootstrap draws: each case is a row, and no case needs a join, a shuffle or a
Python function.  Yearly forecast rows are produced by exploding the per-year
columns only where they are the requested output.

Rates in the locked assumptions are percentages with two decimals; the model
uses them as fractions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.functions.numeric import div, flag, rnd
from finpanel.operators.assumptions import anchor_rows

SCENARIOS = ("bear", "base", "bull")
HORIZON = 5
RUPEES_PER_CRORE = 1e7


@dataclass
class Case:
    """Inputs of one valuation, as columns: rates in percent, amounts in crore."""

    wacc: Column
    tg: Column
    growth: list[Column]      # raw growth per forecast year (before the fade)
    margin: list[Column]      # EBITDA margin per forecast year
    dep: Column
    capex: Column
    tax: Column


def constant_case(wacc, tg, growth, margin, dep, capex, tax, n: int = HORIZON) -> Case:
    return Case(wacc, tg, [growth] * n, [margin] * n, dep, capex, tax)


def _positive_part(x: Column) -> Column:
    """max(x, 0) that keeps NULL (``greatest`` would skip it)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 0, x).otherwise(F.lit(0.0))


FORECAST_ITEMS = ("growth", "sales", "ebitda", "depreciation", "capex", "ebit", "tax", "nopat",
                  "nwc", "d_nwc", "fcff", "discount_factor")
VALUE_ITEMS = ("pv_fcff", "terminal_value", "pv_terminal", "ev", "net_debt", "equity_value",
               "value_per_share")


def add_forecast(df: DataFrame, case: Case, sales0: str = "sales0", nwc0: str = "nwc0",
                 prefix: str = "_f_") -> DataFrame:
    """Add the yearly forecast of one case per row as columns ``{prefix}{item}{t}``.

    Growth fades linearly from each year's raw growth to terminal growth:
    g_t - (g_t - tg)(t - 1)/(n - 1).  Tax applies to positive EBIT only; NWC
    keeps its anchor share of sales; cash flows are discounted at year end.

    Each year is a separate projection that refers to the previous year's
    columns by name, so the plan stays linear in the horizon: Catalyst keeps
    the stages apart rather than copying a year's expression into every
    later year, and whole-stage codegen stays within its method size.
    """
    n = len(case.growth)
    df = add_rates(df, case.wacc, case.tg, case.dep, case.capex, case.tax, n, prefix)
    df = df.withColumns({f"{prefix}{name}{t}": rate for t in range(1, n + 1) for name, rate in (
        ("growth", faded_growth(case.growth[t - 1], F.col(f"{prefix}tg"), t, n)), ("m", case.margin[t - 1] / 100))})
    return add_flows(df, n, sales0, nwc0, prefix)


def faded_growth(growth_pct: Column, tg: Column, t: int, n: int) -> Column:
    """Growth of forecast year ``t`` of ``n`` as a fraction, faded towards terminal growth ``tg``, a fraction too."""
    g = growth_pct / 100
    return g - (g - tg) * F.lit(float(t - 1)) / F.lit(float(n - 1)) if n > 1 else g


def add_rates(df: DataFrame, wacc: Column, tg: Column, dep: Column, capex: Column, tax: Column, n: int,
              prefix: str = "_f_") -> DataFrame:
    """Add the rates that all forecast years share, as fractions, and each year's discount factor."""
    df = df.withColumns({f"{prefix}{name}": rate / 100 for name, rate in (
        ("wacc", wacc), ("tg", tg), ("dep", dep), ("capexr", capex), ("taxr", tax))})
    return df.withColumns({f"{prefix}discount_factor{t}": F.lit(1.0) / F.pow(1 + F.col(f"{prefix}wacc"), F.lit(float(t)))
                           for t in range(1, n + 1)})


def add_flows(df: DataFrame, n: int, sales0: str = "sales0", nwc0: str = "nwc0", prefix: str = "_f_") -> DataFrame:
    """Add the amounts of each forecast year from its growth ``{prefix}growth{t}``, its margin
    ``{prefix}m{t}`` and the rates of ``add_rates``."""
    def col(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    sales_prev, nwc_prev = F.col(sales0), F.col(nwc0)
    for t in range(1, n + 1):
        df = df.withColumn(f"{prefix}sales{t}", sales_prev * (1 + col(f"growth{t}")))
        sales = col(f"sales{t}")
        df = df.withColumns({
            f"{prefix}ebitda{t}": sales * col(f"m{t}"),
            f"{prefix}depreciation{t}": sales * col("dep"),
            f"{prefix}capex{t}": sales * col("capexr"),
            f"{prefix}nwc{t}": div(sales * F.col(nwc0), F.col(sales0)),
        })
        df = df.withColumn(f"{prefix}ebit{t}", col(f"ebitda{t}") - col(f"depreciation{t}"))
        df = df.withColumn(f"{prefix}tax{t}", _positive_part(col(f"ebit{t}")) * col("taxr"))
        df = df.withColumns({
            f"{prefix}nopat{t}": col(f"ebit{t}") - col(f"tax{t}"),
            f"{prefix}d_nwc{t}": col(f"nwc{t}") - nwc_prev,
        })
        df = df.withColumn(f"{prefix}fcff{t}", col(f"nopat{t}") + col(f"depreciation{t}")
                           - col(f"capex{t}") - col(f"d_nwc{t}"))
        sales_prev, nwc_prev = sales, col(f"nwc{t}")
    return df


def add_value(df: DataFrame, wacc: Column, tg: Column, horizon: int, debt0: str = "debt0", cash0: str = "cash0",
              shares0: str = "shares0", unit: float = RUPEES_PER_CRORE,
              prefix: str = "_f_") -> DataFrame:
    """Present value of a forecast from ``add_forecast`` plus a perpetuity terminal value,
    bridged to per-share value, as columns ``{prefix}{item}``.

    NULL when WACC does not exceed terminal growth.
    """
    def col(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    valid = wacc > tg
    pv = col("fcff1") * col("discount_factor1")
    for t in range(2, horizon + 1):
        pv = pv + col(f"fcff{t}") * col(f"discount_factor{t}")
    tv = F.when(valid, col(f"fcff{horizon}") * (1 + col("tg")) / (col("wacc") - col("tg")))
    df = df.withColumns({f"{prefix}pv_fcff": pv, f"{prefix}terminal_value": tv,
                         f"{prefix}net_debt": F.col(debt0) - F.col(cash0)})
    df = df.withColumn(f"{prefix}pv_terminal", col("terminal_value") * col(f"discount_factor{horizon}"))
    df = df.withColumn(f"{prefix}ev", col("pv_fcff") + col("pv_terminal"))
    df = df.withColumn(f"{prefix}equity_value", col("ev") - col("net_debt"))
    return df.withColumn(f"{prefix}value_per_share",
                         div(col("equity_value") * F.lit(unit), F.col(shares0)))


def end_generated_stage(df: DataFrame) -> DataFrame:
    """Close the whole-stage generated code of ``df``'s plan at this point.

    Each row passes through a one-element ``inline``, a generator Spark runs
    outside whole-stage code, so the steps before and after it are compiled
    as separate, smaller methods.  The whole five-year model fused with the
    steps that build its cases can make one method too large for the JVM's
    just-in-time compiler, and such a stage runs several times slower.  Rows
    and values are unchanged.
    """
    return df.select("*", F.inline(F.array(F.struct(F.lit(0).alias("_stage_end"))))).drop(
        "_stage_end")


def with_value_per_share(df: DataFrame, case: Case, name: str = "value_per_share") -> DataFrame:
    """Add the value per share of one case per row as column ``name``.

    The row must carry the anchor columns ``sales0``, ``nwc0``, ``debt0``,
    ``cash0`` and ``shares0``; working columns are dropped again.  The model
    starts its own generated stage (``end_generated_stage``).
    """
    prefix = "_vps_"
    n = len(case.growth)
    df = end_generated_stage(df)
    out = add_value(add_forecast(df, case, prefix=prefix), case.wacc, case.tg, n, prefix=prefix)
    out = out.withColumn(name, F.col(f"{prefix}value_per_share"))
    return out.drop(*[c for c in out.columns if c.startswith(prefix)])


# ------------------------------------------------------------- inputs

def anchor_inputs(panel: DataFrame) -> DataFrame:
    """Latest-year balances that seed the forecast and the equity bridge."""
    c = F.col
    return anchor_rows(panel).select(
        "company_id",
        c("year").alias("anchor_year"),
        c("sales").alias("sales0"),
        (c("debtors") + c("inventory") + c("cash_operating") - c("payables")).alias("nwc0"),
        c("debt").alias("debt0"),
        c("cash_operating").alias("cash0"),
        c("equity_shares").alias("shares0"),
    )


def valuation_inputs(locked: DataFrame, panel: DataFrame) -> DataFrame:
    """Locked assumptions of the companies to value, with their anchor balances."""
    return locked.join(anchor_inputs(panel), "company_id", "inner")


def _scenario_rows(inputs: DataFrame) -> DataFrame:
    """One row per company and scenario, holding that scenario's growth and margin."""
    cases = F.array(*[
        F.struct(F.lit(s).alias("scenario"), F.col(f"growth_{s}").alias("g"),
                 F.col(f"margin_{s}").alias("m"))
        for s in SCENARIOS])
    return inputs.select("*", F.inline(cases))


def _scenario_case(n: int) -> Case:
    c = F.col
    return constant_case(c("wacc"), c("tg"), c("g"), c("m"), c("dep_pct"), c("capex_pct"),
                         c("tax_rate"), n)


def dcf_forecast(inputs: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Yearly projection rows per company, scenario and forecast year."""
    rows = add_forecast(_scenario_rows(inputs), _scenario_case(horizon), prefix="_f_")
    arr = F.array(*[
        F.struct(F.lit(t).alias("t"), *[F.col(f"_f_{k}{t}").alias(k) for k in FORECAST_ITEMS])
        for t in range(1, horizon + 1)])
    out = rows.select("company_id", "scenario", "anchor_year", F.inline(arr))
    return out.select("company_id", "scenario", F.col("t").cast("int").alias("t"),
                      (F.col("anchor_year") + F.col("t")).cast("int").alias("year"),
                      *FORECAST_ITEMS)


def dcf_valuation(inputs: DataFrame, horizon: int = HORIZON,
                  unit: float = RUPEES_PER_CRORE) -> DataFrame:
    """Enterprise value, equity bridge and value per share per company and scenario."""
    case = _scenario_case(horizon)
    rows = add_forecast(_scenario_rows(inputs), case, prefix="_f_")
    rows = add_value(rows, case.wacc, case.tg, horizon, unit=unit, prefix="_f_")
    return rows.select("company_id", "scenario",
                       *[F.col(f"_f_{k}").alias(k) for k in VALUE_ITEMS])


# ------------------------------------------------------------ preflight

PREFLIGHT_CHECKS = ("wacc_present", "growth_ordered", "margin_ordered", "tg_below_wacc",
                    "capex_above_dep")


def preflight_conditions() -> dict[str, Column]:
    c = F.col
    return {
        "wacc_present": c("wacc").isNotNull(),
        "growth_ordered": (c("growth_bear") < c("growth_base")) & (c("growth_base") < c("growth_bull")),
        "margin_ordered": (c("margin_bear") < c("margin_base")) & (c("margin_base") < c("margin_bull")),
        "tg_below_wacc": c("tg") < c("wacc"),
        "capex_above_dep": c("capex_pct") > c("dep_pct"),
    }


def preflight_gate(locked: DataFrame) -> DataFrame:
    """Five gates per company; a NULL operand fails its gate."""
    conds = preflight_conditions()
    checks = F.array(*[F.struct(F.lit(k).alias("check"), flag(v).alias("passed"))
                       for k, v in conds.items()])
    return locked.select("company_id", F.lit("preflight").alias("stage"), F.inline(checks))


def passing_companies(locked: DataFrame) -> DataFrame:
    """Locked rows of the companies that pass every gate; the others are held back."""
    all_pass = F.lit(True)
    for v in preflight_conditions().values():
        all_pass = all_pass & flag(v)
    return locked.where(all_pass)


def passed_all(locked: DataFrame) -> DataFrame:
    """``locked`` with ``passed``, whether the company passes every gate."""
    return locked.withColumn("passed", reduce(lambda a, b: a & b, map(flag, preflight_conditions().values())))


# ------------------------------------------------------------ multiples

def implied_multiples(valuation: DataFrame, profit: DataFrame) -> DataFrame:
    """EV over the latest historical EBITDA, rounded to 2 places."""
    latest = anchor_rows(profit).select("company_id", F.col("ebitda").alias("latest_ebitda"))
    df = valuation.select("company_id", "scenario", "ev").join(latest, "company_id", "left")
    return df.withColumn("implied_ev_ebitda", rnd(div("ev", "latest_ebitda"), 2))


def market_comparison(multiples: DataFrame, resolved: DataFrame, companies: DataFrame,
                      sectors: DataFrame) -> DataFrame:
    """Implied multiple against the company's market multiple and its sector median.

    Spark picks the join with the sector list by its size; the company
    dimension joins on ``company_id``.
    """
    sector = (companies.select("company_id",
                               F.upper(F.trim("sector_code")).alias("sector_code"))
              .join(sectors.select("sector_code", "sector_multiple"),
                    "sector_code", "left")
              .select("company_id", "sector_multiple"))
    df = (multiples.join(resolved.select("company_id", "market_multiple"), "company_id", "left")
          .join(sector, "company_id", "left"))
    c = F.col
    return df.select(
        "company_id", "scenario", "implied_ev_ebitda", "market_multiple", "sector_multiple",
        div("implied_ev_ebitda", "market_multiple").alias("vs_market"),
        div("implied_ev_ebitda", "sector_multiple").alias("vs_sector"),
        flag(c("implied_ev_ebitda") < c("market_multiple")).alias("below_market"),
    )
