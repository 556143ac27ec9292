"""Data-quality and integrity checks.

Each check returns rows of ``(company_id, stage, check, passed, ...)``; a check
whose input is missing fails rather than passing silently.  Checks are
per-company aggregations or windows partitioned by company.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.numeric import div, flag, rnd
from finpanel.operators.assumptions import LOCKED_COLUMNS, anchor_rows
from finpanel.operators.ratios import add_profit_lines
from finpanel.operators.valuation import RUPEES_PER_CRORE, SCENARIOS

CHECK_COLUMNS = ["company_id", "stage", "check", "passed", "detail"]


def _stage_check(stage: str, check: str) -> list:
    return [F.lit(stage).alias("stage"), F.lit(check).alias("check")]


def share_count_check(panel: DataFrame, resolved: DataFrame, tolerance: float = 0.01,
                      unit: float = RUPEES_PER_CRORE) -> DataFrame:
    """Share capital over face value against the latest reported share count."""
    c = F.col
    anchor = anchor_rows(panel).select("company_id", "equity_share_cap", "equity_shares")
    df = anchor.join(resolved.select("company_id", "face_value"), "company_id", "inner")
    implied = div(c("equity_share_cap") * F.lit(unit), c("face_value"))
    df = df.withColumn("implied_shares", implied)
    gap = div(F.abs(c("implied_shares") - c("equity_shares")), c("equity_shares"))
    return df.select("company_id", *_stage_check("valuation", "share_count"), "implied_shares",
                     gap.alias("gap"), flag(gap <= tolerance).alias("passed"))


def capex_check(ratio_panel: DataFrame, locked: DataFrame) -> DataFrame:
    """Years of negative capex, and whether capex exceeds depreciation as a share of sales."""
    c = F.col
    years = ratio_panel.groupBy("company_id").agg(F.sort_array(F.collect_list(
        F.when(c("capex") < 0, c("year")))).alias("negative_capex_years"))
    df = locked.select("company_id", "capex_pct", "dep_pct").join(years, "company_id", "left")
    return df.select(
        "company_id", *_stage_check("assumptions", "capex_above_dep"),
        flag(c("capex_pct") > c("dep_pct")).alias("passed"),
        F.coalesce(c("negative_capex_years"), F.array().cast("array<int>"))
        .alias("negative_capex_years"))


def assumption_reconciliation(stored: DataFrame, derived: DataFrame,
                              tolerance: float = 0.05) -> DataFrame:
    """Stored locked assumptions against freshly derived ones, plus two rules on stored values."""
    c = F.col
    d = derived.select("company_id", *[c(k).alias(f"_d_{k}") for k in LOCKED_COLUMNS])
    df = stored.join(d, "company_id", "left")
    checks = [F.struct(F.lit(f"match_{k}").alias("check"),
                       flag(F.abs(c(k) - c(f"_d_{k}")) <= tolerance).alias("passed"),
                       F.format_string("stored=%s derived=%s", c(k), c(f"_d_{k}")).alias("detail"))
              for k in LOCKED_COLUMNS]
    checks.append(F.struct(F.lit("tg_below_wacc").alias("check"),
                           flag(c("tg") < c("wacc")).alias("passed"),
                           F.format_string("tg=%s wacc=%s", c("tg"), c("wacc")).alias("detail")))
    checks.append(F.struct(F.lit("capex_above_dep").alias("check"),
                           flag(c("capex_pct") > c("dep_pct")).alias("passed"),
                           F.format_string("capex_pct=%s dep_pct=%s", c("capex_pct"),
                                           c("dep_pct")).alias("detail")))
    return df.select("company_id", F.lit("integrity").alias("stage"), F.inline(F.array(*checks)))


RECONCILIATION_CHECKS = tuple(f"match_{k}" for k in LOCKED_COLUMNS) + ("tg_below_wacc",
                                                                        "capex_above_dep")


def statement_reconciliation(panel: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Reported totals and profits of each company year against the lines they are made of.

    The liabilities side must equal total assets, pre-tax profit must follow from
    EBIT, and net profit from pre-tax profit.  Nothing is corrected.
    """
    c = F.col
    checks = {"balance_total": (c("total_debt"), c("total_assets")),
              "pre_tax_profit": (c("ebt"), c("ebit") - c("interest") + c("other_income")),
              "net_profit": (c("net_profit"), c("ebt") - c("tax"))}
    rows = add_profit_lines(panel).select("company_id", "year", F.inline(F.array(*(
        F.struct(F.lit(name).alias("check"), reported.alias("reported"), expected.alias("expected"))
        for name, (reported, expected) in checks.items()))))
    gap = c("reported") - c("expected")
    return rows.select("*", rnd(gap, 2).alias("gap"), flag(F.abs(gap) <= F.abs("reported") * tolerance).alias("passed"))


def valuation_check(valuation: DataFrame) -> DataFrame:
    """Exactly the three scenarios, values rising bear < base < bull, every EV positive."""
    c = F.col

    def v(s: str):
        return F.max(F.when(c("scenario") == s, c("value_per_share")))

    agg = valuation.groupBy("company_id").agg(
        F.sort_array(F.collect_set("scenario")).alias("_set"),
        v("bear").alias("_bear"), v("base").alias("_base"), v("bull").alias("_bull"),
        F.min(flag(c("ev") > 0)).alias("_ev"))
    expected = F.array(*[F.lit(s) for s in sorted(SCENARIOS)])
    checks = F.array(
        F.struct(F.lit("scenario_set").alias("check"), flag(c("_set") == expected).alias("passed"),
                 F.array_join(c("_set"), ",").alias("detail")),
        F.struct(F.lit("values_ordered").alias("check"),
                 flag((c("_bear") < c("_base")) & (c("_base") < c("_bull"))).alias("passed"),
                 F.format_string("bear=%s base=%s bull=%s", c("_bear"), c("_base"),
                                 c("_bull")).alias("detail")),
        F.struct(F.lit("ev_positive").alias("check"), flag(c("_ev")).alias("passed"),
                 F.lit(None).cast("string").alias("detail")),
    )
    return agg.select("company_id", F.lit("integrity").alias("stage"), F.inline(checks))


VALUATION_CHECKS = ("scenario_set", "values_ordered", "ev_positive")


def _never_rises(df: DataFrame, part: list[str], order: str, value: str) -> DataFrame:
    """Per company: each non-NULL value is at most the previous non-NULL one."""
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(value, ignorenulls=True).over(w)
    rises = flag(F.col(value) > prev)
    return df.withColumn("_rises", rises).groupBy("company_id").agg(
        (~F.max("_rises")).alias("passed"))


def grid_monotonic_check(grid: DataFrame) -> DataFrame:
    """For every terminal growth, value per share never rises as WACC rises (NULLs skipped)."""
    df = _never_rises(grid, ["company_id", "tg_offset_bp"], "wacc_offset_bp", "value_per_share")
    return df.select("company_id", *_stage_check("integrity", "grid_monotonic"), "passed")


def ranking_check(ranking: DataFrame) -> DataFrame:
    """Driver swings never rise as rank worsens (NULL swings skipped)."""
    df = _never_rises(ranking, ["company_id"], "rank", "swing")
    return df.select("company_id", *_stage_check("integrity", "ranking_order"), "passed")


def negative_share() -> Column:
    """Aggregate of bootstrap draws: the percentage with a negative value per share."""
    return F.avg(F.when(F.col("value_per_share") < 0, 100.0).otherwise(0.0))


def bootstrap_check(values: DataFrame | None, summary: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Share of negative draws recomputed from the draws against the stored summary.

    Without ``values`` the summary holds the recomputed share, the ``negative_share`` of
    the draws that it was made from, as ``recomputed``.
    """
    c = F.col
    df = summary if values is None else values.groupBy("company_id").agg(negative_share().alias("recomputed")).join(
        summary.select("company_id", "pct_negative"), "company_id", "full")
    return df.select(
        "company_id", *_stage_check("integrity", "bootstrap_negative_share"),
        flag(F.abs(c("recomputed") - c("pct_negative")) <= tolerance).alias("passed"),
        "recomputed")


def _as_check_rows(df: DataFrame) -> DataFrame:
    cols = [F.col(x) for x in ("company_id", "stage", "check", "passed")]
    detail = F.col("detail") if "detail" in df.columns else F.lit(None).cast("string")
    return df.select(*cols, detail.alias("detail"))


INTEGRITY_CHECKS = {
    "assumption_reconciliation": RECONCILIATION_CHECKS,
    "valuation_check": VALUATION_CHECKS,
    "grid_monotonic_check": ("grid_monotonic",),
    "bootstrap_check": ("bootstrap_negative_share",),
    "ranking_check": ("ranking_order",),
}


def integrity_checks(checks: dict[str, DataFrame | None]) -> DataFrame:
    """All check rows of the integrity stage; a missing input fails its checks for every
    company that appears in the others."""
    present = {k: _as_check_rows(v) for k, v in checks.items() if v is not None}
    if not present:
        raise ValueError("integrity_checks needs at least one check result")
    rows = reduce(DataFrame.unionByName, present.values())
    missing = [k for k, v in checks.items() if v is None]
    if missing:
        companies = rows.select("company_id").distinct()
        failed = F.array(*[
            F.struct(F.lit(name).alias("check"),
                     F.lit(f"input {src} is missing").alias("detail"))
            for src in missing for name in INTEGRITY_CHECKS.get(src, (src,))])
        fails = companies.select("company_id", F.inline(failed)).select(
            "company_id", F.lit("integrity").alias("stage"), "check",
            F.lit(False).alias("passed"), "detail")
        rows = rows.unionByName(fails)
    return rows


def integrity_report(check_rows: DataFrame) -> DataFrame:
    """Per company: number of checks, number passed, and whether all passed."""
    c = F.col
    out = check_rows.groupBy("company_id").agg(
        F.count("*").alias("n_checks"), F.count_if(c("passed")).alias("n_passed"))
    return out.withColumn("all_passed", c("n_passed") == c("n_checks"))


def completeness_check(companies: DataFrame, results: dict[str, DataFrame | None]) -> DataFrame:
    """Companies missing from each required result; an absent result misses everyone."""
    ids = companies.select("company_id").distinct()
    parts = []
    for name, df in results.items():
        missing = ids if df is None else ids.join(
            df.select("company_id").distinct(), "company_id", "left_anti")
        parts.append(missing.select("company_id", F.lit(name).alias("result")))
    return reduce(DataFrame.unionByName, parts)
