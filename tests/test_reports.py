"""Reports that condense other results, against the same figures taken from those results with pandas."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from frames import assert_same_rows
from pyspark.sql import functions as F

from finpanel.operators import quality, reshape, sensitivity
from finpanel.operators.assumptions import LOCKED_COLUMNS
from finpanel.plans import jobs
from finpanel.plans.pipeline import Pipeline
from finpanel.session import materialize

SCENARIOS = ("bear", "base", "bull")
STAGES = ("valuation", "wacc_growth_grid", "growth_margin_grid", "driver_ranking", "bootstrap_values", "bootstrap_summary",
          "locked", "wacc", "margin_stats", "margin_driver", "implied_multiples", "ratio_panel")


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    """Every stage that the reports read is computed once."""
    p = Pipeline.from_root(spark, os.path.join(data_dir, "odd"), n_draws=60, seed=3)
    for stage in STAGES:
        p.__dict__[stage] = materialize(getattr(p, stage))
    return p


@pytest.fixture(scope="module")
def frames(pipe):
    return {stage: getattr(pipe, stage).toPandas() for stage in STAGES}


def by_company(df: pd.DataFrame, **columns) -> pd.DataFrame:
    """One row per company with the result of each function on the company's rows."""
    return pd.DataFrame([{"company_id": company} | {name: f(rows) for name, f in columns.items()}
                         for company, rows in df.groupby("company_id")])


def test_bootstrap_summary(pipe, frames):
    def quantile(q):
        return lambda rows: rows["value_per_share"].quantile(q / 100)

    value = "value_per_share"
    want = by_company(
        frames["bootstrap_values"], n=len, mean=lambda r: r[value].mean(), median=lambda r: r[value].median(),
        std=lambda r: r[value].std(ddof=0), p5=quantile(5), p25=quantile(25), p50=quantile(50), p75=quantile(75),
        p95=quantile(95), min=lambda r: r[value].min(), max=lambda r: r[value].max(),
        pct_negative=lambda r: 100 * (r[value] < 0).sum() / len(r))
    assert_same_rows(frames["bootstrap_summary"], want, ["company_id"])


def digest(frames) -> pd.DataFrame:
    value = "value_per_share"
    grid = by_company(frames["wacc_growth_grid"], wacc_grid_min=lambda r: r[value].min(), wacc_grid_max=lambda r: r[value].max())
    grid["wacc_grid_ratio"] = (grid["wacc_grid_max"] / grid["wacc_grid_min"]).where(grid["wacc_grid_min"] > 0)
    margin = by_company(frames["growth_margin_grid"], margin_grid_min=lambda r: r[value].min(),
                        margin_grid_max=lambda r: r[value].max(), margin_grid_negative=lambda r: (r[value] < 0).sum())
    summary = frames["bootstrap_summary"][["company_id", "median", "p5", "p95", "pct_negative"]]
    summary.columns = ["company_id", *(f"bootstrap_{c}" for c in summary.columns[1:])]
    top = frames["driver_ranking"].query("rank == 1")[["company_id", "driver"]].rename(columns={"driver": "top_driver"})
    out = grid
    for part in (margin, summary, top):
        out = out.merge(part, "outer", "company_id")
    return out


def test_sensitivity_digest(pipe, frames):
    got = pipe.sensitivity_digest.toPandas()
    want = digest(frames)[list(got.columns)]
    assert_same_rows(got, want, ["company_id"])
    # A grid that was not computed leaves its columns empty.
    part = sensitivity.sensitivity_digest(None, pipe.growth_margin_grid, None, pipe.driver_ranking).toPandas()
    absent = [c for c in got.columns if c.startswith(("wacc_grid", "bootstrap"))]
    assert part[absent].isna().all().all() and len(part) == want["top_driver"].notna().sum()


def test_company_synthesis(pipe, frames):
    got = pipe.synthesis.toPandas()
    want = pipe.companies.select("company_id", "ticker").toPandas()
    parts = [frames["wacc"][["company_id", "ke", "kd_after_tax", "wacc"]],
             frames["margin_stats"][["company_id", "margin_min", "margin_max"]],
             frames["locked"][["company_id", "capex_pct", "dep_pct"]], frames["margin_driver"][["company_id", "driver"]],
             frames["bootstrap_summary"][["company_id", "p5", "p95"]].rename(
                 columns={"p5": "bootstrap_p5", "p95": "bootstrap_p95"})]
    for stage, column, prefix in (("valuation", "value_per_share", "value"), ("implied_multiples", "implied_ev_ebitda", "multiple")):
        wide = frames[stage].pivot(index="company_id", columns="scenario", values=column)
        parts.append(wide.rename(columns={s: f"{prefix}_{s}" for s in SCENARIOS}).reset_index())
    parts.append(by_company(frames["driver_ranking"], ranked_drivers=lambda r: ", ".join(r.sort_values("rank")["driver"])))
    for part in parts:
        want = want.merge(part, "left", "company_id")
    assert want["ranked_drivers"].notna().any() and want["value_base"].isna().any()
    assert_same_rows(got, want[list(got.columns)], ["company_id"])


def test_stored_assumptions_that_drifted_fail(pipe, frames):
    """One stored value is moved by more than the tolerance, one by less, and one company is unknown by now."""
    first, second, third = sorted(frames["locked"].dropna()["company_id"])[:3]
    c = F.col
    stored = pipe.locked.withColumns({
        "wacc": F.when(c("company_id") == first, c("wacc") + 0.06).otherwise(c("wacc")),
        "tax_rate": F.when(c("company_id") == second, c("tax_rate") + 0.04).otherwise(c("tax_rate"))})
    derived = pipe.locked.where(c("company_id") != third)
    passed = {(r["company_id"], r["check"]): r["passed"]
              for r in quality.assumption_reconciliation(stored, derived).collect()}
    known = frames["locked"].set_index("company_id")
    assert len(passed) == len(known) * (len(LOCKED_COLUMNS) + 2)
    for company, row in known.iterrows():
        for name in LOCKED_COLUMNS:
            want = pd.notna(row[name]) and company != third and (company, name) != (first, "wacc")
            assert passed[company, f"match_{name}"] == want, (company, name)
        assert passed[company, "capex_above_dep"] == bool(row["capex_pct"] > row["dep_pct"])
        assert passed[company, "tg_below_wacc"] == bool(row["tg"] < row["wacc"] + 0.06 * (company == first))


def test_bootstrap_check_finds_a_wrong_share(pipe, frames):
    draws = frames["bootstrap_values"]
    share = draws.groupby("company_id")["value_per_share"].apply(lambda v: 100 * (v < 0).sum() / len(v))
    wrong, absent = share.index[:2]
    c = F.col
    summary = pipe.bootstrap_summary.where(c("company_id") != int(absent)).withColumn(
        "pct_negative", c("pct_negative") + F.when(c("company_id") == int(wrong), 0.2).otherwise(0.05))
    rows = {r["company_id"]: r for r in quality.bootstrap_check(pipe.bootstrap_values, summary).collect()}
    assert set(rows) == set(share.index)
    for company, row in rows.items():
        assert row["recomputed"] == pytest.approx(share[company])
        assert row["passed"] == (company not in (wrong, absent))


def test_integrity_report_counts_checks(pipe):
    checks = pipe.integrity_checks()
    rows = checks.toPandas()
    got = quality.integrity_report(checks).toPandas()
    want = by_company(rows, n_checks=len, n_passed=lambda r: r["passed"].sum())
    want["all_passed"] = want["n_checks"] == want["n_passed"]
    assert_same_rows(got, want, ["company_id"])
    # Without a grid its check fails for every company of the other checks.
    partial = quality.integrity_checks({"valuation_check": pipe.valuation_check, "grid_monotonic_check": None}).toPandas()
    grid = partial[partial["check"] == "grid_monotonic"]
    assert set(grid["company_id"]) == set(partial["company_id"]) and not grid["passed"].any()


def test_completeness_check(pipe, frames):
    results = {"ratio_panel": pipe.ratio_panel, "dcf_valuation": pipe.valuation, "driver_ranking": None}
    got = {tuple(r) for r in quality.completeness_check(pipe.companies, results).collect()}
    every = {r[0] for r in pipe.companies.select("company_id").collect()}
    present = {"ratio_panel": set(frames["ratio_panel"]["company_id"]), "dcf_valuation": set(frames["valuation"]["company_id"]),
               "driver_ranking": set()}
    assert got == {(company, name) for name, ids in present.items() for company in every - ids}


def test_column_profile(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (2, None, "a"), (2, None, "a")], "id long, `a.b` double, s string")
    rows = {tuple(r) for r in reshape.column_profile(df).collect()}
    assert rows == {("id", "bigint", 0, 3), ("a.b", "double", 2, 3), ("s", "string", 1, 3)}


def test_valuation_run_tells_why_a_company_has_no_value(pipe, frames, tmp_path):
    got = {r["company_id"]: r for r in jobs.valuation_run(pipe, str(tmp_path)).collect()}
    assert set(got) == set(frames["ratio_panel"]["company_id"])
    snapshots = {r[0] for r in pipe.market_inputs.select("company_id").distinct().collect()}
    values = frames["valuation"].set_index(["company_id", "scenario"])["value_per_share"]
    failed = pipe.preflight.where("not passed").groupBy("company_id").count().toPandas().set_index("company_id")["count"]
    for company, row in got.items():
        failures = failed.get(company, 0)
        status = "no_market_inputs" if company not in snapshots else "held_back" if failures else "valued"
        assert (row["status"], row["failed_checks"]) == (status, failures)
        for s in SCENARIOS:
            value = values.get((company, s))
            want = None if status != "valued" or pd.isna(value) else float(np.rint(value * 100) / 100)
            assert row[f"value_{s}"] == want
    assert {r["status"] for r in got.values()} >= {"held_back", "valued"}
