"""The valuation operators against a plain-Python model written from the formulas.

For every company that passes the gates the test recomputes the forecast,
the scenario values, the WACC x terminal-growth grid, the driver ranking and
a sample of bootstrap paths row by row, and compares them with the Spark
results over the odd-rows tables.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from finpanel.plans.pipeline import Pipeline

N = 5
UNIT = 1e7


def model(wacc, tg, growths, margins, dep, capex, tax, sales0, nwc0, debt0, cash0, shares0):
    """Forecast rows and value per share of one case; NULL (None) propagates."""
    vals = [wacc, tg, dep, capex, tax, sales0, nwc0, debt0, cash0, shares0, *growths, *margins]
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals):
        return None, None
    w, g_t = wacc / 100, tg / 100
    rows, sales_prev, nwc_prev, pv = [], sales0, nwc0, 0.0
    for t in range(1, N + 1):
        g = growths[t - 1] / 100
        growth = g - (g - g_t) * (t - 1) / (N - 1)
        sales = sales_prev * (1 + growth)
        ebitda = sales * margins[t - 1] / 100
        depreciation = sales * dep / 100
        capex_t = sales * capex / 100
        ebit = ebitda - depreciation
        tax_t = max(ebit, 0.0) * tax / 100
        nopat = ebit - tax_t
        nwc = sales * nwc0 / sales0 if sales0 != 0 else None
        if nwc is None:
            return None, None
        d_nwc = nwc - nwc_prev
        fcff = nopat + depreciation - capex_t - d_nwc
        disc = 1 / (1 + w) ** t
        pv += fcff * disc
        rows.append(dict(t=t, growth=growth, sales=sales, ebitda=ebitda, fcff=fcff,
                         discount_factor=disc))
        sales_prev, nwc_prev = sales, nwc
    if not wacc > tg or shares0 == 0:
        return rows, None
    tv = rows[-1]["fcff"] * (1 + g_t) / (w - g_t)
    ev = pv + tv * rows[-1]["discount_factor"]
    return rows, (ev - (debt0 - cash0)) * UNIT / shares0


def r2(x):
    return None if x is None else float(np.rint(x * 100) / 100)


def close(a, b, rel=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or math.isnan(a)) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    return Pipeline.from_root(spark, os.path.join(data_dir, "odd"), n_draws=40, seed=7)


@pytest.fixture(scope="module")
def inputs(pipe):
    rows = pipe.valuation_inputs.toPandas()
    rows = rows.astype(object).where(rows.notna(), None)
    return {r["company_id"]: r for r in rows.to_dict("records")}


def case_args(r, wacc=None, tg=None, growth=None, margin=None):
    g = r["growth_base"] if growth is None else growth
    m = r["margin_base"] if margin is None else margin
    return (r["wacc"] if wacc is None else wacc, r["tg"] if tg is None else tg, [g] * N, [m] * N,
            r["dep_pct"], r["capex_pct"], r["tax_rate"], r["sales0"], r["nwc0"], r["debt0"],
            r["cash0"], r["shares0"])


def test_some_companies_are_valued(inputs):
    assert len(inputs) > 0


def test_scenario_values_and_forecast(pipe, inputs):
    vals = {(r.company_id, r.scenario): r for r in pipe.valuation.collect()}
    fc = {(r.company_id, r.scenario, r.t): r for r in pipe.forecast.collect()}
    assert len(vals) == 3 * len(inputs)
    for cid, r in inputs.items():
        for s in ("bear", "base", "bull"):
            rows, vps = model(*case_args(r, growth=r[f"growth_{s}"], margin=r[f"margin_{s}"]))
            assert close(vals[(cid, s)].value_per_share, vps), (cid, s)
            for want in rows or []:
                got = fc[(cid, s, want["t"])]
                for k in ("growth", "sales", "ebitda", "fcff", "discount_factor"):
                    assert close(getattr(got, k), want[k]), (cid, s, want["t"], k)


def test_wacc_growth_grid(pipe, inputs):
    grid = pipe.wacc_growth_grid.collect()
    assert len(grid) == 25 * len(inputs)
    for g in grid:
        r = inputs[g.company_id]
        w_bp = round(r["wacc"] * 100) + g.wacc_offset_bp
        t_bp = round(r["tg"] * 100) + g.tg_offset_bp
        want = r2(model(*case_args(r, wacc=w_bp / 100, tg=t_bp / 100))[1]) if t_bp < w_bp - 100 else None
        assert close(g.value_per_share, want), g


def test_driver_ranking(pipe, inputs):
    ranking = pipe.driver_ranking.collect()
    assert len(ranking) == 4 * len(inputs)
    for d in ranking:
        r = inputs[d.company_id]
        w, t = round(r["wacc"] * 100), round(r["tg"] * 100)
        g, m = round(r["growth_base"] * 100), round(r["margin_base"] * 100)
        up = {"wacc": (w + 100, t, g, m), "tg": (w, min(t + 100, w - 100), g, m),
              "growth": (w, t, g + 100, m), "margin": (w, t, g, m + 100)}[d.driver]
        down = {"wacc": (w - 100, t, g, m), "tg": (w, t - 100, g, m),
                "growth": (w, t, g - 100, m), "margin": (w, t, g, m - 100)}[d.driver]

        def value(c):
            vps = model(*case_args(r, *(x / 100 for x in c)))[1]
            return r2(vps) if c[0] > c[1] else None

        assert close(d.value_up, value(up)), d
        assert close(d.value_down, value(down)), d
        assert close(d.base_value, value((w, t, g, m))), d
    by_company = {}
    for d in ranking:
        by_company.setdefault(d.company_id, []).append(d)
    order = ["wacc", "tg", "growth", "margin"]
    for rows in by_company.values():
        want = sorted(rows, key=lambda d: (d.swing is None, -(d.swing or 0), order.index(d.driver)))
        assert [d.driver for d in want] == [d.driver for d in sorted(rows, key=lambda d: d.rank)]


def test_bootstrap_paths(pipe, inputs):
    pool = {}
    for p in pipe.bootstrap_pool.collect():
        pool.setdefault(p.company_id, {})[p.year] = (p.growth_pct, p.margin_pct)
    values = pipe.bootstrap_values.collect()
    assert {v.company_id for v in values} == set(pool) & set(inputs)
    assert len(values) == 40 * len(set(pool) & set(inputs))
    for v in values:
        r = inputs[v.company_id]
        years = v.sampled_years
        assert len(years) == N and all(y in pool[v.company_id] for y in years)
        gs = [pool[v.company_id][y][0] for y in years]
        ms = [pool[v.company_id][y][1] for y in years]
        want = model(r["wacc"], r["tg"], gs, ms, r["dep_pct"], r["capex_pct"], r["tax_rate"],
                     r["sales0"], r["nwc0"], r["debt0"], r["cash0"], r["shares0"])[1]
        assert close(v.value_per_share, r2(want)), v


def test_bootstrap_is_reproducible(spark, data_dir, pipe):
    again = Pipeline.from_root(spark, os.path.join(data_dir, "odd"), n_draws=40, seed=7)
    a = sorted(tuple(r) for r in pipe.bootstrap_values.collect())
    b = sorted(tuple(r) for r in again.bootstrap_values.collect())
    assert a == b
