"""Stored results and rules on small made-up tables."""

from __future__ import annotations

import pytest

from finpanel.functions.numeric import halfup_decimal
from finpanel.operators.assumptions import COST_LINES, margin_driver
from finpanel.operators.ratios import ratio_panel, sales_fill, sales_gaps
from finpanel.operators.sensitivity import driver_ranking, growth_margin_grid, wacc_growth_grid
from finpanel.operators.trends import era_summary, ratio_summary
from finpanel.plans import jobs
from finpanel.sources import star, store
from finpanel.sources.statements import PANEL_SCHEMA


def panel(spark, rows):
    """Panel rows from dicts; metrics that a row leaves out are missing."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in PANEL_SCHEMA) for r in rows], PANEL_SCHEMA)


def test_driver_ties_go_to_the_first_line(spark):
    """With two yearly changes every correlation is 1 or -1, so several lines tie at -1."""
    rows = []
    for company in range(60):
        for year, cost in enumerate((31.7 + company / 7, 35.1 + company / 3, 33.3)):
            shares = {line: cost / (3 + i + company / 11) for i, line in enumerate(COST_LINES)}
            rows.append({"company_id": company, "year": 2020 + year, "sales": 100.0 + year, "other_income": 0.0,
                         "change_in_inventory": 0.0} | shares)
    got = margin_driver(panel(spark, rows)).collect()
    assert len(got) == 60
    assert {r.driver for r in got} == {COST_LINES[0]}


def test_a_replaced_table_keeps_no_old_partition(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    both = spark.createDataFrame([(1, "bear", 1.0), (1, "base", 2.0)], "company_id long, scenario string, v double")
    jobs.write_forecasts(both, str(tmp_path))
    one = both.where("scenario = 'base'")
    assert jobs.write_forecasts(one, str(tmp_path)).collect() == one.collect()
    counts = jobs.publish_results(spark, {"a": both, "b": None}, str(tmp_path)).collect()
    assert [tuple(r) for r in counts] == [("a", 2)]
    assert spark.read.parquet(str(tmp_path / "dcf_forecast")).count() == 1


def test_values_beyond_a_decimal_become_null(spark):
    df = spark.createDataFrame([(2_500_000.0,), (1.00005,), (None,)], "v double")
    assert [str(r[0]) for r in df.select(halfup_decimal("v", 10, 4)).collect()] == ["None", "1.0001", "None"]


def almost_no_ebitda(spark):
    """Costs that leave nothing but a rounding error, so that leverage has more digits than a long."""
    costs = dict.fromkeys((*COST_LINES, "change_in_inventory"), 0.0) | {"raw_material_cost": 0.1, "power_fuel": 0.2}
    return ratio_panel(panel(spark, [{"company_id": 1, "year": y, "sales": 0.3, "debt": 5000.0} | costs for y in (2018, 2019)]))


def test_era_means_of_extreme_leverage(spark):
    enriched = almost_no_ebitda(spark)
    leverage = enriched.first()["debt_to_ebitda"]
    assert abs(leverage) > 2 ** 63 / 1e4
    assert [(r.years, r.debt_to_ebitda / leverage) for r in era_summary(enriched).collect()] == [(2, pytest.approx(1))]


def test_extreme_leverage_is_published(spark, tmp_path):
    enriched = almost_no_ebitda(spark)
    summaries = {"ratio_summary": ratio_summary(enriched), "era_summary": era_summary(enriched)}
    assert [tuple(r) for r in jobs.publish_results(spark, summaries, str(tmp_path)).collect()] == [
        ("ratio_summary", 1), ("era_summary", 1)]


def test_extreme_capital_costs_are_published(spark, tmp_path):
    """Equity and debt that cancel out but for a rounding error give a cost of capital with more digits than a long."""
    equity, debt = -0.3 + 0.1, 0.2
    rates = {"wacc": debt / (equity + debt) * 60, "tg": 4.0, "growth_base": 8.0, "margin_base": 20.0, "dep_pct": 3.0, "capex_pct": 5.0,
             "tax_rate": 25.0, "sales0": 100.0, "nwc0": 10.0, "debt0": 0.2, "cash0": 1.0, "shares0": 1e6}
    assert rates["wacc"] * 100 > 2 ** 63
    inputs = spark.createDataFrame([(1, *rates.values())], ["company_id", *rates])
    margins = spark.createDataFrame([(1, 10.0, 30.0)], "company_id long, margin_min double, margin_max double")
    tables = {"wacc_growth_grid": wacc_growth_grid(inputs), "growth_margin_grid": growth_margin_grid(inputs, margins),
              "driver_ranking": driver_ranking(inputs)}
    assert [tuple(r) for r in jobs.publish_results(spark, tables, str(tmp_path)).collect()] == [
        ("wacc_growth_grid", 25), ("growth_margin_grid", 25), ("driver_ranking", 4)]


def test_companies_without_first_sales_are_reported(spark):
    rows = [{"company_id": c, "year": y, "sales": s} for c, y, s in (
        (1, 2020, None), (1, 2021, 5.0), (2, 2020, 3.0), (2, 2021, None))]
    assert [tuple(r) for r in sales_gaps(sales_fill(panel(spark, rows))).collect()] == [(1, 1, 2020)]


def test_facts_are_in_the_star_or_rejected(spark, tmp_path):
    """Made-up amounts around the limits of the decimal types; a corrected company leaves the rejects."""
    companies = spark.createDataFrame([(c, "T", "N", None) for c in (1, 2)],
                                      "company_id long, ticker string, company_name string, sector_code string")
    root, huge = str(tmp_path), 1e13

    def load(rows):
        star.load_star(spark, root, ratio_panel(panel(spark, rows)), companies, buckets=2)
        return {(r["table_name"], r["company_id"], r["column_name"]): r["value"]
                for r in spark.read.parquet(f"{root}/rejects").collect()}

    rows = [{"company_id": 1, "year": 2020, "sales": huge, "debt": -huge, "tax": huge - 0.01},
            {"company_id": 2, "year": 2020, "sales": 1.0, "debt": 2 * huge}, {"company_id": 3, "year": 2020, "sales": huge}]
    first = load(rows)
    assert first == {("income_statement", 1, "sales"): huge, ("balance_sheet", 1, "debt"): -huge,
                     ("balance_sheet", 1, "capital_employed"): -huge, ("balance_sheet", 2, "debt"): 2 * huge,
                     ("balance_sheet", 2, "capital_employed"): 2 * huge}
    stored = {r["company_id"]: r for r in star.read_star(spark, root)["income_statement"].collect()}
    assert set(stored) == {1, 2} and stored[1]["sales"] is None and float(stored[1]["tax"]) == huge - 0.01
    assert load(rows[:1]) == first
    assert load([{"company_id": 1, "year": 2020, "sales": 5.0}]) == {k: v for k, v in first.items() if k[1] == 2}


def test_the_star_joins_without_a_shuffle(spark, tmp_path, monkeypatch):
    """Tables are read and joined bucket by bucket, also after a reload and after one has outgrown its buckets."""
    companies = spark.createDataFrame([(c, "T", f"N{c}", None) for c in range(40)],
                                      "company_id long, ticker string, company_name string, sector_code string")
    rows = [{"company_id": c, "year": y, "sales": float(c), "debt": float(y)} for c in range(40) for y in (2020, 2021)]
    root = str(tmp_path / "it's a star")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for batch in (rows, [{**rows[6], "sales": 7.0}]):
            star.load_star(spark, root, ratio_panel(panel(spark, batch)), companies, buckets=4)
            report = star.peer_report(star.star_report(star.read_star(spark, root)))
            plan = report._jdf.queryExecution().executedPlan().toString()
            assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan
            monkeypatch.setattr(store, "BUCKET_BYTES", 6000)
        found = {(r["company_id"], r["fiscal_year"]): (r["company_name"], float(r["debt"])) for r in report.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert store.bucket_count(spark, f"{root}/companies") == store.bucket_count(spark, f"{root}/ratios") > 4
    assert found == {(r["company_id"], r["year"]): (f"N{r['company_id']}", r["debt"]) for r in rows
                     if r["company_id"] != 3 or r["year"] == 2020}
