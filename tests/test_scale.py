"""Steps that must not bring many rows together: their plans, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.operators.shock_windows import shock_window_values
from finpanel.plans import jobs
from finpanel.plans.pipeline import Pipeline
from finpanel.operators.bootstrap import bootstrap_summary, bootstrap_values
from finpanel.operators.history import in_parts, known_cells
from finpanel.operators.quality import bootstrap_check
from finpanel.operators import bootstrap
from finpanel.sources.statements import LINE_SCHEMA, join_companies, statement_cells, statement_panel, statement_versions


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lines(spark, companies=(1, 1, 1, 2)) -> DataFrame:
    """Made-up lines, each from an upload of its own."""
    day = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(upload, company, "f", day, "sales", day, "5") for upload, company in enumerate(companies)],
                                 LINE_SCHEMA)


def test_lines_of_a_large_company_are_not_sorted_for_a_join(spark):
    one = spark.createDataFrame([(1,)], "company_id long")
    got = join_companies(lines(spark), one, "left_semi")
    assert "SortMergeJoin" not in plan(got) and "ShuffledHashJoin" in plan(got)
    assert sorted(r["upload_id"] for r in got.collect()) == [0, 1, 2] and "part" not in got.columns


def test_each_window_is_valued_by_itself(spark, data_dir):
    p = Pipeline.from_root(spark, f"{data_dir}/sf0.001")
    assert plan(shock_window_values(p.panel, p.market_inputs)).count("Window [") == 1


def test_lines_meet_snapshots_unsorted(spark):
    snapshots = spark.createDataFrame([(1, dt.datetime(2025, 2, 1)), (1, dt.datetime(2025, 3, 1))], "company_id long, as_of timestamp")
    cells = known_cells(lines(spark), snapshots)
    assert "ShuffledHashJoin" in plan(cells)
    assert [(r["company_id"], r["value"]) for r in cells.collect()] == [(1, 5.0), (1, 5.0)]


def test_assumptions_at_snapshots_come_from_small_parts(spark):
    panel = spark.range(400).selectExpr("id % 100 as company_id", "id div 100 as year")
    parts = [[r["company_id"] for r in part] for part in in_parts(panel, rows=10).rdd.glom().collect()]
    assert len(parts) == 40 and max(map(len, parts)) < 60
    assert sum(len(set(part)) for part in parts) == 100 and sum(map(len, parts)) == 400


def test_versions_take_one_shuffle(spark):
    versions = statement_versions(lines(spark))
    assert plan(versions).count("Exchange hashpartitioning") == 1
    assert sorted((r["company_id"], r["version"]) for r in versions.collect()) == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_cells_are_not_sorted_by_company_first(spark):
    panel = statement_panel(lines(spark))
    assert "Sort [" in plan(panel) and "Sort [company_id" not in plan(panel)
    assert sorted((r["company_id"], r["sales"]) for r in panel.collect()) == [(1, 5.0), (2, 5.0)]


def test_labels_and_numbers_with_edge_space_still_count(spark):
    day = dt.datetime(2025, 1, 1)
    # Made-up cell texts; only the first five are plain numbers.
    texts = ["5", " 5", "5\n", "\u00a05e0", "+5.0", ".5", "5.", "5d", "NaN", "(5)", None]
    labels = ["sales", " Sales", "PBT", "\u00a0ebt "]
    made = spark.createDataFrame([(1, 1, "f", day, label, day, text) for label in labels for text in texts], LINE_SCHEMA)
    got = [(r["metric"], r["value"]) for r in statement_cells(made).collect()]
    assert got == [(metric, value) for metric in ("sales", "sales", "ebt", "ebt") for value in [5.0] * 5 + [None] * 6]


def made_up_draws(spark, companies: int = 1, n_draws: int = 600) -> DataFrame:
    rates = dict.fromkeys(("wacc", "tg", "dep_pct", "capex_pct", "tax_rate", "sales0", "nwc0", "debt0", "cash0", "shares0"), 5.0)
    rates["wacc"] = 9.0
    inputs = spark.createDataFrame([(i, *rates.values()) for i in range(companies)], ["company_id", *rates])
    pool = spark.createDataFrame([(i, year, year - 2010.0, 9.0) for i in range(companies) for year in (2017, 2018, 2019)],
                                 ["company_id", "year", "growth_pct", "margin_pct"])
    return bootstrap_values(pool, inputs, n_draws=n_draws)


def test_draws_are_summarised_where_they_are_made(spark):
    draws = made_up_draws(spark)
    assert plan(bootstrap_summary(draws)).count("Exchange") == plan(draws).count("Exchange")
    assert bootstrap_summary(draws).first()["n"] == 600


def test_summary_and_its_check_share_the_draws(spark, data_dir):
    p = Pipeline.from_root(spark, f"{data_dir}/sf0.001", n_draws=300)
    assert plan(p.bootstrap_check).count("Generate explode") == plan(p.bootstrap_values).count("Generate explode")
    again = bootstrap_check(p.bootstrap_values, p.bootstrap_summary)
    assert sorted(p.bootstrap_check.collect()) == sorted(again.collect()) != []


def test_gates_of_a_run_read_the_stored_assumptions(spark, data_dir, tmp_path):
    p = Pipeline.from_root(spark, f"{data_dir}/sf0.001", n_draws=10)
    jobs.valuation_run(p, str(tmp_path))
    assert "preflight" not in vars(p), "the assumptions were derived again"
    assert sorted(spark.read.parquet(f"{tmp_path}/preflight_gate").collect()) == sorted(p.preflight.collect()) != []


def test_discount_factors_are_worked_out_before_the_draws(spark):
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        per_draw, once = plan(made_up_draws(spark)).split("Generate explode", 1)
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
    assert "POWER(" in once and "POWER(" not in per_draw


def test_few_companies_are_summarised_by_one_task(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "COMPANIES_PER_TASK", 2)
    assert made_up_draws(spark, companies=60, n_draws=1).rdd.getNumPartitions() > 30


def test_percentiles_come_from_one_sort(spark):
    values = spark.createDataFrame([(1, v) for v in (4.0, None, -1.5, 4.0, 10.25, 3.0)] + [(2, 7.0), (3, None)],
                                   "company_id long, value_per_share double")
    summary = bootstrap_summary(values)
    assert "percentile(" not in plan(summary)
    want = values.groupBy("company_id").agg(F.percentile("value_per_share", [0.05, 0.25, 0.5, 0.75, 0.95]).alias("q"))
    expected = {r["company_id"]: r["q"] or [None] * 5 for r in want.collect()}
    assert {r["company_id"]: [r[q] for q in ("p5", "p25", "p50", "p75", "p95")] for r in summary.collect()} == expected
