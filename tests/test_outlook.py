"""Valuations in the past, growth that the market implies, and forecasts from stage files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from frames import assert_same_rows
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F
from test_valuation import N, model

from finpanel.operators.history import snapshot_inputs
from finpanel.operators.implied_growth import with_lowest_root
from finpanel.operators.shock_windows import shock_window_values
from finpanel.operators.valuation import passing_companies
from finpanel.plans import jobs
from finpanel.plans.pipeline import Pipeline
from finpanel.sources.store import replace_companies
from finpanel.sources.tables import write_csv


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    return Pipeline.from_root(spark, os.path.join(data_dir, "odd"))


def test_history_values_what_was_known(pipe):
    """Each snapshot as a company of its own, with the lines uploaded by then only."""
    market = pipe.market_inputs.distinct().withColumn("id", F.xxhash64("company_id", "as_of"))
    known = pipe.lines.join(market.select("company_id", "as_of", "id"), "company_id").where("uploaded_at <= as_of")
    alone = Pipeline(known.drop("company_id", "as_of").withColumnRenamed("id", "company_id"),
                     market.drop("company_id").withColumnRenamed("id", "company_id"))
    values = alone.valuation.groupBy("company_id").pivot("scenario", ["bear", "base", "bull"]).agg(
        F.rint(F.first("value_per_share") * 100) / 100)
    years = alone.panel.groupBy("company_id").agg(F.max("year").alias("anchor_year"))
    want = (market.select("company_id", "as_of", "id").join(
        years.join(alone.locked.select("company_id", "wacc"), "company_id").join(values, "company_id", "left")
        .withColumnRenamed("company_id", "id"), "id", "left")
        .select("company_id", "as_of", "anchor_year", "wacc", F.col("bear").alias("value_bear"),
                F.col("base").alias("value_base"), F.col("bull").alias("value_bull")))
    before = F.lag("value_base").over(Window.partitionBy("company_id").orderBy("as_of"))
    want = want.withColumn("base_change", F.rint((F.col("value_base") - before) * 100) / 100).toPandas()
    assert want["base_change"].notna().any() and want["value_base"].isna().any()
    assert_same_rows(pipe.valuation_history.toPandas(), want, ["company_id", "as_of"])


def test_bridge_replaces_inputs_step_by_step(pipe):
    locked, anchors = snapshot_inputs(pipe.lines, pipe.market_inputs)
    inputs = {(r["company_id"]["company_id"], r["company_id"]["as_of"]): r.asDict()
              for r in passing_companies(locked).join(anchors, "company_id").collect()}
    groups = [("statements", ["sales0", "nwc0", "debt0", "cash0", "shares0"]), ("growth", ["growth_base"]),
              ("margin", ["margin_base"]), ("reinvestment", ["dep_pct", "capex_pct", "tax_rate"]),
              ("discounting", ["wacc", "tg"])]

    def value(r):
        return model(r["wacc"], r["tg"], [r["growth_base"]] * N, [r["margin_base"]] * N, r["dep_pct"], r["capex_pct"],
                     r["tax_rate"], r["sales0"], r["nwc0"], r["debt0"], r["cash0"], r["shares0"])[1]

    want, previous = {}, {}
    for row in sorted(pipe.valuation_history.collect(), key=lambda r: (r["company_id"], r["as_of"])):
        key, last = (row["company_id"], row["as_of"]), previous.get(row["company_id"])
        previous[row["company_id"]] = row
        if last is None or last["value_base"] is None or row["value_base"] is None:
            continue
        mixed = dict(inputs[last["company_id"], last["as_of"]])
        for step, (driver, names) in enumerate(groups, 1):
            start = value(mixed)
            mixed |= {name: inputs[key][name] for name in names}
            want[(*key, step, driver)] = (start, value(mixed))
    got = {(r["company_id"], r["as_of"], r["step"], r["driver"]): r for r in pipe.valuation_bridge.collect()}
    assert want and set(got) == set(want)
    for key, (start, end) in want.items():
        assert got[key]["value_before"] == pytest.approx(start) and got[key]["value_after"] == pytest.approx(end)
        assert got[key]["effect"] == pytest.approx(end - start, abs=0.0051)


def test_refresh_values_only_companies_with_new_lines(spark, pipe, tmp_path):
    """Lines of a hash of their upload arrive late; one stored company without new lines has a made-up value."""
    table, moves = str(tmp_path / "values"), str(tmp_path / "moves")
    late = (F.pmod(F.xxhash64("upload_id"), F.lit(3)) == 0) & (F.col("company_id") % 3 != 0)
    stored = Pipeline(pipe.lines.where(~late), pipe.market_inputs).valuation
    others = stored.join(pipe.lines.where(late).select("company_id").distinct(), "company_id", "left_anti")
    marked = others.agg(F.min("company_id")).first()[0]
    assert marked is not None
    stored = stored.withColumn("ev", F.when(F.col("company_id") == marked, -1.0).otherwise(F.col("ev")))
    gone = pipe.lines.where(late).join(pipe.valuation, "company_id", "left_anti").agg(F.min("company_id")).first()[0]
    extra = spark.createDataFrame([(gone, "base", *[7.0] * 7)], stored.schema)
    stored = stored.where(F.col("company_id") != gone).unionByName(extra)
    # So many buckets that the removed company has one of its own.
    replace_companies(spark, table, stored, buckets=4096)
    before = {r["company_id"]: r["value_per_share"] for r in stored.where("scenario = 'base'").collect()}
    after = {r["company_id"]: r["value_per_share"] for r in pipe.valuation.where("scenario = 'base'").collect()}

    def refresh():
        rows = jobs.refresh_valuations(spark, table, moves, pipe.lines, pipe.lines.where(late), pipe.market_inputs)
        return {r["company_id"]: r for r in rows.collect()}

    first = refresh()
    assert set(first) == {r[0] for r in pipe.lines.where(late).select("company_id").distinct().collect()}
    for company, row in first.items():
        old, new = (None if v.get(company) is None else float(np.rint(v[company] * 100) / 100) for v in (before, after))
        assert (row["value_before"], row["value_after"]) == (old, new)
        assert row["outcome"] == ("unchanged" if old == new else "added" if old is None else
                                  "removed" if new is None else "revised")
    assert first[gone]["outcome"] == "removed" and {r["outcome"] for r in first.values()} >= {"revised", "removed"}
    want = pipe.valuation.withColumn("ev", F.when(F.col("company_id") == marked, -1.0).otherwise(F.col("ev"))).toPandas()
    for _ in range(2):
        assert_same_rows(spark.read.parquet(table).select(*want.columns).toPandas(), want, ["company_id", "scenario"])
        assert {r["outcome"] for r in refresh().values()} == {"unchanged"}


def test_implied_growth_gives_the_market_value(pipe):
    inputs = {r["company_id"]: r.asDict() for r in pipe.valuation_inputs.collect()}
    rows = pipe.market_implied_growth.collect()
    found = 0
    for row in rows:
        r = inputs[row["company_id"]]

        def gap(x):
            """Enterprise value at terminal growth x, less the market's; NULL inputs give None."""
            value = model(r["wacc"], x, [r["growth_base"]] * N, [r["margin_base"]] * N, r["dep_pct"], r["capex_pct"],
                          r["tax_rate"], r["sales0"], r["nwc0"], 0.0, 0.0, 1e7)[1]
            return None if value is None else value - row["market_ev"]

        grid = [-10 + i * (r["wacc"] + 10) / 400 for i in range(400)]
        signs = [None if (v := gap(x)) is None else v > 0 for x in grid]
        first = next((i for i in range(1, 400) if signs[i] != signs[i - 1]), None)
        if row["implied_tg"] is None:
            assert first is None
            continue
        found += 1
        assert abs(gap(row["implied_tg"])) <= 1e-6 * row["market_ev"]
        assert first is None or row["implied_tg"] <= grid[first]
    assert found and len(rows) > found


def test_values_with_other_years_left_out(pipe):
    rows = shock_window_values(pipe.panel, pipe.market_inputs).toPandas()
    assert (rows.groupby("window").size() == pipe.panel.select("company_id").distinct().count()).all()
    usual = rows[rows["window"] == "2020-2021"]
    base = {r["company_id"]: r["value_per_share"] for r in pipe.valuation.where("scenario = 'base'").collect()}
    assert set(usual[usual["passed"]]["company_id"]) == set(base)
    for row in usual[usual["value_base"].notna()].itertuples():
        assert row.value_base == pytest.approx(base[row.company_id], abs=0.0051) and row.base_gap == 0
    # A company without rows in these years has the same figures in every window.
    present = {r[0] for r in pipe.panel.where("year between 2020 and 2022").select("company_id").distinct().collect()}
    others = rows[~rows["company_id"].isin(present)].drop(columns="window")
    assert others.drop_duplicates().groupby("company_id").size().le(1).all()
    assert (rows["base_gap"].fillna(0) != 0).any()


def test_lowest_root(spark):
    cases = [([1.0, 0.0, -1.0], -1.0), ([1.0, 0.0, 1.0], None), ([1.0, -1.0, 0.0], 0.0), ([0.0, 1.0, -1.5], 1.5),
             ([0.0, 1.0, -2.0], None), ([1.0, -1.0, 0.24], 0.4), ([None, 1.0, 0.0], None)]
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(cases)], "i int, p array<double>")
    rows = {r["i"]: r["x"] for r in with_lowest_root(df, "p", 2, F.lit(-1.0), F.lit(2.0), "x").collect()}
    for i, (_, want) in enumerate(cases):
        assert rows[i] == (want if want is None else pytest.approx(want, abs=1e-12))


def test_forecast_files(spark, pipe, tmp_path):
    panel, stored, out = (str(tmp_path / x) for x in ("panel", "locked", "out"))
    with pytest.raises(AnalysisException):
        jobs.forecast_files(spark, panel, stored, pipe.market_inputs, out)
    write_csv(pipe.panel, panel)
    want = pipe.forecast.select("company_id", "scenario", "year", "sales", "fcff").toPandas()
    first = jobs.forecast_files(spark, panel, stored, pipe.market_inputs, out).toPandas()
    assert_same_rows(first[want.columns], want, ["company_id", "scenario", "year"])
    # Stored assumptions decide where they are present, and files of the first run are gone.
    some = pipe.locked.where("company_id % 2 = 0")
    write_csv(some, stored)
    second = jobs.forecast_files(spark, panel, stored, pipe.market_inputs, out).toPandas()
    assert_same_rows(second, first[first["company_id"] % 2 == 0], ["company_id", "scenario", "year"])
    (tmp_path / "locked" / "part-broken.csv").write_text("company_id,wacc\n1,not a number\n")
    with pytest.raises(Exception, match="header|MALFORMED|FAILED_READ"):
        jobs.forecast_files(spark, panel, stored, pipe.market_inputs, out).count()
