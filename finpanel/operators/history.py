"""Valuations at past market snapshots, from what was known at the time.

A panel cell holds from the first snapshot that could see its upload until the
first one that saw a later upload.  Lines are therefore reduced per cell and
snapshot, inside each map task first, and every snapshot gets its own panel.
Those panels are valued together: to the operators that work per company,
a company at a snapshot is a company of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.numeric import rnd
from finpanel.operators import assumptions, ratios, valuation
from finpanel.session import materialize
from finpanel.sources.statements import cell_number, join_companies, pivot_cells, statement_cells

CELL = ["company_id", "year", "metric"]
#: Panel rows in one task while assumptions are derived from them.
ROWS_PER_TASK = 50_000
#: The steps from one valuation to the next, each with the inputs that it replaces.
BRIDGE_STEPS = {
    "statements": ("sales0", "nwc0", "debt0", "cash0", "shares0"),
    "growth": ("growth_base",),
    "margin": ("margin_base",),
    "reinvestment": ("dep_pct", "capex_pct", "tax_rate"),
    "discounting": ("wacc", "tg"),
}


def at_snapshot() -> Column:
    """The key of a company at one of its snapshots, named like the key of a company."""
    return F.struct("company_id", "as_of").alias("company_id")


def snapshot_dates(market_inputs: DataFrame) -> DataFrame:
    """``company_id`` and ``snapshots``, its distinct snapshot times in order."""
    return market_inputs.groupBy("company_id").agg(F.sort_array(F.collect_set("as_of")).alias("snapshots"))


def known_cells(lines: DataFrame, market_inputs: DataFrame) -> DataFrame:
    """The latest value of every panel cell at every snapshot of its company."""
    dates = snapshot_dates(market_inputs)
    seen = join_companies(statement_cells(lines), dates).withColumn(
        "since", F.array_min(F.filter("snapshots", lambda s: s >= F.col("uploaded_at"))))
    latest = seen.where("since is not null").groupBy(cell_number(), *CELL, "since").agg(
        F.max(F.struct("uploaded_at", "upload_id", "value")).alias("version"))
    until = F.lead("since").over(Window.partitionBy(*CELL).orderBy("since"))
    periods = latest.select(*CELL, "since", until.alias("until"), F.col("version.value").alias("value"))
    holds = F.filter("snapshots", lambda s: (s >= F.col("since")) & (F.col("until").isNull() | (s < F.col("until"))))
    # No list is empty; "outer" only gives as_of the type that it has in the market inputs, or joins would shuffle again.
    return periods.join(dates, "company_id").select(*CELL, "value", F.explode_outer(holds).alias("as_of"))


def known_panel(lines: DataFrame, market_inputs: DataFrame) -> DataFrame:
    """The statement panel at every snapshot; ``company_id`` holds the company and the snapshot time."""
    cells = known_cells(lines, market_inputs)
    return pivot_cells(cells.select(at_snapshot(), "year", "metric", "value"))


def in_parts(panel: DataFrame, rows: int = ROWS_PER_TASK) -> DataFrame:
    """``panel`` dealt by company into parts of about ``rows`` rows.

    The assumptions sort the same panel many times over in one task.  Spark would cut tasks
    by compressed size, and each of these sorts would then grow with the number of companies.
    """
    parts = max(panel.sparkSession.sparkContext.defaultParallelism, -(-panel.count() // rows))
    return panel.repartition(parts, "company_id")


def snapshot_inputs(lines: DataFrame, market_inputs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Locked assumptions and anchor balances at every snapshot with a panel row then."""
    panel = in_parts(materialize(known_panel(lines, market_inputs)))
    inputs = market_inputs.select(at_snapshot(), "as_of", *assumptions.SNAPSHOT_COLUMNS)
    locked = assumptions.locked_from_panel(panel, ratios.ratio_panel(panel), inputs)
    return locked, valuation.anchor_inputs(panel)


def stored_inputs(lines: DataFrame, market_inputs: DataFrame) -> DataFrame:
    """Both of ``snapshot_inputs`` in one row, stored once, as every step of a valuation reads them."""
    locked, anchors = snapshot_inputs(lines, market_inputs)
    return materialize(locked.join(anchors, "company_id"))


def valuation_history(lines: DataFrame, market_inputs: DataFrame) -> DataFrame:
    """Value per share at each market snapshot of a company, and how the base value moved.

    Only lines uploaded by then count, and the snapshot itself gives the market
    inputs, so later deliveries never change a row.  Values are NULL where a
    preflight check fails or no statement was known yet; ``base_change`` compares
    with the snapshot before and is NULL if either has no base value.
    """
    inputs = stored_inputs(lines, market_inputs)
    valued = valuation.dcf_valuation(valuation.passing_companies(inputs))
    values = valued.groupBy("company_id").agg(*(
        F.max(F.when(F.col("scenario") == s, rnd("value_per_share", 2))).alias(f"value_{s}") for s in valuation.SCENARIOS))
    known = (inputs.select("company_id", "anchor_year", "wacc").join(values, "company_id", "left")
             .select("company_id.*", "anchor_year", "wacc", *values.columns[1:]))
    every = market_inputs.select("company_id", "as_of").distinct().join(known, ["company_id", "as_of"], "left")
    before = F.lag("value_base").over(Window.partitionBy("company_id").orderBy("as_of"))
    return every.select("company_id", "as_of", "anchor_year", "wacc", "value_bear", "value_base", "value_bull",
                        rnd(F.col("value_base") - before, 2).alias("base_change"))


def valuation_bridge(lines: DataFrame, market_inputs: DataFrame) -> DataFrame:
    """Why the base value per share moved between snapshots: one row per step of ``BRIDGE_STEPS``.

    The inputs of the valuation before are replaced step by step, each on top of
    the last, so the effects add up to the whole move.  A snapshot is left out
    unless it and the one before it both have a base value.
    """
    c, names = F.col, [name for group in BRIDGE_STEPS.values() for name in group]
    known = valuation.passing_companies(stored_inputs(lines, market_inputs)).select(
        "company_id.*", F.struct(*names).alias("now"))
    before = F.lag("now").over(Window.partitionBy("company_id").orderBy("as_of"))
    pairs = (market_inputs.select("company_id", "as_of").distinct().join(known, ["company_id", "as_of"], "left")
             .withColumn("before", before).where("now is not null and before is not null"))
    # Row k holds the inputs after k steps; row 0 is the valuation before.
    drivers, mixes = [None, *BRIDGE_STEPS], []
    for k, driver in enumerate(drivers):
        replaced = {name for done in drivers[1:k + 1] for name in BRIDGE_STEPS[done]}
        mixes.append(F.struct(F.lit(k).alias("step"), F.lit(driver).cast("string").alias("driver"), *(
            c("now" if name in replaced else "before")[name].alias(name) for name in names)))
    case = valuation.constant_case(*map(c, ("wacc", "tg", "growth_base", "margin_base", "dep_pct", "capex_pct", "tax_rate")))
    values = valuation.with_value_per_share(
        pairs.select("company_id", "as_of", F.inline(F.array(*mixes))), case, "value_after")
    steps = Window.partitionBy("company_id", "as_of").orderBy("step")
    whole = steps.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return values.select(
        "company_id", "as_of", "step", "driver", F.lag("value_after").over(steps).alias("value_before"), "value_after",
        F.first("value_after").over(whole).alias("start"), F.last("value_after").over(whole).alias("end"),
    ).where("step > 0 and start is not null and end is not null").select(
        "company_id", "as_of", "step", "driver", "value_before", "value_after",
        rnd(c("value_after") - c("value_before"), 2).alias("effect"))
