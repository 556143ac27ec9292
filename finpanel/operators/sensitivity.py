"""Sensitivity of each company's base-case value to its assumptions.

Grid cells and driver perturbations are rows (or columns) valued by the shared
unrolled model in ``valuation``.  Offsets and comparisons are done in integer
basis points, so cells that sit exactly on a boundary (terminal growth one
point below WACC) are classified exactly rather than by floating-point luck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.functions.numeric import div, rnd
from finpanel.operators.valuation import constant_case, with_value_per_share

WACC_OFFSETS_BP = (-100, -50, 0, 50, 100)
TG_OFFSETS_BP = (-200, -100, 0, 100, 200)
GROWTH_OFFSETS_BP = (-1000, -500, 0, 500, 1000)
MARGIN_OFFSETS_BP = (-200, -100, 0, 100, 200)
DRIVERS = ("wacc", "tg", "growth", "margin")


def bp(c: Column | str) -> Column:
    """A 2-place percentage as whole basis points.

    They stay a double, exact up to 2^53: the cost of capital of a company whose equity
    and debt cancel out but for a rounding error has more than an integer type holds.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.rint(col * 100)


def _percent(bp_col: Column) -> Column:
    return bp_col / F.lit(100.0)


def _with_base_value(df: DataFrame, wacc: Column, tg: Column, growth: Column, margin: Column,
                     name: str = "value_per_share") -> DataFrame:
    """Add the base-case value per share (2 places) for the given rates of each row."""
    c = F.col
    case = constant_case(wacc, tg, growth, margin, c("dep_pct"), c("capex_pct"), c("tax_rate"))
    return with_value_per_share(df, case, name).withColumn(name, rnd(c(name), 2))


def _cells(a: str, b: str, a_offsets, b_offsets) -> Column:
    return F.inline(F.array(*[
        F.struct(F.lit(x).alias(a), F.lit(y).alias(b)) for x in a_offsets for y in b_offsets]))


def wacc_growth_grid(inputs: DataFrame, wacc_offsets=WACC_OFFSETS_BP,
                     tg_offsets=TG_OFFSETS_BP) -> DataFrame:
    """Base-case value per share over WACC and terminal growth offsets.

    A cell is NULL when terminal growth is not at least one point below WACC.
    Terminal growth also shapes the growth fade of the forecast.
    """
    c = F.col
    df = inputs.select("*", _cells("wacc_offset_bp", "tg_offset_bp", wacc_offsets, tg_offsets))
    df = df.withColumns({
        "_w": bp("wacc") + c("wacc_offset_bp"),
        "_t": bp("tg") + c("tg_offset_bp"),
    })
    df = df.withColumns({"_wacc": _percent(c("_w")), "_tg": _percent(c("_t"))})
    df = _with_base_value(df, c("_wacc"), c("_tg"), c("growth_base"), c("margin_base"), "_value")
    value = F.when(c("_t") < c("_w") - 100, c("_value"))
    return df.select(
        "company_id", c("wacc_offset_bp").cast("int").alias("wacc_offset_bp"),
        c("tg_offset_bp").cast("int").alias("tg_offset_bp"),
        c("_wacc").alias("wacc"), c("_tg").alias("tg"), value.alias("value_per_share"))


def growth_margin_grid(inputs: DataFrame, margin_range: DataFrame,
                       growth_offsets=GROWTH_OFFSETS_BP,
                       margin_offsets=MARGIN_OFFSETS_BP) -> DataFrame:
    """Base-case value per share over growth and margin offsets.

    ``margin_range`` carries each company's historical ``margin_min`` and
    ``margin_max``; cells outside that range (both rounded to 2 places) are
    flagged but still valued.
    """
    c = F.col
    df = inputs.join(margin_range.select("company_id", "margin_min", "margin_max"),
                     "company_id", "left")
    df = df.select("*", _cells("growth_offset_bp", "margin_offset_bp", growth_offsets, margin_offsets))
    growth = _percent(bp("growth_base") + c("growth_offset_bp"))
    margin = _percent(bp("margin_base") + c("margin_offset_bp"))
    df = df.withColumns({"growth": growth, "margin": margin})
    outside = F.coalesce((c("margin") < rnd("margin_min", 2)) | (c("margin") > rnd("margin_max", 2)),
                         F.lit(False))
    df = _with_base_value(df, c("wacc"), c("tg"), c("growth"), c("margin"))
    return df.select(
        "company_id", c("growth_offset_bp").cast("int").alias("growth_offset_bp"),
        c("margin_offset_bp").cast("int").alias("margin_offset_bp"), "growth", "margin",
        "value_per_share", outside.alias("outside_history"))


def driver_ranking(inputs: DataFrame, step_bp: int = 100) -> DataFrame:
    """Swing in base value per share when one driver moves up and down by one point.

    A raised terminal growth is capped one point below WACC; any case with
    WACC not above terminal growth is NULL.  Drivers are ranked by swing,
    largest first, ties in the listed driver order, NULL swings last.
    """
    c = F.col
    w, t, g, m = bp("wacc"), bp("tg"), bp("growth_base"), bp("margin_base")
    s = F.lit(step_bp)
    cases = {
        "base": (w, t, g, m),
        "wacc_up": (w + s, t, g, m), "wacc_down": (w - s, t, g, m),
        "tg_up": (w, F.least(t + s, w - 100), g, m), "tg_down": (w, t - s, g, m),
        "growth_up": (w, t, g + s, m), "growth_down": (w, t, g - s, m),
        "margin_up": (w, t, g, m + s), "margin_down": (w, t, g, m - s),
    }
    # One row per company and case, all valued by the same model expression.
    case_rows = F.inline(F.array(*[
        F.struct(F.lit(k).alias("_case"), wb.alias("_wb"), tb.alias("_tb"), gb.alias("_gb"),
                 mb.alias("_mb"))
        for k, (wb, tb, gb, mb) in cases.items()]))
    df = inputs.select("company_id", "dep_pct", "capex_pct", "tax_rate", "sales0", "nwc0",
                       "debt0", "cash0", "shares0", case_rows)
    df = _with_base_value(df, _percent(c("_wb")), _percent(c("_tb")), _percent(c("_gb")),
                          _percent(c("_mb")), "_v")
    df = df.withColumn("_v", F.when(c("_wb") > c("_tb"), c("_v")))
    # Nine values per company come back together as one map; inputs arrive
    # partitioned by company, so this aggregate is local to each partition.
    values = df.groupBy("company_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_case", "_v"))).alias("_vals"))
    rows = F.inline(F.array(*[
        F.struct(F.lit(d).alias("driver"), F.lit(i).alias("_pos"),
                 c("_vals")["base"].alias("base_value"),
                 c("_vals")[f"{d}_up"].alias("value_up"),
                 c("_vals")[f"{d}_down"].alias("value_down"))
        for i, d in enumerate(DRIVERS)]))
    df = values.select("company_id", rows)
    swing = rnd(F.abs(c("value_up") - c("value_down")), 2)
    df = df.withColumns({
        "swing": swing,
        "swing_pct": rnd(div(swing, F.abs(c("base_value"))) * 100, 1),
        "direction": F.when(c("value_up") > c("value_down"), F.lit("increases_value"))
        .otherwise(F.lit("decreases_value")),
    })
    order = Window.partitionBy("company_id").orderBy(c("swing").desc_nulls_last(), c("_pos"))
    return df.select("company_id", "driver", "base_value", "value_up", "value_down", "swing",
                     "swing_pct", "direction", F.row_number().over(order).alias("rank"))


def sensitivity_digest(wacc_grid: DataFrame | None, margin_grid: DataFrame | None,
                       summary: DataFrame | None, ranking: DataFrame | None) -> DataFrame:
    """One row of headline findings per company; an absent input leaves NULL columns."""
    c = F.col
    parts: list[tuple[DataFrame | None, dict[str, str]]] = []
    wg = None
    if wacc_grid is not None:
        wg = wacc_grid.groupBy("company_id").agg(
            F.min("value_per_share").alias("wacc_grid_min"),
            F.max("value_per_share").alias("wacc_grid_max"))
        wg = wg.withColumn("wacc_grid_ratio", F.when(
            c("wacc_grid_min") > 0, c("wacc_grid_max") / c("wacc_grid_min")))
    mg = None
    if margin_grid is not None:
        mg = margin_grid.groupBy("company_id").agg(
            F.min("value_per_share").alias("margin_grid_min"),
            F.max("value_per_share").alias("margin_grid_max"),
            F.count_if(c("value_per_share") < 0).alias("margin_grid_negative"))
    bs = None
    if summary is not None:
        bs = summary.select("company_id", c("median").alias("bootstrap_median"),
                            c("p5").alias("bootstrap_p5"), c("p95").alias("bootstrap_p95"),
                            c("pct_negative").alias("bootstrap_pct_negative"))
    top = None
    if ranking is not None:
        top = ranking.where(c("rank") == 1).select("company_id", c("driver").alias("top_driver"))
    parts = [
        (wg, {"wacc_grid_min": "double", "wacc_grid_max": "double", "wacc_grid_ratio": "double"}),
        (mg, {"margin_grid_min": "double", "margin_grid_max": "double",
              "margin_grid_negative": "bigint"}),
        (bs, {"bootstrap_median": "double", "bootstrap_p5": "double", "bootstrap_p95": "double",
              "bootstrap_pct_negative": "double"}),
        (top, {"top_driver": "string"}),
    ]
    present = [p for p, _ in parts if p is not None]
    if not present:
        raise ValueError("sensitivity_digest needs at least one input")
    out = present[0]
    for p in present[1:]:
        out = out.join(p, "company_id", "full")
    for p, cols in parts:
        if p is None:
            out = out.withColumns({k: F.lit(None).cast(t) for k, t in cols.items()})
    return out.select(
        "company_id", "wacc_grid_min", "wacc_grid_max", "wacc_grid_ratio", "margin_grid_min",
        "margin_grid_max", "bootstrap_median", "bootstrap_p5", "bootstrap_p95",
        "bootstrap_pct_negative", "margin_grid_negative", "top_driver")
