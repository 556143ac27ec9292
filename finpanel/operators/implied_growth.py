"""The terminal growth that a company's market multiple implies.

In terminal growth x, the base case's cash flows are polynomials: sales grow by a
product of yearly factors that are linear in x.  Times (WACC - x), the whole
valuation equation is a polynomial of the horizon's degree, and its lowest root
is found for certain: between the turning points of a polynomial there is at most
one root, and turning points are the roots of its derivative.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.functions.numeric import div
from finpanel.operators.assumptions import anchor_rows
from finpanel.operators.valuation import HORIZON, end_generated_stage

#: Halvings of a bracket: enough to reach neighbouring numbers from any start.
HALVINGS = 60


def value_at(coefficients: Column, x: Column) -> Column:
    """A polynomial, given from its highest coefficient down to the constant, at ``x``."""
    return F.aggregate(coefficients, F.lit(0.0), lambda total, c: total * x + c)


def roots_between(coefficients: Column, breaks: Column) -> Column:
    """The roots between neighbouring ``breaks``, in order; the polynomial turns at breaks only.

    A break that is itself a root counts, except for the last one.
    """
    def halve(bracket: Column, _: Column) -> Column:
        middle = (bracket["low"] + bracket["high"]) / 2
        value = value_at(coefficients, middle)
        left = F.signum(value) != F.signum(bracket["start"])
        return F.struct(F.when(left, bracket["low"]).otherwise(middle).alias("low"),
                        F.when(left, middle).otherwise(bracket["high"]).alias("high"), bracket["start"].alias("start"))

    def root(pair: Column) -> Column:
        start, end = value_at(coefficients, pair["low"]), value_at(coefficients, pair["high"])
        first = F.struct(pair["low"].alias("low"), pair["high"].alias("high"), start.alias("start"))
        found = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), first, halve, lambda b: (b["low"] + b["high"]) / 2)
        return F.when(start == 0, pair["low"]).when(F.signum(start) * F.signum(end) < 0, found)

    pairs = F.zip_with(F.slice(breaks, F.lit(1), F.size(breaks) - 1), F.slice(breaks, F.lit(2), F.size(breaks) - 1),
                       lambda low, high: F.struct(low.alias("low"), high.alias("high")))
    return F.filter(F.transform(pairs, root), lambda x: x.isNotNull())


def with_lowest_root(df: DataFrame, coefficients: str, degree: int, low: Column, high: Column, name: str) -> DataFrame:
    """Add the lowest root of a polynomial in [low, high), or NULL, as column ``name``.

    ``coefficients`` is an array column, highest first.  Each derivative's roots
    are the turning points of the one before it.
    """
    df = df.withColumns({"_low": low, "_high": high, "_d0": F.col(coefficients)})
    for k in range(1, degree):
        n = degree - k
        df = df.withColumn(f"_d{k}", F.array(*(F.col(f"_d{k - 1}")[i] * float(n + 1 - i) for i in range(n + 1))))
    df = df.withColumn("_roots", F.array().cast("array<double>"))
    for k in reversed(range(degree)):
        breaks = F.concat(F.array("_low"), F.col("_roots"), F.array("_high"))
        df = df.withColumn("_roots", roots_between(F.col(f"_d{k}"), breaks))
    return df.withColumn(name, F.try_element_at("_roots", F.lit(1))).drop(
        "_low", "_high", "_roots", *(f"_d{k}" for k in range(degree)))


def _times(polynomial: list[Column], constant: Column, slope: Column) -> list[Column]:
    """``polynomial`` (constant first) times (constant + slope * x)."""
    zero = [F.lit(0.0)]
    return [c * constant + up * slope for c, up in zip(polynomial + zero, zero + polynomial)]


def _value_equation(df: DataFrame, horizon: int) -> DataFrame:
    """Add ``_equation``: zero where the base case's enterprise value is ``market_ev``.

    Every cash flow is ``sales * kept - nwc share * (sales - sales before)``; growth
    is never below -100 %, so sales keep their sign, and with it EBIT.
    """
    c = F.col
    ebit = (c("margin_base") - c("dep_pct")) / 100
    taxed = F.when(ebit * c("sales0") > 0, ebit * (1 - c("tax_rate") / 100)).otherwise(
        F.when(c("tax_rate").isNotNull(), ebit))
    df = df.withColumns({
        "_g": c("growth_base") / 100, "_w": c("wacc") / 100, "_share": div("nwc0", "sales0"),
        "_kept": taxed + (c("dep_pct") - c("capex_pct")) / 100, "_s0_0": c("sales0")})
    flows = []
    for t in range(1, horizon + 1):
        fade = F.lit((t - 1) / (horizon - 1))
        before = [c(f"_s{t - 1}_{i}") for i in range(max(t - 1, 1))]
        sales = _times(before, 1 + c("_g") * (1 - fade), fade)[:t]
        df = df.withColumns({f"_s{t}_{i}": x for i, x in enumerate(sales)})
        before = before + [F.lit(0.0)] * (t - len(before))
        flows.append([c(f"_s{t}_{i}") * c("_kept") - c("_share") * (c(f"_s{t}_{i}") - before[i]) for i in range(t)])
        df = df.withColumns({f"_f{t}_{i}": x for i, x in enumerate(flows[-1])})
    discount = [F.lit(1.0) / F.pow(1 + c("_w"), F.lit(float(t))) for t in range(1, horizon + 1)]
    present = [reduce(lambda a, b: a + b, [c(f"_f{t}_{i}") * discount[t - 1] for t in range(max(i + 1, 1), horizon + 1)])
               for i in range(horizon)]
    present[0] = present[0] - c("market_ev")
    terminal = _times([c(f"_f{horizon}_{i}") * discount[-1] for i in range(horizon)], F.lit(1.0), F.lit(1.0))
    equation = [a + b for a, b in zip(_times(present, c("_w"), F.lit(-1.0)), terminal)]
    df = df.withColumn("_equation", F.array(*reversed(equation)))
    return df.drop(*(x for x in df.columns if x.startswith(("_s", "_f", "_g", "_k"))))


def market_implied_growth(inputs: DataFrame, resolved: DataFrame, profit: DataFrame, lowest: float = -10.0,
                          horizon: int = HORIZON) -> DataFrame:
    """The terminal growth at which the base enterprise value equals market multiple x latest EBITDA.

    ``inputs`` are the valuation inputs of the companies that pass the preflight
    gate.  Growth is sought from ``lowest`` percent up to WACC; it is NULL when no
    growth in that range explains the market value, and the lowest when several do.
    """
    c = F.col
    latest = anchor_rows(profit).select("company_id", c("ebitda").alias("latest_ebitda"))
    df = (inputs.join(resolved.select("company_id", "market_multiple"), "company_id")
          .join(latest, "company_id").where("market_multiple > 0 and latest_ebitda > 0")
          .withColumn("market_ev", c("market_multiple") * c("latest_ebitda")))
    df = with_lowest_root(end_generated_stage(_value_equation(df, horizon)), "_equation", horizon, F.lit(lowest / 100), c("_w"), "_x")
    return df.select("company_id", "market_multiple", "market_ev", "wacc", "tg", (c("_x") * 100).alias("implied_tg"))
