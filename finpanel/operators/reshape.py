"""Reshaping, filtering, validated merges and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.operators.ratios import KEY, SHOCK_YEARS

HEADLINE_METRICS = ("gross_margin", "ebitda_margin", "roce", "cash_conversion_cycle", "debt_to_ebitda")
DEFAULT_YEARS = tuple(range(2012, 2027))


def metrics_long(ratio_panel: DataFrame, metrics=HEADLINE_METRICS) -> DataFrame:
    """Wide to long: one row per company, year and headline metric; NULL values kept."""
    return ratio_panel.select(*KEY, *metrics).unpivot(KEY, list(metrics), "metric", "value")


def metrics_wide(long: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Long to wide: one row per company and metric, one ``yNNNN`` column per year.

    A column holds the mean of the non-NULL values of that year.  The year
    list is explicit, so the plan is a single hash aggregate with no extra pass
    to discover pivot values.
    """
    return long.groupBy("company_id", "metric").agg(
        *[F.avg(F.when(F.col("year") == y, F.col("value"))).alias(f"y{y}") for y in years])


def year_filter(df: DataFrame, include=None, exclude=SHOCK_YEARS, lo=None, hi=None) -> DataFrame:
    """Rows whose year is in ``include``, not in ``exclude`` and within [lo, hi]."""
    cond = F.lit(True)
    if include is not None:
        cond = cond & F.col("year").isin(list(include))
    if exclude:
        cond = cond & ~F.col("year").isin(list(exclude))
    if lo is not None:
        cond = cond & (F.col("year") >= lo)
    if hi is not None:
        cond = cond & (F.col("year") <= hi)
    return df.where(cond)


def debt_threshold_screen(panel: DataFrame, threshold: float = 15000.0) -> DataFrame:
    """Company years with debt strictly above a threshold (crore)."""
    return panel.where(F.col("debt") > threshold).select(*KEY, "debt")


class DuplicateKeyError(ValueError):
    """A merge input holds a key more than once."""


class RowCountError(ValueError):
    """A merge or union changed the number of rows."""


def _assert_unique(df: DataFrame, keys: list[str], side: str) -> None:
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise DuplicateKeyError(f"{side} side holds a key more than once on {keys}")


def validated_merge(left: DataFrame, right: DataFrame, keys=KEY) -> DataFrame:
    """Left join that fails on duplicate keys on either side or a changed row count.

    The checks are distributed aggregations; only their verdict (a count)
    reaches the driver.
    """
    keys = list(keys)
    _assert_unique(left, keys, "left")
    _assert_unique(right, keys, "right")
    merged = left.join(right, keys, "left")
    n_left, n_merged = left.count(), merged.count()
    if n_left != n_merged:
        raise RowCountError(f"merge changed the row count: {n_left} -> {n_merged}")
    return merged


def income_balance_merge(profit: DataFrame, panel: DataFrame) -> DataFrame:
    """Income-statement columns joined with balance-sheet columns on company and year."""
    income = profit.select(*KEY, "sales", "ebitda", "net_profit")
    balance = panel.select(*KEY, "debt", "reserves", "equity_share_cap", "inventory")
    return validated_merge(income, balance, KEY)


def union_periods(parts: list[DataFrame]) -> DataFrame:
    """Bag union of period slices, asserting no row is lost or gained."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    expected = sum(p.count() for p in parts)
    got = out.count()
    if got != expected:
        raise RowCountError(f"union holds {got} rows, parts hold {expected}")
    return out


def period_union(panel: DataFrame, cutoff: int = 2019) -> DataFrame:
    """The panel split at a cut-off year and stacked again, with a row-count check."""
    cols = [*KEY, "sales", "net_profit"]
    early = panel.where(F.col("year") <= cutoff).select(*cols)
    late = panel.where(F.col("year") > cutoff).select(*cols)
    return union_periods([early, late])


def column_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column, the type name and number of NULLs (NaN is not NULL).

    One pass: a single global aggregate of one count per column.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(names)]
    counts = df.agg(*aggs)
    types = dict(df.dtypes)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c].lower()).alias("data_type"),
                 F.col(f"__n{i}").alias("null_count"))
        for i, c in enumerate(names)
    ])).alias("p")
    return counts.select(stack, F.col("__rows").alias("row_count")).select(
        "p.column_name", "p.data_type", "p.null_count", "row_count")
