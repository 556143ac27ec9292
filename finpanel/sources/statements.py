"""Statement sheet lines to the annual company panel.

A delivery is one sheet per company: metric rows by period columns, flattened
to one line per (metric, period) cell.  Deliveries repeat earlier years as
comparatives, re-send whole files and restate figures, so each panel cell takes
the value from the latest upload that carried it.

Scale notes.  The line table is by far the largest input and one company may
hold a large share of its lines (a consolidated sheet re-sent very often).  The
reduction is therefore keyed by the *cell* (company, year, metric), not by the
company, and runs with map-side partial aggregation: a hot company's repeats
collapse inside each map task before anything is shuffled.  Only the reduced
cells (at most one per company, year and metric) are then re-partitioned by
company for the pivot, which leaves the panel partitioned by ``company_id`` for
all later per-company windows and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.functions.numeric import col_, parse_plain_decimal, strip_space

# The statement lines kept in the panel, in panel column order.
PANEL_METRICS = (
    "sales", "raw_material_cost", "change_in_inventory", "power_fuel",
    "other_mfr_exp", "employee_cost", "selling_admin", "other_expenses",
    "other_income", "depreciation", "interest", "ebt", "tax", "net_profit",
    "dividend_amount", "equity_share_cap", "total_debt", "total_assets",
    "equity_shares", "reserves", "debt", "fixed_assets", "debtors", "inventory",
    "cash_operating", "payables", "credit_sales", "other_liabilities",
)

# Alternative labels some companies use for a kept metric.
METRIC_ALIASES = {"pbt": "ebt"}

PANEL_SCHEMA = T.StructType(
    [T.StructField("company_id", T.LongType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(m, T.DoubleType()) for m in PANEL_METRICS]
)

#: Parts that the lines of one company are dealt into while they meet a table of companies.
LINE_PARTS = 32

LINE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("period_end", T.TimestampType()),
    T.StructField("value_text", T.StringType()),
])


def normalize_metric(c: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Trim white space, lower-case, and map alternative labels to their metric.

    Most labels are a kept metric's name as it stands and are only looked up.
    """
    m = F.lower(strip_space(c))
    for alias, target in (aliases or METRIC_ALIASES).items():
        m = F.when(m == alias, F.lit(target)).otherwise(m)
    return F.when(col_(c).isin(list(PANEL_METRICS)), col_(c)).otherwise(m)


def fiscal_year(c: Column | str) -> Column:
    """The calendar year of a period header."""
    return F.year(c).cast("int")


def statement_cells(lines: DataFrame, metrics=PANEL_METRICS) -> DataFrame:
    """Lines that can enter the panel, one per delivered cell version.

    Keeps lines with a kept metric and a readable period; the value is the
    lenient parse of the cell text (NULL when it is not a plain number).
    """
    metric = normalize_metric("metric_name")
    return (
        lines.where(F.col("period_end").isNotNull())
        .select(
            "company_id",
            fiscal_year("period_end").alias("year"),
            metric.alias("metric"),
            "uploaded_at",
            "upload_id",
            parse_plain_decimal("value_text").alias("value"),
        )
        .where(F.col("metric").isin(list(metrics)))
    )


def join_companies(lines: DataFrame, companies: DataFrame, how: str = "inner") -> DataFrame:
    """Join statement lines with a table of one short row per company.

    A company that sends a large share of all lines is dealt into parts, each of
    which meets a copy of the company's row.  Only these rows are held in memory;
    the lines stream past them without being sorted.
    """
    part = F.pmod(F.xxhash64("upload_id"), F.lit(LINE_PARTS)).cast("int")
    copies = companies.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LINE_PARTS - 1))))
    return lines.withColumn("part", part).join(copies.hint("shuffle_hash"), ["company_id", "part"], how).drop("part")


def cell_number() -> Column:
    """A number that tells nearly all panel cells apart, to put first among the keys that versions are grouped by.

    Versions are sorted to be grouped, and the first key is compared fastest.  Cells of a
    company keep following each other, which compresses well in a shuffle.
    """
    year, metric = F.col("year").bitwiseAND(255), F.hash("metric").bitwiseAND(255)
    return F.shiftleft("company_id", 16).bitwiseOR(F.shiftleft(year, 8).bitwiseOR(metric).cast("long")).alias("cell_number")


def latest_cells(cells: DataFrame) -> DataFrame:
    """Reduce cell versions to the latest: greatest uploaded_at, then upload_id.

    Several lines of the winning upload for one cell resolve to the greatest
    parsed value (a number beats an unparseable cell of the same upload), while
    an unparseable cell of a later upload still overrides an earlier number.
    The maximum of the (uploaded_at, upload_id, value) struct encodes exactly
    this order and is computed with partial aggregation before the shuffle.
    """
    return (
        cells.groupBy(cell_number(), "company_id", "year", "metric")
        .agg(F.max(F.struct("uploaded_at", "upload_id", "value")).alias("v"))
        .select(
            "company_id", "year", "metric",
            F.col("v.uploaded_at").alias("uploaded_at"),
            F.col("v.upload_id").alias("upload_id"),
            F.col("v.value").alias("value"),
        )
    )


def statement_versions(lines: DataFrame) -> DataFrame:
    """Every delivered version of each panel cell, with the upload that superseded it.

    For auditing restatements: lines of one upload form one version with their
    greatest value, and ``restated`` tells that it differs from the one before.
    Few lines of an upload repeat, so they are dealt by cell at once: the versions
    and their order then come from the same single shuffle.
    """
    cell = ["company_id", "year", "metric"]
    versions = statement_cells(lines).repartition(*cell).groupBy(*cell, "uploaded_at", "upload_id").agg(F.max("value").alias("value"))
    in_order = Window.partitionBy(*cell).orderBy("uploaded_at", "upload_id")
    version = F.row_number().over(in_order)
    return versions.select(
        *cell, version.alias("version"), "upload_id", "uploaded_at", "value",
        F.lead("upload_id").over(in_order).alias("superseded_by"),
        F.lead("uploaded_at").over(in_order).alias("superseded_at"),
        ((version > 1) & ~F.col("value").eqNullSafe(F.lag("value").over(in_order))).alias("restated"))


def pivot_cells(cells: DataFrame, metrics=PANEL_METRICS) -> DataFrame:
    """One row per (company_id, year) with one column per metric.

    Cells are re-partitioned by company first, so the panel comes out
    partitioned by ``company_id``: later windows and per-company aggregates
    reuse that partitioning instead of shuffling again.
    """
    return (
        cells.repartition("company_id")
        .groupBy("company_id", "year")
        .agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics])
    )


def statement_panel(lines: DataFrame, metrics=PANEL_METRICS) -> DataFrame:
    """The annual panel: one row per company and fiscal year, latest value per metric."""
    return pivot_cells(latest_cells(statement_cells(lines, metrics)), metrics)


def statement_quarantine(lines: DataFrame, metrics=PANEL_METRICS) -> DataFrame:
    """Lines that cannot enter the panel, each with the reason.

    'unknown_metric' when the normalised label is not a kept metric, else
    'no_period' when the period header is missing, else 'unparsed_value' when
    the cell holds text that is not a plain decimal number.  Repeats are kept.
    """
    metric = normalize_metric("metric_name")
    trimmed = strip_space("value_text")
    reason = (
        F.when(~metric.isin(list(metrics)), F.lit("unknown_metric"))
        .when(F.col("period_end").isNull(), F.lit("no_period"))
        .when(
            F.col("value_text").isNotNull()
            & (trimmed != "")
            & parse_plain_decimal("value_text").isNull(),
            F.lit("unparsed_value"),
        )
    )
    return (
        lines.select(
            "upload_id", "company_id", "metric_name", "period_end", "value_text",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
