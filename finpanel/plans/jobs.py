"""Jobs that write results: ingest, valuation run, publishing and lookups.

Every job takes its output folder as an argument and writes Parquet; callers
choose shared storage.  Results are written whole and read back, so the
returned DataFrame reflects what was stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.functions.numeric import rnd
from finpanel.operators import assumptions, quality, ratios, valuation
from finpanel.operators.valuation import PREFLIGHT_CHECKS
from finpanel.plans.pipeline import Pipeline
from finpanel.session import materialize
from finpanel.sources.statements import PANEL_SCHEMA, join_companies, statement_panel, statement_quarantine
from finpanel.sources.store import finish_interrupted_write, path_exists, read_stored, replace_companies
from finpanel.sources.tables import scan_csv, scan_optional, write_csv

log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    w = df.write
    if partition_by:
        # Rows of a partition meet in few tasks, so that it ends up as few files.
        w = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    w.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def ingest_statements(lines: DataFrame, panel_path: str, quarantine_path: str | None = None
                      ) -> DataFrame:
    """Write the panel keyed by company and year (replacing the previous panel) and,
    beside it, the quarantined lines; return the stored panel."""
    panel = write_table(statement_panel(lines), panel_path)
    if quarantine_path:
        write_table(statement_quarantine(lines), quarantine_path)
    return panel


def reload_companies(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Idempotent reload: each batch company ends with exactly its batch rows."""
    replace_companies(spark, table_path, batch)
    return spark.read.parquet(table_path).select(*batch.columns)


def panel_year_lookup(ratio_panel: DataFrame, path: str, year: int) -> DataFrame:
    """Store the enriched panel partitioned by year; look one year up by partition pruning."""
    stored = write_table(ratio_panel, path, ["year"])
    return (stored.where(F.col("year") == year)
            .select("company_id", F.col("year").cast("int").alias("year"), "sales", "ebitda",
                    "roce", "debt_to_ebitda", "credit"))


# ---------------------------------------------------------------- publish

PUBLISH_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("row_count", T.LongType())])


def write_forecasts(forecast: DataFrame, root: str) -> DataFrame:
    """Replace the forecasts under ``root``, one set of files per scenario."""
    return write_table(forecast, f"{root.rstrip('/')}/dcf_forecast", ["scenario"])


def publish_results(spark: SparkSession, results: dict[str, DataFrame | None], root: str) -> DataFrame:
    """Replace each named table under ``root``; tables with other names stay as they are.

    A missing (None) input is skipped with a warning.  Returns the row count of
    each table written.
    """
    counts = []
    for name, df in results.items():
        if df is None:
            log.warning("result %s is not available; it is not published", name)
            continue
        stored = write_table(df, f"{root.rstrip('/')}/{name}")
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, PUBLISH_SCHEMA)


# --------------------------------------------------------- forecast files

LOCKED_SCHEMA = T.StructType([T.StructField("company_id", T.LongType())] + [
    T.StructField(name, T.DoubleType()) for name in assumptions.LOCKED_COLUMNS])
FORECAST_FILE_SCHEMA = T.StructType(
    [T.StructField("company_id", T.LongType()), T.StructField("scenario", T.StringType()),
     T.StructField("year", T.IntegerType())] + [T.StructField(name, T.DoubleType()) for name in (
         "applied_growth", "sales", "ebitda", "depreciation", "ebit", "tax", "nopat", "capex", "nwc", "d_nwc", "fcff",
         "discount_factor", "pv_fcff")])


def forecast_files(spark: SparkSession, panel_path: str, locked_path: str, market_inputs: DataFrame, root: str) -> DataFrame:
    """Forecast from the stage files and publish one headed CSV file set per scenario under ``root``.

    The panel file is required.  Stored assumptions are used where ``locked_path``
    exists, else they are derived from the panel and ``market_inputs`` with a
    warning.  Each file set replaces the one before it as a whole.  Returns the rows
    read back from all of them.
    """
    panel = materialize(scan_csv(spark, panel_path, PANEL_SCHEMA))
    locked = scan_optional(lambda: scan_csv(spark, locked_path, LOCKED_SCHEMA), locked_path)
    if locked is None:
        locked = assumptions.locked_from_panel(panel, ratios.ratio_panel(panel), market_inputs)
    c = F.col
    forecast = valuation.dcf_forecast(valuation.valuation_inputs(valuation.passing_companies(locked), panel))
    rows = write_table(forecast.withColumns({
        "applied_growth": c("growth") * 100, "pv_fcff": c("fcff") * c("discount_factor"),
    }).select(*FORECAST_FILE_SCHEMA.fieldNames()), f"{root}/forecast")
    files = [f"{root}/forecast_{scenario}" for scenario in valuation.SCENARIOS]
    for scenario, path in zip(valuation.SCENARIOS, files):
        write_csv(rows.where(c("scenario") == scenario), path)
    return scan_csv(spark, files, FORECAST_FILE_SCHEMA)


# ----------------------------------------------------------- valuation run

def valuation_run(p: Pipeline, root: str, stored_locked_path: str | None = None) -> DataFrame:
    """The whole valuation job from raw statements to a gated, checked valuation.

    Writes the enriched panel, locked assumptions, preflight results, the
    valuations of valued companies and every integrity check row under
    ``root``.  Returns one status row per company in the panel.
    """
    spark = p.lines.sparkSession
    base = root.rstrip("/")
    ratio_panel = write_table(p.ratio_panel, f"{base}/ratio_panel")
    locked = write_table(p.locked, f"{base}/locked_assumptions")
    # The gates read the stored assumptions: deriving them takes several passes over the panel.
    preflight = write_table(valuation.preflight_gate(locked), f"{base}/preflight_gate")
    valued = write_table(p.valuation, f"{base}/dcf_valuation")
    stored = stored_locked_path and scan_optional(lambda: spark.read.parquet(stored_locked_path), stored_locked_path)
    write_table(p.integrity_checks(stored or locked),
                f"{base}/integrity_checks")
    c = F.col
    failed = preflight.groupBy("company_id").agg(F.count_if(~c("passed")).alias("failed_checks"))
    has_snapshot = p.resolved_inputs.select("company_id", F.lit(True).alias("_snap"))
    values = valued.groupBy("company_id").agg(*[
        F.rint(F.max(F.when(c("scenario") == s, c("value_per_share"))) * 100).alias(f"_{s}")
        for s in ("bear", "base", "bull")])
    companies = ratio_panel.select("company_id").distinct()
    df = (companies.join(has_snapshot, "company_id", "left")
          .join(failed, "company_id", "left").join(values, "company_id", "left"))
    status = (F.when(c("_snap").isNull(), F.lit("no_market_inputs"))
              .when(F.coalesce(c("failed_checks"), F.lit(len(PREFLIGHT_CHECKS))) > 0,
                    F.lit("held_back"))
              .otherwise(F.lit("valued")))
    has_value = status == "valued"
    return df.select(
        "company_id", status.alias("status"),
        F.coalesce(c("failed_checks"), F.lit(0)).cast("long").alias("failed_checks"),
        *[F.when(has_value, c(f"_{s}") / 100).alias(f"value_{s}") for s in ("bear", "base", "bull")])


def _rounded_base(values: DataFrame, name: str) -> DataFrame:
    """Base value per share of each valued company, to 2 places, as column ``name``."""
    return values.where("scenario = 'base'").select("company_id", rnd("value_per_share", 2).alias(name))


def refresh_valuations(spark: SparkSession, table_path: str, report_path: str, lines: DataFrame, new_lines: DataFrame,
                       market_inputs: DataFrame) -> DataFrame:
    """Bring the stored valuations up to date with new statement lines; return how each value moved.

    ``lines`` holds all lines, the new ones included.  Only companies with a new
    line are valued again, and only their rows are replaced; one that no longer
    passes every gate loses its rows.  The report, one row per such company, is
    stored at ``report_path`` before the table changes.  Applying the same lines
    again changes no value.
    """
    concerned = materialize(new_lines.select("company_id").distinct())
    valued = materialize(Pipeline(join_companies(lines, concerned, "left_semi"), market_inputs).valuation)
    finish_interrupted_write(spark, table_path)
    stored = read_stored(spark, table_path, valued.schema) if path_exists(spark, table_path) else valued.limit(0)
    before, after = F.col("value_before"), F.col("value_after")
    outcome = (F.when(before.isNull() & after.isNotNull(), "added").when(before.isNotNull() & after.isNull(), "removed")
               .when(before != after, "revised").otherwise("unchanged"))
    report = write_table(concerned.join(_rounded_base(stored, "value_before"), "company_id", "left")
                         .join(_rounded_base(valued, "value_after"), "company_id", "left")
                         .withColumn("outcome", outcome), report_path)
    replace_companies(spark, table_path, valued, companies=concerned)
    return report


def write_integrity(p: Pipeline, checks_path: str, stored_locked: DataFrame | None = None
                    ) -> DataFrame:
    """Write every integrity check row (stage and detail included); return the report."""
    checks = write_table(p.integrity_checks(stored_locked), checks_path)
    return quality.integrity_report(checks)
