"""The star schema: a company dimension and three fact tables by fiscal year.

Facts are projected from the enriched panel and stored as decimals (amounts
DECIMAL(15,2), margins and growth DECIMAL(10,4), turnovers and days
DECIMAL(10,2)), rounded halves away from zero.  Fact tables are partitioned by
a hash bucket of ``company_id`` so that reloading a company replaces only the
buckets it lives in (see ``store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finpanel.functions.numeric import halfup_decimal
from finpanel.session import materialize
from finpanel.sources.store import (
    DEFAULT_BUCKETS, bucket_count, deal_anew, path_exists, read_joinable, replace_companies,
)

INCOME_AMOUNTS = (
    "sales", "raw_material_cost", "change_in_inventory", "power_fuel", "employee_cost",
    "selling_admin", "other_expenses", "other_income", "cogs", "gross_profit", "ebitda", "ebit",
    "interest", "depreciation", "ebt", "tax", "net_profit",
)
INCOME_RATES = (
    "gross_margin", "ebitda_margin", "ebit_margin", "ebt_margin", "net_margin", "sales_growth",
    "ebitda_growth", "ebit_growth", "net_profit_growth",
)
BALANCE_AMOUNTS = (
    "total_assets", "fixed_assets", "capital_employed", "total_debt", "debt", "reserves",
    "equity_share_cap", "dividend_amount", "debtors", "avg_debtors", "inventory", "payables",
    "cash_operating",
)
RATIO_TWO_PLACES = (
    "debtor_turnover", "inventory_turnover", "creditor_turnover", "fixed_asset_turnover",
    "capital_turnover", "debtor_days", "inventory_days", "payables_days", "cash_conversion_cycle",
    "interest_coverage", "debt_to_ebitda",
)
RATIO_FLAGS = ("roce_flag", "cash_conversion_cycle_flag")

FACT_KEY = [T.StructField("company_id", T.LongType()), T.StructField("fiscal_year", T.IntegerType())]


def _fields(names, dtype) -> list[T.StructField]:
    return [T.StructField(n, dtype) for n in names]


INCOME_SCHEMA = T.StructType(FACT_KEY + _fields(INCOME_AMOUNTS, T.DecimalType(15, 2))
                             + _fields(INCOME_RATES, T.DecimalType(10, 4)))
BALANCE_SCHEMA = T.StructType(FACT_KEY + _fields(BALANCE_AMOUNTS, T.DecimalType(15, 2)))
RATIO_SCHEMA = T.StructType(FACT_KEY + _fields(RATIO_TWO_PLACES, T.DecimalType(10, 2))
                            + [T.StructField("roce", T.DecimalType(10, 4))]
                            + _fields(RATIO_FLAGS, T.BooleanType()))
COMPANY_SCHEMA = T.StructType([
    T.StructField("company_id", T.LongType()), T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()), T.StructField("sector_code", T.StringType()),
])

FACT_TABLES = {
    "income_statement": INCOME_SCHEMA,
    "balance_sheet": BALANCE_SCHEMA,
    "ratios": RATIO_SCHEMA,
}
STAR_TABLES = {"companies": COMPANY_SCHEMA, **FACT_TABLES}


def _registered(ratio_panel: DataFrame, companies: DataFrame) -> DataFrame:
    """Panel rows of registered companies only."""
    return ratio_panel.join(companies.select("company_id"), "company_id", "left_semi")


def income_statement_facts(ratio_panel: DataFrame, companies: DataFrame) -> DataFrame:
    df = _registered(ratio_panel, companies)
    return df.select(
        "company_id", F.col("year").alias("fiscal_year"),
        *[halfup_decimal(c, 15, 2).alias(c) for c in INCOME_AMOUNTS],
        *[halfup_decimal(c, 10, 4).alias(c) for c in INCOME_RATES])


def balance_sheet_facts(ratio_panel: DataFrame, companies: DataFrame) -> DataFrame:
    df = _registered(ratio_panel, companies)
    return df.select("company_id", F.col("year").alias("fiscal_year"),
                     *[halfup_decimal(c, 15, 2).alias(c) for c in BALANCE_AMOUNTS])


def ratio_facts(ratio_panel: DataFrame, companies: DataFrame) -> DataFrame:
    df = _registered(ratio_panel, companies)
    return df.select("company_id", F.col("year").alias("fiscal_year"),
                     *[halfup_decimal(c, 10, 2).alias(c) for c in RATIO_TWO_PLACES],
                     halfup_decimal("roce", 10, 4).alias("roce"), *RATIO_FLAGS)


REJECT_COLUMNS = ("table_name", "company_id", "fiscal_year", "column_name", "value")


def fact_rejects(ratio_panel: DataFrame, companies: DataFrame) -> DataFrame:
    """Panel values of registered companies that the decimal type of their fact column can't hold.

    The facts have NULL in their place, so each value is either there or here.
    """
    columns = [F.struct(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                        F.when(halfup_decimal(f.name, f.dataType.precision, f.dataType.scale).isNull(),
                               F.col(f.name)).alias("value"))
               for table, schema in FACT_TABLES.items() for f in schema if isinstance(f.dataType, T.DecimalType)]
    return _registered(ratio_panel, companies).select(
        "company_id", F.col("year").alias("fiscal_year"), F.inline(F.array(*columns))).where(
        "value is not null").select(*REJECT_COLUMNS)


def _store_rejects(spark: SparkSession, path: str, rejects: DataFrame, loaded: DataFrame) -> None:
    """Replace the loaded companies' rejects; there are few, so the table is written as a whole."""
    if path_exists(spark, path):
        rejects = spark.read.parquet(path).join(loaded, "company_id", "left_anti").unionByName(rejects)
    materialize(rejects).write.mode("overwrite").parquet(path)


def company_dimension(companies: DataFrame) -> DataFrame:
    return companies.select("company_id", "ticker", "company_name", "sector_code")


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_joinable(spark, f"{root}/{name}", schema) for name, schema in STAR_TABLES.items()}


def load_star(spark: SparkSession, root: str, ratio_panel: DataFrame, companies: DataFrame,
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Load the enriched panel into the star, replacing the loaded companies' rows.

    Tables that don't exist yet are created with the declared types.  Facts of
    companies missing from the company table are not loaded, and values that a
    column can't hold go to the table ``rejects`` beside the star.  Returns one row
    per table and loaded company with that company's row count after the load.
    Loading the same batch twice gives the same tables.
    """
    dim = company_dimension(companies)
    batch = {
        "income_statement": income_statement_facts(ratio_panel, companies),
        "balance_sheet": balance_sheet_facts(ratio_panel, companies),
        "ratios": ratio_facts(ratio_panel, companies),
    }
    loaded = batch["income_statement"].select("company_id").distinct()
    replace_companies(spark, f"{root}/companies",
                      dim.join(loaded, "company_id", "left_semi"), buckets=buckets)
    for name, facts in batch.items():
        replace_companies(spark, f"{root}/{name}", facts, buckets=buckets)
    # Tables join without a shuffle while they have equally many buckets: as many as the largest needs.
    most = max(bucket_count(spark, f"{root}/{name}") or 0 for name in STAR_TABLES)
    for name in STAR_TABLES:
        deal_anew(spark, f"{root}/{name}", most)
    _store_rejects(spark, f"{root}/rejects", fact_rejects(ratio_panel, companies), loaded)
    star = read_star(spark, root)
    counts = []
    for name, df in star.items():
        counts.append(df.join(loaded, "company_id", "left_semi").groupBy("company_id")
                      .agg(F.count("*").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "company_id", "row_count"))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def star_report(star: dict[str, DataFrame]) -> DataFrame:
    """Inner join of the company dimension and the three facts on company and fiscal year.

    The tables are stored by company.  Spark would shuffle them for a join on two columns, so
    they join on the company, and the few years of each are matched by a condition.
    """
    inc = star["income_statement"].select("company_id", "fiscal_year", "sales", "ebitda", "ebitda_margin", "net_profit")
    bal = star["balance_sheet"].select("company_id", F.col("fiscal_year").alias("balance_year"), "debt", "capital_employed")
    rat = star["ratios"].select("company_id", F.col("fiscal_year").alias("ratio_year"), "roce", "cash_conversion_cycle",
                                "debt_to_ebitda")
    dim = star["companies"].select("company_id", "company_name")
    year = F.col("fiscal_year")
    df = (inc.join(bal, "company_id").where(year - F.col("balance_year") == 0)
          .join(rat, "company_id").where(year - F.col("ratio_year") == 0).join(dim, "company_id"))
    return df.select("company_id", "fiscal_year", "company_name", "sales", "ebitda",
                     "ebitda_margin", "net_profit", "debt", "capital_employed", "roce",
                     "cash_conversion_cycle", "debt_to_ebitda")


def peer_report(report: DataFrame) -> DataFrame:
    """ROCE change in points, gapped ROCE rank and ROCE quartile within each company."""
    by_year = Window.partitionBy("company_id").orderBy("fiscal_year")
    by_roce = Window.partitionBy("company_id").orderBy(F.col("roce").desc_nulls_last())
    by_roce_year = Window.partitionBy("company_id").orderBy(
        F.col("roce").desc_nulls_last(), F.col("fiscal_year"))
    roce = F.col("roce")
    change = ((roce - F.lag(roce).over(by_year)) * 100).cast("double")
    return report.select(
        "company_id", "fiscal_year", "company_name", "ebitda_margin", "debt", "capital_employed",
        "cash_conversion_cycle", "roce",
        change.alias("roce_change_pct"),
        F.rank().over(by_roce).alias("roce_rank"),
        F.ntile(4).over(by_roce_year).alias("roce_quartile"))
