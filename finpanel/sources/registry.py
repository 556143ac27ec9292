"""Company registration from incoming ticker requests.

Tickers are compared in normal form (white space trimmed, upper-cased).  Known
tickers keep their stored company; unknown ones get a new id derived from a
hash of the normal ticker, so reruns over the same input give the same ids.
Hash collisions with existing ids or between new tickers are detected with a
distributed check and resolved by re-salting only the colliding tickers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.functions.numeric import strip_space

MAX_SALT_ROUNDS = 16
_POSITIVE = 0x7FFFFFFFFFFFFFFF


def normal_ticker(c: Column | str) -> Column:
    return F.upper(strip_space(c))


def _hash_id(ticker: Column, salt: int) -> Column:
    return F.xxhash64(F.lit("company"), F.lit(salt), ticker).bitwiseAND(F.lit(_POSITIVE))


def _assign_ids(new: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Give each new ticker an id that clashes with no existing id and no other new id."""
    assigned = new.withColumn("company_id", _hash_id(F.col("ticker"), 0))
    for salt in range(1, MAX_SALT_ROUNDS + 1):
        dup_new = (assigned.groupBy("company_id").count().where(F.col("count") > 1)
                   .select("company_id"))
        clashing_ids = existing_ids.unionByName(dup_new)
        clashes = assigned.join(clashing_ids, "company_id", "left_semi").select("ticker")
        if clashes.limit(1).count() == 0:
            return assigned
        assigned = (assigned.join(clashes.withColumn("_clash", F.lit(True)), "ticker", "left")
                    .withColumn("company_id", F.when(F.col("_clash"), _hash_id(F.col("ticker"), salt))
                                .otherwise(F.col("company_id")))
                    .drop("_clash"))
    raise RuntimeError("could not assign collision-free company ids")


def register_tickers(companies: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per distinct normal ticker requested, with its company id.

    New tickers take name (trimmed) and sector (upper-cased) from their
    earliest request (smallest received_at, then request_id).
    """
    req = requests.withColumn("ticker", normal_ticker("ticker"))
    first = F.min(F.struct("received_at", "request_id", "company_name", "sector_code"))
    asked = req.groupBy("ticker").agg(
        first.alias("f"), F.count("*").alias("n_requests"))
    known = companies.select(normal_ticker("ticker").alias("ticker"), "company_id",
                             "company_name", "sector_code")
    matched = asked.join(known, "ticker", "left")
    old = matched.where(F.col("company_id").isNotNull()).select(
        "ticker", "company_id", "company_name", "sector_code", F.lit(False).alias("is_new"),
        F.col("f.received_at").alias("first_requested_at"), "n_requests")
    new = matched.where(F.col("company_id").isNull()).select(
        "ticker", strip_space("f.company_name").alias("company_name"),
        F.upper("f.sector_code").alias("sector_code"), F.lit(True).alias("is_new"),
        F.col("f.received_at").alias("first_requested_at"), "n_requests")
    new = _assign_ids(new, companies.select("company_id"))
    return old.unionByName(new.select(*old.columns))


def new_company_rows(registered: DataFrame) -> DataFrame:
    """Company-table rows for the newly registered tickers."""
    return registered.where("is_new").select(
        "company_id", "ticker", "company_name", "sector_code",
        F.col("first_requested_at").alias("registered_at"))


def register(spark: SparkSession, companies_path: str, requests: DataFrame) -> DataFrame:
    """Append the requested companies that the company table lacks; return every requested ticker.

    Existing rows stay unchanged.  The result is computed before the table grows,
    so its ``is_new`` tells what this call has added.
    """
    registered = register_tickers(spark.read.parquet(companies_path), requests).checkpoint()
    new_company_rows(registered).write.mode("append").parquet(companies_path)
    return registered
