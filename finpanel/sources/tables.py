"""Readers and writers for the raw inputs and for result tables.

Inputs live as Parquet tables named ``<root>/<name>.parquet``.  Readers only
describe the scan; Catalyst pushes filters and column pruning into it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

INPUT_TABLES = ("statement_lines", "market_inputs", "companies", "sectors", "ticker_requests", "agency_lines")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob matching the table whether it is one Parquet file or a folder of part files.

    File stream sources take a folder or a glob; a plain file path is refused.
    """
    return f"{root.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of the delivery folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read a headed CSV with a declared schema; an empty field is missing.

    Columns are checked against the header, and a row that doesn't fit the schema
    fails the job that reads it.
    """
    reader = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
    return reader.option("enforceSchema", False).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a stage output with headed CSV."""
    df.write.mode("overwrite").option("header", True).csv(path)


def scan_optional(read: Callable[[], DataFrame], path: str) -> DataFrame | None:
    """What ``read`` returns, or None with a warning where ``path`` doesn't exist.

    Only a missing path is tolerated; any other read failure propagates.
    """
    try:
        return read()
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("optional input %s is missing", path)
        return None
