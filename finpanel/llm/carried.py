"""Columns that an operator passes along with each row, whatever their names."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAME = "carried"


def packed(names: Sequence[str]) -> list[Column]:
    """The named columns as one, so that their names can't clash with an operator's own."""
    return [F.struct(*names).alias(NAME)] if names else []


def result_type(docs: DataFrame, columns: str, names: Sequence[str]) -> T.StructType:
    """The operator's own ``columns`` and what it carries."""
    kind = T.StructType.fromDDL(columns)
    return T.StructType([*kind.fields, *docs.select(*packed(names)).schema.fields]) if names else kind


def with_carried(out: dict[str, pa.Array], table: pa.Table | pa.RecordBatch) -> dict[str, pa.Array]:
    return out | {NAME: table[NAME]} if NAME in table.schema.names else out


def unpacked(result: DataFrame, names: Sequence[str]) -> DataFrame:
    return result.select(*(c for c in result.columns if c != NAME), f"{NAME}.*") if names else result
