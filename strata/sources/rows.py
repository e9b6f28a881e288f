"""Typed tables from literal rows, as small fixed inputs are declared."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """A DataFrame of the given tuples under a declared schema (no type inference)."""
    return spark.createDataFrame(list(rows), schema)
