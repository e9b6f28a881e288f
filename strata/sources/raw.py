"""Landed yearly wide tables (the input of the RAW layer).

Each year lands as its own table, ``raw_<year>``, whose day columns differ from
every other year's. Every year is therefore read on its own, with its own
header, and is reshaped before anything is combined across years: a single
read over all files would apply one file's header to all of them.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from strata.functions.headers import DayLayout, day_layout, quote
from strata.sources.delimited import read_text_table

DEFAULT_YEARS = (2020, 2021, 2022, 2023)
_TABLE_NAME = re.compile(r"raw_([0-9]{4})")


@dataclass(frozen=True)
class YearTable:
    """One landed yearly wide table with its day-column layout."""

    source: str
    year: int
    frame: DataFrame
    layout: DayLayout


def year_of(source: str) -> int:
    """The calendar year a table named ``raw_<year>`` holds."""
    m = _TABLE_NAME.fullmatch(source)
    if not m:
        raise ValueError(f"not a yearly table name: {source!r}")
    return int(m.group(1))


def year_table(source: str, frame: DataFrame) -> YearTable:
    """Wrap an already loaded wide table, computing its layout from the schema."""
    return YearTable(source, year_of(source), frame, day_layout(frame.columns))


def day_header(name: str, day_format: str) -> str:
    """``d_yyyy_MM_dd`` for a header that is a date in ``day_format`` (as for strptime); else the header itself."""
    try:
        return f"d_{dt.datetime.strptime(name.strip(), day_format):%Y_%m_%d}"
    except ValueError:
        return name


def read_year_table(
    spark: SparkSession,
    path: str,
    source: str,
    fmt: str = "parquet",
    sep: str = ";",
    day_format: str | None = None,
    columns: dict[str, str] | None = None,
) -> YearTable:
    """Read one yearly table as landed, every column as text.

    Headers of another style are renamed: ``day_format`` tells how its day headers are written, such as
    ``%m/%d/%y`` for ``1/29/20``, and ``columns`` maps its other headers to ``country_region``,
    ``province_state``, ``lat`` and ``lon``.

    ``fmt`` is ``parquet`` or ``csv``. A delimited table may be one file or many, each with its own column order;
    its header lines are checked (``read_text_table``).
    """
    try:
        if fmt == "parquet":
            frame = spark.read.parquet(path)
            typed = [name for name, kind in frame.dtypes if kind != "string"]
            if typed:
                frame = frame.selectExpr(*[f"CAST({quote(c)} AS string) AS {quote(c)}" for c in frame.columns])
        elif fmt == "csv":
            frame = read_text_table(spark, path, sep)
        else:
            raise ValueError(f"unknown landing format {fmt!r}")
    except AnalysisException as err:
        raise FileNotFoundError(f"yearly table {source} is missing at {path}") from err
    if day_format or columns:
        named = [(columns or {}).get(c, c) for c in frame.columns]
        frame = frame.toDF(*[day_header(c, day_format) if day_format else c for c in named])
    return year_table(source, frame)


def landed_path(folder: str, year: int, fmt: str = "parquet") -> str:
    """Where a year's table lies: one file or folder, or, if delimited, any files whose names begin with raw_<year>."""
    return f"{folder.rstrip('/')}/raw_{year}{'.parquet' if fmt == 'parquet' else '*'}"


def read_year_tables(
    spark: SparkSession,
    folder: str,
    years=DEFAULT_YEARS,
    fmt: str = "parquet",
    sep: str = ";",
    **headers,
) -> list[YearTable]:
    """Read ``raw_<year>`` for every expected year from a landing folder.

    Fails when an expected year is absent, so a partial landing never
    publishes a mart with a silently missing year. ``headers`` are the header
    options of ``read_year_table``.
    """
    return [read_year_table(spark, landed_path(folder, y, fmt), f"raw_{y}", fmt, sep, **headers) for y in years]


def load_raw(spark: SparkSession, folder: str, years=DEFAULT_YEARS, fmt: str = "parquet", sep: str = ";") -> dict[int, DataFrame]:
    """The landed yearly tables, still wide, keyed by year (each read with its own header)."""
    return {t.year: t.frame for t in read_year_tables(spark, folder, years, fmt, sep)}
