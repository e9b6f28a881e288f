"""Calendars derived from the day headers of the yearly tables.

Reports include periods without any change (a 0 row), so they need the list
of periods to report on. That list comes from the tables' headers, never
from the rows, and its size is bounded by the calendar (days or months in
the landed span), not by the data set. That bound is what makes broadcasting
it safe.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.raw import YearTable


@dataclass(frozen=True)
class Span:
    """The landed calendar: first and last day header, and months with a day column."""

    first_day: dt.date
    last_day: dt.date
    months: tuple[tuple[int, int], ...]
    years: tuple[int, ...]

    @property
    def n_days(self) -> int:
        return (self.last_day - self.first_day).days + 1


def landed_span(tables: list[YearTable]) -> Span:
    """The calendar span covered by the day headers of all tables."""
    dates = [d for t in tables for d in t.layout.dates]
    if not dates:
        raise ValueError("no day columns in any table")
    months = tuple(sorted({(d.year, d.month) for d in dates}))
    return Span(min(dates), max(dates), months, tuple(sorted({t.year for t in tables})))


def days_frame(spark: SparkSession, span: Span) -> DataFrame:
    """Every calendar day of the span (column report_date)."""
    return spark.range(span.n_days).select(F.date_add(F.lit(span.first_day), F.col("id").cast("int")).alias("report_date"))


def months_frame(spark: SparkSession, span: Span) -> DataFrame:
    """Every month with a day column (columns year, month)."""
    return spark.range(1).select(F.inline(month_array(span))).select("year", "month")


def month_array(span: Span) -> Column:
    """The span's months as a literal array of (year, month) structs."""
    return F.array(
        *[F.struct(F.lit(y).cast("int").alias("year"), F.lit(m).cast("int").alias("month")) for y, m in span.months]
    )


def year_array(span: Span) -> Column:
    """The span's years as a literal int array."""
    return F.array(*[F.lit(y).cast("int") for y in span.years])
