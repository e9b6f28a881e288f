"""The shared plan over one landing folder: tables, span, STAGE and increments.

``Landing`` reads the yearly tables once and builds each derived plan lazily
on first use. Nothing is computed until a caller runs an action on a
returned DataFrame; the objects only hold logical plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.operators import marts, series, stage
from strata.operators.calendar import Span, landed_span
from strata.sources.raw import DEFAULT_YEARS, YearTable, read_year_tables


class Landing:
    """Plans over the yearly tables of one landing folder."""

    def __init__(self, spark: SparkSession, folder: str, years=DEFAULT_YEARS, fmt: str = "parquet", sep: str = ";"):
        self.spark = spark
        self.folder = folder
        self.tables: list[YearTable] = read_year_tables(spark, folder, years, fmt, sep)

    @classmethod
    def of_tables(cls, spark: SparkSession, tables: list[YearTable]) -> Landing:
        self = cls.__new__(cls)
        self.spark, self.folder, self.tables = spark, None, tables
        return self

    @cached_property
    def span(self) -> Span:
        return landed_span(self.tables)

    @cached_property
    def stage(self) -> DataFrame:
        return stage.stage_long_table(self.tables)

    @cached_property
    def histories(self) -> DataFrame:
        return stage.series_histories(self.tables)

    @cached_property
    def pairs(self) -> DataFrame:
        return series.observation_pairs(self.histories)

    @cached_property
    def increments(self) -> DataFrame:
        return series.pair_increments(self.pairs)

    @cached_property
    def month_changes(self) -> DataFrame:
        return marts.month_end_changes(self.stage)

    @cached_property
    def monthly(self) -> DataFrame:
        return marts.monthly_new_counts(self.month_changes, self.span)

    @cached_property
    def monthly_by_country(self) -> DataFrame:
        return marts.monthly_new_by_country(self.month_changes, self.span)

    @cached_property
    def daily_by_country(self) -> DataFrame:
        return marts.daily_new_by_country(self.increments)

    @cached_property
    def country_days(self) -> DataFrame:
        return marts.country_daily_grid(self.daily_by_country, self.span)

    @cached_property
    def snapshot(self) -> DataFrame:
        return series.latest_snapshot(self.stage)

    @cached_property
    def monthly_by_series(self) -> DataFrame:
        return marts.monthly_new_by(self.month_changes, self.span, stage.SERIES_KEYS)
