"""Where series lie: validated coordinates and map cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cells import strip_space
from strata.operators.stage import SERIES_KEYS, explode_days, series_by_table
from strata.sources.raw import YearTable

# A coordinate: an optional minus sign, digits, and optionally a point and more digits.
DEGREES_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
CELL = ("lat_cell", "lon_cell")


def parse_degrees(c: str, limit: int) -> Column:
    """The text as decimal degrees between minus and plus ``limit``, or NULL."""
    text = strip_space(c)
    value = F.when(text.rlike(DEGREES_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) <= limit, value)


def located_stage(tables: list[YearTable]) -> DataFrame:
    """STAGE with each series' lat and lon, NULL where no table gives both.

    A series' position comes from the latest table that keeps the series and has two valid coordinates for it. The
    window over a series' tables keeps STAGE's partitioning, so it adds no shuffle.
    """
    kept = series_by_table(tables, with_position=True).where(~F.col("conflicting"))
    read = kept.withColumns({"lat": parse_degrees("lat", 90), "lon": parse_degrees("lon", 180)})
    valid = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("year", "lat", "lon"))
    latest = read.withColumn("place", F.max(valid).over(Window.partitionBy(*SERIES_KEYS)))
    placed = latest.withColumns({"lat": F.col("place.lat"), "lon": F.col("place.lon")})
    return explode_days(placed, tables, carry=("lat", "lon"))


def with_cells(located: DataFrame, degrees: int) -> DataFrame:
    """Add lat_cell and lon_cell: the largest multiples of ``degrees`` not above lat and lon."""
    return located.withColumns({f"{c}_cell": (F.floor(F.col(c) / degrees) * degrees).cast("int") for c in ("lat", "lon")})
