"""Reports by place: new counts on a map, from the series' coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import geography, marts
from strata.plans.landing import Landing
from strata.plans.series_reports import SERIES_CTE_SQL


def heat_map_by_month(spark: SparkSession, folder: str, degrees: int = 5) -> DataFrame:
    """New count per map cell of so many degrees and calendar month; series without coordinates share one cell."""
    land = Landing(spark, folder)
    placed = geography.located_stage(land.tables)
    celled = geography.with_cells(placed, degrees)
    changes = marts.month_end_changes(celled, geography.CELL)
    return marts.monthly_new_by(changes, land.span, geography.CELL)


# ------------------------------------------------- expected results as SQL

HEAT_MAP_BY_MONTH_SQL = SERIES_CTE_SQL + ", places AS (" + " UNION ALL ".join(r"""
  SELECT k.country_region, k.province_state, {y} AS y, trim(lat)::DOUBLE AS lat, trim(lon)::DOUBLE AS lon
  FROM k{y} k SEMI JOIN ok{y} o ON k.country_region = o.country_region AND k.province_state IS NOT DISTINCT FROM o.province_state
  WHERE regexp_full_match(trim(lat), '-?[0-9]+([.][0-9]+)?') AND regexp_full_match(trim(lon), '-?[0-9]+([.][0-9]+)?')
    AND abs(TRY_CAST(trim(lat) AS DOUBLE)) <= 90 AND abs(TRY_CAST(trim(lon) AS DOUBLE)) <= 180
""".replace("{y}", str(y)) for y in (2020, 2021, 2022, 2023)) + """),
place AS (SELECT country_region, province_state, arg_max(lat, y) AS lat, arg_max(lon, y) AS lon FROM places GROUP BY ALL),
celled AS (
  SELECT (floor(lat / 5) * 5)::INTEGER AS lat_cell, (floor(lon / 5) * 5)::INTEGER AS lon_cell,
         year(report_date) AS y, month(report_date) AS m, increment
  FROM inc LEFT JOIN place p ON p.country_region = inc.country_region AND p.province_state IS NOT DISTINCT FROM inc.province_state
)
SELECT c.lat_cell, c.lon_cell, months.year, months.month,
       coalesce((SELECT sum(increment) FROM celled i WHERE i.lat_cell IS NOT DISTINCT FROM c.lat_cell
                   AND i.lon_cell IS NOT DISTINCT FROM c.lon_cell AND i.y = months.year AND i.m = months.month), 0)::BIGINT AS new_count
FROM (SELECT DISTINCT lat_cell, lon_cell FROM celled) c CROSS JOIN months
"""
