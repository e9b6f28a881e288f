"""Every report stated in SQL matches that statement run by DuckDB on the same tables.

The SQL reshapes the yearly tables with UNPIVOT and differences per day with
window functions, a different route from the Spark plans under test.
"""

from __future__ import annotations

import pytest

from strata.plans import catalog_reports, map_reports, series_reports, table_reports, user_reports
from tests.compare import assert_same_rows, duckdb_views

TABLES = [
    "raw_2020",
    "raw_2021",
    "raw_2022",
    "raw_2023",
    "user_records",
    "catalog_databases",
    "catalog_schemata",
    "catalog_tables",
    "catalog_columns",
]
MODULES = [catalog_reports, map_reports, series_reports, table_reports, user_reports]
SKIP = {"SERIES_CTE_SQL"}


def _cases():
    for mod in MODULES:
        for const in sorted(dir(mod)):
            if const.endswith("_SQL") and not const.startswith("_") and const not in SKIP:
                yield pytest.param(mod, const[: -len("_SQL")].lower(), id=const[: -len("_SQL")].lower())


@pytest.mark.parametrize("mod,name", list(_cases()))
def test_matches_sql_small(spark, data_dir, mod, name):
    folder = f"{data_dir}/sf0.001"
    expected = duckdb_views(folder, TABLES).execute(getattr(mod, name.upper() + "_SQL")).df()
    assert_same_rows(getattr(mod, name)(spark, folder), expected)


ODD_CASES = [
    "stage_long_table",
    "series_increments",
    "monthly_new_counts",
    "monthly_new_by_country",
    "conflicting_series_rows",
    "recover_conflicting_series",
    "account_for_raw_rows",
    "monthly_new_by_province",
    "key_whitespace_variants",
    "bad_cell_report",
    "month_end_levels",
    "longest_growth_streak",
    "interpolate_missing_days",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_on_odd_rows(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    expected = duckdb_views(folder, TABLES).execute(getattr(series_reports, name.upper() + "_SQL")).df()
    assert_same_rows(getattr(series_reports, name)(spark, folder), expected)


def test_map_on_odd_rows(spark, data_dir):
    expected = duckdb_views(f"{data_dir}/odd", TABLES).execute(map_reports.HEAT_MAP_BY_MONTH_SQL).df()
    assert_same_rows(map_reports.heat_map_by_month(spark, f"{data_dir}/odd"), expected)


@pytest.mark.parametrize("mod", [catalog_reports, user_reports])
def test_catalog_and_users_on_odd_rows(spark, data_dir, mod):
    folder = f"{data_dir}/odd"
    con = duckdb_views(folder, TABLES)
    for const in sorted(dir(mod)):
        if const.endswith("_SQL") and not const.startswith("_"):
            name = const[: -len("_SQL")].lower()
            assert_same_rows(getattr(mod, name)(spark, folder), con.execute(getattr(mod, const)).df())
