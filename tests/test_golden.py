"""The hand-made landing through STAGE, increments and the marts."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import marts, models, series, stage
from strata.operators.calendar import landed_span
from strata.plans.landing import Landing
from strata.sources.raw import year_table
from tests.golden import EXPECTED_MONTHLY, golden_tables

JUNK = (None, "   ", None, None, "0", None, None, None)
COPY_SOUTH = ("South", "Bland ", None, None, "1", "1", "2", "2")
RESENT_NORTH = ("North", "Bland", None, None, "0", "1", "4", "5")


def test_stage_rows_and_keys(spark):
    tables = golden_tables(spark)
    st = stage.stage_long_table(tables)
    assert st.count() == 21
    assert st.where(F.col("cumulative").isNull()).count() == 1
    keys = {(r.country_region, r.province_state) for r in st.select(*stage.SERIES_KEYS).distinct().collect()}
    assert keys == {("Aland", None), ("Bland", "North"), ("Bland", "South"), ("Cland", None)}


def test_monthly_mart(spark):
    land = Landing.of_tables(spark, golden_tables(spark))
    got = {(r.year, r.month): r.new_count for r in land.monthly.collect()}
    assert got == EXPECTED_MONTHLY
    assert sum(got.values()) == 24


def test_increments_sum_to_last_value(spark):
    land = Landing.of_tables(spark, golden_tables(spark))
    rec = series.reconcile_increments(land.increments).collect()
    assert all(r.increment_sum == r.last_cumulative for r in rec)
    assert sorted(r.last_cumulative for r in rec) == [2, 4, 9, 9]


def test_daily_sums_to_monthly(spark):
    land = Landing.of_tables(spark, golden_tables(spark))
    daily = marts.daily_new_counts(land.increments, land.span)
    by_month = daily.groupBy(F.year("report_date").alias("y"), F.month("report_date").alias("m")).agg(
        F.sum("new_count").alias("n")
    )
    got = {(r.y, r.m): r.n for r in by_month.collect()}
    for key, value in EXPECTED_MONTHLY.items():
        assert got[key] == value


def test_junk_repeats_and_conflicts(spark):
    tables = golden_tables(spark, extra_2020=[JUNK, COPY_SOUTH, RESENT_NORTH])
    st = stage.stage_long_table(tables)
    # The exact copy (after trimming) counts once; North disagrees with itself in 2020 and is dropped.
    kept_2020 = {(r.country_region, r.province_state) for r in st.where("year = 2020").select(*stage.SERIES_KEYS).distinct().collect()}
    assert kept_2020 == {("Aland", None), ("Bland", "South")}
    conflicts = stage.conflicting_series(tables).select("province_state", "n_rows", "n_distinct").distinct().collect()
    assert [(r.province_state, r.n_rows, r.n_distinct) for r in conflicts] == [("North", 2, 2)]
    assert stage.junk_rows(tables).count() == 1


def test_table_order_does_not_matter(spark):
    tables = golden_tables(spark)
    a = Landing.of_tables(spark, tables).monthly
    b = marts.monthly_new_counts(marts.month_end_changes(stage.stage_long_table(tables[::-1])), landed_span(tables))
    assert sorted(a.collect()) == sorted(b.collect())


def test_single_shuffle_up_to_increments(spark):
    """STAGE and the increments reuse one hash partitioning by series."""
    land = Landing.of_tables(spark, golden_tables(spark))
    plan = land.increments._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_rows_that_differ_only_in_where_a_blank_lies_conflict(spark):
    # Made-up rows of one series: the same cells but for the place of the missing one.
    rows = [("X", "Dland", None, None, "5", None, "5", "6"), ("X", "Dland", None, None, "5", "5", None, "6")]
    for extra in (rows, rows[::-1]):
        tables = golden_tables(spark, extra_2020=extra)
        assert stage.stage_long_table(tables).where("country_region = 'Dland'").count() == 0
        (found,) = stage.conflicting_series(tables).collect()
        assert (found.province_state, found.n_rows, found.n_distinct) == ("X", 2, 2)
        days = {str(r.report_date): (r.lowest, r.highest, r.cumulative) for r in stage.recover_conflicting_series(tables).collect()}
        assert days == {"2020-11-30": (5, 5, 5), "2020-12-01": (5, 5, 5), "2020-12-30": (5, 5, 5), "2020-12-31": (6, 6, 6)}


def test_changes_need_no_sort_of_long_rows(spark):
    """Observations are paired inside the series' arrays: nothing is sorted or windowed once days are rows."""
    land = Landing.of_tables(spark, golden_tables(spark))
    interpolated = series.interpolate_missing_days(land.pairs)
    for frame in (land.increments, interpolated, models.monotone_repair(land.histories)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        above, _, _ = plan.partition("Exchange")
        assert "Window" not in plan and "Sort [" not in above.partition("Generate inline")[0], plan


def test_changes_inside_arrays_equal_those_of_stored_stage(spark):
    # Made-up rows whose day columns, within and between the tables, are not in date order.
    late = ["province_state", "country_region", "lat", "lon", "d_2021_03_01", "d_2021_01_05", "d_2020_12_15"]
    odd = year_table("raw_2021", spark.createDataFrame([(None, "Aland", "1", "2", "9", "8", "5")], ", ".join(f"{c} string" for c in late)))
    for tables in (golden_tables(spark), [odd, golden_tables(spark)[0]]):
        got = Landing.of_tables(spark, tables).increments
        want = series.series_increments(stage.stage_long_table(tables)).select(*got.columns)
        assert got.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_longest_streak_needs_no_sort_of_long_rows(spark):
    # Made-up counts: Dland grows twice for two observations, so the earlier run counts; Eland never grows.
    rows = [(None, "Dland", None, None, "1", "2", "2", "3"), (None, "Eland", None, None, "0", "0", None, "-1")]
    next_year = [(None, "Dland", None, None, "7", "7", "8")]
    histories = Landing.of_tables(spark, golden_tables(spark, rows, next_year)).histories
    streaks = series.longest_growth_streak(histories)
    plan = streaks._jdf.queryExecution().executedPlan().toString()
    above, _, _ = plan.partition("Exchange")
    assert "Window" not in plan and "Generate" not in above, plan
    found = {r.country_region: (str(r.streak_start), str(r.streak_end), r.n_observations, r.added) for r in streaks.where("country_region > 'D'").collect()}
    assert found == {"Dland": ("2020-11-30", "2020-12-01", 2, 2)}
