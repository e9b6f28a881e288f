"""Header checks and held-out checks of the forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import marts, models, quality, stage
from strata.plans.landing import Landing
from strata.sources.raw import year_table


def test_header_issues_on_made_up_headers(spark):
    # Made-up headers: a note column, a day of the wrong year, and 2020-12-02 missing.
    head = ["province_state", "country_region", "lat", "lon", "note", "d_2020_12_01", "d_2020_12_03", "d_2021_01_01"]
    df = spark.createDataFrame([tuple(["x"] * len(head))], ", ".join(f"{c} string" for c in head))
    issues = set(quality.header_issues([year_table("raw_2020", df)]))
    assert issues == {
        ("raw_2020", "not_a_date", "note", None),
        ("raw_2020", "wrong_year", "d_2021_01_01", dt.date(2021, 1, 1)),
        ("raw_2020", "missing", None, dt.date(2020, 12, 2)),
    } | {("raw_2020", "missing", None, dt.date(2020, 12, 1) + dt.timedelta(days=k)) for k in range(3, 31)}


def test_header_issues_on_given_tables(spark, data_dir):
    land = Landing(spark, f"{data_dir}/sf0.01")
    issues = quality.header_issues(land.tables)
    assert ("raw_2022", "missing", None, dt.date(2022, 10, 16)) in issues
    assert all(i[1] == "missing" for i in issues)


def test_forecast_beats_zero_on_held_out_weeks(spark, data_dir):
    """Fit on the days up to a cutoff, score the two weeks after it, against forecasting nothing."""
    land = Landing(spark, f"{data_dir}/sf0.01")
    days = land.country_days
    for cutoff in (dt.date(2021, 6, 30), dt.date(2022, 6, 30)):
        fc = models.forecast_country_new_counts(days.where(F.col("report_date") <= F.lit(cutoff)))
        actual = days.where(F.col("report_date") > F.lit(cutoff))
        joined = fc.join(actual, ["country_region", "report_date"]).select(
            F.abs(F.col("forecast") - F.col("new_count")).alias("err"), F.abs(F.col("new_count")).alias("zero_err")
        )
        row = joined.agg(
            F.sum("err").alias("err"),
            F.sum("zero_err").alias("zero"),
            F.median("err").alias("med"),
            F.median("zero_err").alias("zero_med"),
            F.count(F.lit(1)).alias("n"),
        ).first()
        assert row.n > 0
        assert row.err < 0.7 * row.zero
        assert row.med < row.zero_med


def test_country_levels_law(spark, data_dir):
    """Level on a day minus the level the day before equals that day's new count."""
    land = Landing(spark, f"{data_dir}/sf0.001")
    levels = marts.country_daily_levels(land.country_days).toPandas().sort_values(["country_region", "report_date"])
    daily = land.country_days.toPandas().set_index(["country_region", "report_date"])["new_count"]
    for _, g in levels.groupby("country_region"):
        diffs = g["level"].diff().iloc[1:]
        keys = list(zip(g["country_region"].iloc[1:], g["report_date"].iloc[1:]))
        assert (diffs.to_numpy() == daily.loc[keys].to_numpy()).all()


def test_wide_rows_are_not_shuffled_to_find_conflicting_ones(spark):
    # Made-up rows: two of Aland disagree. Without small tables to broadcast, Spark would sort all rows.
    head = "province_state string, country_region string, lat string, lon string, d_2021_01_01 string"
    rows = [(None, "Aland", None, None, "1"), (None, " Aland", None, None, "2"), (None, "Bland", None, None, "1")]
    tables = [year_table("raw_2021", spark.createDataFrame(rows, head))]
    conflicts = stage.conflicting_series(tables).checkpoint()
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ((source, found),) = quality.conflicting_rows_as_landed(tables, conflicts)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
        assert (source, sorted(r.country_region for r in found.collect())) == ("raw_2021", [" Aland", "Aland"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
