"""Continuous loads: out-of-order landings with restarts, user appends, day deliveries."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from strata.operators import stage
from strata.operators.calendar import Span
from strata.operators.series import observations_since
from strata.sources.delimited import file_manifest
from strata.sources.layers import Warehouse
from strata.streaming import landing
from tests.golden import EXPECTED_MONTHLY, golden_tables, write_golden_landing


def _monthly(df):
    return {(r.year, r.month): r.new_count for r in df.collect()}


def test_landing_stream_out_of_order_with_restart(spark, scratch):
    write_golden_landing(spark, f"{scratch}/src")
    land_dir, wh, ckpt = f"{scratch}/landing", f"{scratch}/wh", f"{scratch}/ckpt"
    os.makedirs(land_dir)
    for year in (2021, 2020):
        src = f"{scratch}/src/raw_{year}.parquet"
        (part,) = [f for f in os.listdir(src) if f.endswith(".parquet")]
        shutil.copyfile(f"{src}/{part}", f"{scratch}/incoming.parquet")
        os.rename(f"{scratch}/incoming.parquet", f"{land_dir}/raw_{year}.parquet")
        # A new query on the same checkpoint each time: a restart.
        landing.start_landing_stream(spark, land_dir, wh, ckpt, publish_alerts=True).awaitTermination()
    # Running again with nothing new changes nothing.
    landing.start_landing_stream(spark, land_dir, wh, ckpt).awaitTermination()
    w = Warehouse(wh)
    assert _monthly(w.read(spark, "mart", "monthly_new")) == EXPECTED_MONTHLY
    got = w.read(spark, "stage", "daily_totals").select(*stage.STAGE_COLUMNS)
    want = stage.stage_long_table(golden_tables(spark))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_user_append_stream_keeps_rows_once(spark, scratch):
    # Made-up person rows; the second batch repeats a row of the first.
    schema = "id bigint, first_name string, last_name string, age int, created_date string"
    batches = [
        [(1, "A", "B", 3, "2020-01-01"), (None, None, "C", None, None)],
        [(1, "A", "B", 3, "2020-01-01"), (None, None, "C", None, None), (2, "D", "E", 4, "")],
    ]
    land_dir = f"{scratch}/landing"
    os.makedirs(land_dir)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/b{i}")
        (part,) = [f for f in os.listdir(f"{scratch}/b{i}") if f.endswith(".parquet")]
        os.rename(f"{scratch}/b{i}/{part}", f"{land_dir}/b{i}.parquet")
        landing.start_user_append_stream(spark, land_dir, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 3


def test_a_year_may_land_as_many_files(spark, scratch):
    for table in golden_tables(spark):
        table.frame.repartition(3).write.parquet(f"{scratch}/landing/{table.source}.parquet")
    landing.start_landing_stream(spark, f"{scratch}/landing", f"{scratch}/wh", f"{scratch}/ckpt").awaitTermination()
    assert _monthly(Warehouse(f"{scratch}/wh").read(spark, "mart", "monthly_new")) == EXPECTED_MONTHLY


def test_days_of_stage_are_found_without_collecting_sets(spark):
    # Made-up days, one of them of two series.
    rows = [("A", dt.date(2020, 12, 31), 2020), ("B", dt.date(2020, 12, 31), 2020), ("A", dt.date(2021, 2, 1), 2021)]
    staged = spark.createDataFrame(rows, "country_region string, report_date date, year int")
    days = landing.days_of_stage(staged)
    assert "ObjectHashAggregate" not in days._jdf.queryExecution().executedPlan().toString() and days.count() == 2
    assert landing.span_of_stage(staged) == Span(dt.date(2020, 12, 31), dt.date(2021, 2, 1), ((2020, 12), (2021, 2)), (2020, 2021))


def test_alerts_of_a_later_year_need_only_the_last_earlier_counts(spark):
    # Made-up totals: Aland is silent from October on and jumps on 2 January, Bland reports every day of the turn of the year.
    schema = "country_region string, province_state string, report_date date, cumulative bigint, year int"
    day = lambda country, when, count: (country, None, when, count, when.year)
    rows = [day("Aland", dt.date(2020, 9, 1), 40), day("Aland", dt.date(2020, 10, 1), 50), day("Aland", dt.date(2021, 1, 2), 350)]
    rows += [day("Bland", dt.date(2020, 12, 20) + dt.timedelta(days=n), 100 * n + (900 if n > 13 else 0)) for n in range(20)]
    staged = spark.createDataFrame(rows, schema)
    recent = observations_since(staged, dt.date(2020, 12, 25))
    assert recent.count() < staged.count()
    span = landing.span_of_stage(staged)
    later = lambda df: sorted(tuple(r) for r in landing.daily_alerts(df, span).where("year = 2021").collect())
    assert later(recent) == later(staged) and [r[:3] for r in later(recent)] == [
        ("Aland", dt.date(2021, 1, 2), 300), ("Bland", dt.date(2021, 1, 3), 1000),
    ]
