"""Physical plans: one read of the input, partial limits, pruning, no Python in SQL reports."""

from __future__ import annotations

import pytest

from strata.plans import series_reports as r
from strata.plans import jobs
from strata.sources.layers import Warehouse
from tests.golden import write_golden_landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "monthly_new_counts",
        "monthly_new_by_country",
        "month_end_levels",
        "country_daily_levels",
        "rolling_7day_by_country",
        "weekday_profile",
        "series_statistics",
        "daily_new_counts",
    ],
)
def test_reports_read_each_table_once_without_python(spark, data_dir, name):
    plan = _plan(getattr(r, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 4, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["top_countries_by_month", "top_provinces_by_country", "sample_series_per_country"])
def test_top_k_limits_before_the_shuffle(spark, data_dir, name):
    plan = _plan(getattr(r, name)(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan, plan


def test_stage_reads_prune_years(spark, scratch):
    landing, warehouse = f"{scratch}/landing", f"{scratch}/warehouse"
    write_golden_landing(spark, landing)
    jobs.build_marts(spark, landing, warehouse, years=(2020, 2021))
    staged = Warehouse(warehouse).read(spark, "stage", "daily_totals").where("year = 2021").select("cumulative")
    plan = _plan(staged)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan, plan
    assert "ReadSchema: struct<cumulative:bigint>" in plan, plan
    assert staged.count() == 9
