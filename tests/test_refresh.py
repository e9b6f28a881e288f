"""Scheduled runs that load only what changed, on the hand-made landing."""

from __future__ import annotations

import pytest

from strata.operators import stage
from strata.plans import refresh
from strata.sources.layers import NamedWarehouse, Warehouse
from tests.golden import EXPECTED_MONTHLY, golden_tables


def report(df):
    return {r.source_table: (r.action, r.n_stage_rows) for r in df.collect()}


def files_of(spark, wh):
    """Every file of the layers with its time of change."""
    return {(r.path, r.modified_at) for r in refresh.file_manifest(spark, wh).collect()}


@pytest.mark.parametrize("kind", [Warehouse, NamedWarehouse])
def test_only_changed_years_are_loaded(spark, scratch, monkeypatch, kind):
    first, second = golden_tables(spark)
    landing, wh = f"{scratch}/landing", kind(f"{scratch}/wh")
    run = lambda: report(refresh.refresh_changed_years(spark, landing, wh))
    write = lambda table, columns: table.frame.select(*columns).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{table.source}.parquet")

    write(first, first.frame.columns[:-1])
    assert run() == {"raw_2020": ("new", 9)}
    write(first, first.frame.columns)
    write(second, second.frame.columns)

    # A made-up failure after the years are loaded and before the marts are.
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "publish_marts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    assert run() == {"raw_2020": ("replaced", 12), "raw_2021": ("new", 9)}
    assert {(r.year, r.month): r.new_count for r in wh.read(spark, "mart", "monthly_new").collect()} == EXPECTED_MONTHLY
    got, want = wh.read(spark, "stage", "daily_totals").select(*stage.STAGE_COLUMNS), stage.stage_long_table(golden_tables(spark))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    before = files_of(spark, f"{scratch}/wh")
    assert run() == {"raw_2020": ("unchanged", 12), "raw_2021": ("unchanged", 9)}
    assert files_of(spark, f"{scratch}/wh") == before
    write(second, second.frame.columns)
    assert run() == {"raw_2020": ("unchanged", 12), "raw_2021": ("replaced", 9)}
    kept = {f for f in before if "/year=2020/" in f[0] or "/raw/raw_2020/" in f[0]}
    assert kept and kept <= files_of(spark, f"{scratch}/wh")
