"""The layered build, single-year reloads, RAW landing, exports and inspections."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.operators import approx, quality, stage
from strata.plans import jobs
from strata.plans import series_reports as r
from strata.sources.delimited import file_manifest, write_delimited
from strata.sources.layers import NamedWarehouse, Warehouse
from strata.sources.raw import read_year_table, year_table
from tests.golden import EXPECTED_MONTHLY, HEAD_2020, HEAD_2021, ROWS_2020, ROWS_2021, golden_tables, write_golden_landing


def _monthly(df):
    return {(x.year, x.month): x.new_count for x in df.collect()}


def test_build_is_rerunnable_and_reload_keeps_result(spark, scratch):
    landing, warehouse = f"{scratch}/landing", f"{scratch}/warehouse"
    write_golden_landing(spark, landing)
    first = _monthly(jobs.build_marts(spark, landing, warehouse, years=(2020, 2021)))
    assert first == EXPECTED_MONTHLY
    assert _monthly(jobs.build_marts(spark, landing, warehouse, years=(2020, 2021))) == EXPECTED_MONTHLY
    wh = Warehouse(warehouse)
    stage_rows = wh.read(spark, "stage", "daily_totals").count()
    for year in (2021, 2020, 2021):
        assert _monthly(jobs.reload_year(spark, landing, warehouse, year, years=(2020, 2021))) == EXPECTED_MONTHLY
    assert wh.read(spark, "stage", "daily_totals").count() == stage_rows == 21
    yearly = {x.year: x.new_count for x in wh.read(spark, "mart", "yearly_new").collect()}
    assert yearly == {2020: 12, 2021: 12}
    assert wh.read(spark, "raw", "raw_2020").select("source_file").distinct().collect()[0][0] == "raw_2020"


def test_raw_layer_has_no_dictionary_for_each_day(spark, scratch):
    write_golden_landing(spark, f"{scratch}/landing")
    jobs.load_raw_layer(spark, f"{scratch}/landing", f"{scratch}/warehouse", years=(2020, 2021))
    (part,) = glob.glob(f"{scratch}/warehouse/raw/raw_2020/*.parquet")
    group = pq.ParquetFile(part).metadata.row_group(0)
    assert not any("DICTIONARY" in e for i in range(group.num_columns) for e in group.column(i).encodings)


def test_missing_year_fails(spark, scratch):
    write_golden_landing(spark, f"{scratch}/landing")
    try:
        jobs.build_marts(spark, f"{scratch}/landing", f"{scratch}/wh", years=(2020, 2021, 2022))
    except FileNotFoundError as err:
        assert "raw_2022" in str(err)
    else:
        raise AssertionError("a missing year must fail the build")


def test_load_raw_layer_keeps_rows_per_year(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    out = jobs.load_raw_layer(spark, folder, f"{scratch}/wh")
    assert out.columns[:5] == ["province_state", "country_region", "lat", "lon", "source_file"]
    for y in (2020, 2021, 2022, 2023):
        src = spark.read.parquet(f"{folder}/raw_{y}.parquet")
        mine = out.where(F.col("source_file") == f"raw_{y}").select(*src.columns)
        assert mine.exceptAll(src).count() == 0 and src.exceptAll(mine).count() == 0


def test_export_mart_round_trip(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    mart = r.monthly_new_counts(spark, folder)
    jobs.export_mart_delimited(mart, f"{scratch}/export")
    jobs.export_mart_delimited(mart, f"{scratch}/export")
    back = jobs.read_mart_delimited(spark, f"{scratch}/export")
    assert sorted(back.collect()) == sorted(mart.collect())
    (part,) = [f for f in os.listdir(f"{scratch}/export") if f.endswith(".csv")]
    with open(f"{scratch}/export/{part}", encoding="utf-8") as fh:
        assert fh.readline().strip() == "year;month;new_count"


def test_file_manifest_lists_landed_files(spark, data_dir):
    files = file_manifest(spark, f"{data_dir}/sf0.001", "raw_*").collect()
    assert sorted(f.file_name for f in files) == [f"raw_{y}.parquet" for y in (2020, 2021, 2022, 2023)]
    assert all(f.size_bytes > 0 for f in files)


def test_build_from_delimited_landing(spark, scratch):
    from tests.golden import golden_tables

    landing = f"{scratch}/landing"
    for t in golden_tables(spark):
        write_delimited(t.frame.coalesce(1), f"{landing}/{t.source}.csv", sep=";")
    mart = jobs.build_marts(spark, landing, f"{scratch}/wh", years=(2020, 2021), fmt="csv", sep=";")
    assert _monthly(mart) == EXPECTED_MONTHLY


def test_repeated_day_header_fails(spark, scratch):
    folder = f"{scratch}/landing/raw_2020.csv"
    os.makedirs(folder)
    # A made-up file whose header repeats one day.
    with open(f"{folder}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("province_state;country_region;lat;lon;d_2020_01_22;d_2020_01_22\n;Aland;;;1;2\n")
    try:
        jobs.build_marts(spark, f"{scratch}/landing", f"{scratch}/wh", years=(2020,), fmt="csv", sep=";")
    except ValueError as err:
        assert "d_2020_01_22" in str(err)
    else:
        raise AssertionError("a repeated header must fail the read")


def test_reload_with_only_junk_rows_empties_the_year(spark, scratch):
    landing, warehouse = f"{scratch}/landing", f"{scratch}/warehouse"
    write_golden_landing(spark, landing)
    jobs.build_marts(spark, landing, warehouse, years=(2020, 2021))
    junk = spark.createDataFrame([(None, " ", None, None, "0", None, None)], ", ".join(f"{c} string" for c in HEAD_2021))
    junk.write.mode("overwrite").parquet(f"{landing}/raw_2021.parquet")
    monthly = _monthly(jobs.reload_year(spark, landing, warehouse, 2021, years=(2020, 2021)))
    wh = Warehouse(warehouse)
    assert {r.year for r in wh.read(spark, "stage", "daily_totals").select("year").distinct().collect()} == {2020}
    assert wh.read(spark, "quarantine", "junk_rows/raw_2021").count() == 1
    assert monthly == {(2020, 11): 3, (2020, 12): 9, (2021, 1): 0, (2021, 2): 0}


def test_build_from_dates_and_keys_of_another_style(spark, scratch):
    names = {"province_state": "Province/State", "country_region": "Country/Region", "lat": "Lat", "lon": "Long"}
    for year, head, rows in ((2020, HEAD_2020, ROWS_2020), (2021, HEAD_2021, ROWS_2021)):
        days = (c.split("_")[1:] for c in head[4:])
        titles = [*names.values(), *(f"{int(m)}/{int(d)}/{y[2:]}" for y, m, d in days)]
        frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in head)).toDF(*titles)
        write_delimited(frame, f"{scratch}/landing/raw_{year}.csv")
    style = {"day_format": "%m/%d/%y", "columns": {title: name for name, title in names.items()}}
    mart = jobs.build_marts(spark, f"{scratch}/landing", f"{scratch}/wh", (2020, 2021), "csv", ";", **style)
    assert _monthly(mart) == EXPECTED_MONTHLY


def test_a_day_in_two_tables_is_refused(spark):
    first, second = golden_tables(spark)
    again = year_table(second.source, second.frame.withColumnRenamed("d_2021_01_01", "d_2020_12_31"))
    with pytest.raises(ValueError, match="2020-12-31"):
        stage.stage_long_table([first, again])


def test_part_files_are_matched_by_their_own_headers(spark, scratch):
    def landed(name, *files):
        os.makedirs(f"{scratch}/{name}")
        for number, text in enumerate(files):
            with open(f"{scratch}/{name}/part {number}.csv", "w") as file:
                file.write(text)
        return read_year_table(spark, f"{scratch}/{name}", "raw_2020", "csv")

    first = "country_region;d_2020_01_01;d_2020_01_02\nX;1;2\n"
    table = landed("raw_2020.csv", first, "d_2020_01_02;country_region;d_2020_01_01\n4;Y;3\n6; Z;5\n", "")
    assert {tuple(r) for r in table.frame.collect()} == {("X", "1", "2"), ("Y", "3", "4"), (" Z", "5", "6")}
    with pytest.raises(ValueError, match="d_2020_01_02"):
        landed("short", first, "country_region;d_2020_01_01\nY;3\n")
    with pytest.raises(ValueError, match="no file has a header"):
        landed("empty", "")


def test_several_files_a_year_build_the_same_mart(spark, scratch):
    for table in golden_tables(spark):
        for number, columns in enumerate((table.frame.columns, table.frame.columns[::-1])):
            part = table.frame.where(F.abs(F.hash("country_region", "province_state")) % 2 == number).select(*columns)
            write_delimited(part, f"{scratch}/landing/{table.source}_{number}.csv")
    assert _monthly(jobs.build_marts(spark, f"{scratch}/landing", f"{scratch}/wh", (2020, 2021), "csv")) == EXPECTED_MONTHLY


def test_named_layers_are_replaced_and_others_stay(spark, scratch):
    write_golden_landing(spark, f"{scratch}/landing")
    expected = {("raw", "raw_2020"): 3, ("raw", "raw_2021"): 3, ("stage", "daily_totals"): 21, ("mart", "monthly_new"): 4, ("mart", "yearly_new"): 2}
    for run in range(2):
        found = jobs.publish_named_layers(spark, f"{scratch}/landing", f"{scratch}/wh", (2020, 2021))
        assert {(r.table_schema, r.table_name): r.n_rows for r in found.collect()} == expected
        if not run:
            spark.range(3).write.option("path", f"{scratch}/other").saveAsTable("mart.other")
    assert spark.table("mart.other").count() == 3
    assert _monthly(spark.sql("SELECT * FROM mart.monthly_new")) == EXPECTED_MONTHLY
    named = NamedWarehouse(f"{scratch}/wh")
    assert _monthly(jobs.reload_year(spark, f"{scratch}/landing", named, 2021, (2020, 2021))) == EXPECTED_MONTHLY
    assert spark.table("stage.daily_totals").count() == 21
    for table in ("raw.raw_2020", "raw.raw_2021", "stage.daily_totals", "mart.monthly_new", "mart.yearly_new", "mart.other"):
        spark.sql(f"DROP TABLE {table}")


def test_many_different_rows_of_one_series(spark):
    rows = spark.range(100_000).selectExpr(
        "CAST(NULL AS string) province_state", "'Aland' country_region", "'1' lat", "'2' lon", "CAST(id AS string) d_2020_01_01"
    )
    tables = [year_table("raw_2020", rows)]
    assert stage.stage_long_table(tables).count() == 0
    (found,) = stage.conflicting_series(tables).collect()
    assert (found.n_rows, found.n_distinct) == (100_000, 100_000)


def test_conflicting_series_are_found_without_reading_cells(spark, scratch):
    # Made-up rows: North disagrees with itself, South is repeated as it is, one row has no country.
    extra = [("North ", "Bland", None, None, "0", "1", "4", "5"), ROWS_2020[2], ("North", " ", None, None, "1", "1", "1", "1")]
    write_golden_landing(spark, f"{scratch}/landing", extra_2020=extra)
    jobs.build_marts(spark, f"{scratch}/landing", f"{scratch}/wh", years=(2020, 2021))
    wh = Warehouse(f"{scratch}/wh")
    names = wh.read(spark, "quarantine", "conflicting_series/raw_2020").collect()
    assert [(r.country_region, r.province_state) for r in names] == [("Bland", "North")]
    assert wh.read(spark, "quarantine", "conflicting_rows/raw_2020").count() == 2
    assert wh.read(spark, "quarantine", "conflicting_series/raw_2021").count() == 0
    raw = jobs.stored_tables(spark, wh, (2020, 2021))
    left_out = stage.series_left_out(raw, wh.read(spark, "stage", "daily_totals"))
    assert "d_2020" not in left_out._jdf.queryExecution().executedPlan().toString()
    no_days = year_table("raw_2020", raw[0].frame.select("province_state", "country_region", "lat", "lon"))
    assert stage.series_left_out([no_days], wh.read(spark, "stage", "daily_totals")).count() == 0


def test_small_reports_on_awkward_input(spark, scratch):
    junk = year_table("raw_2020", spark.createDataFrame([(None, None, None, None, "0", "1", None, "")], ", ".join(f"{c} string" for c in HEAD_2020)))
    assert quality.blank_day_columns([junk]).count() == 4
    zero = spark.createDataFrame([("Aland", None, 0)], "country_region string, province_state string, cumulative bigint")
    assert approx.heavy_hitter_series(zero).count() == 0
    write_delimited(spark.createDataFrame([(" 812",)], "cell string").coalesce(1), f"{scratch}/text")
    (part,) = [f for f in os.listdir(f"{scratch}/text") if f.endswith(".csv")]
    with open(f"{scratch}/text/{part}") as file:
        assert " 812" in file.read()
    os.makedirs(f"{scratch}/files")
    for name, text in (("empty.csv", ""), ("full.csv", "a")):
        with open(f"{scratch}/files/{name}", "w") as file:
            file.write(text)
    assert {(r.file_name, r.size_bytes) for r in file_manifest(spark, f"{scratch}/files").collect()} == {("empty.csv", 0), ("full.csv", 1)}


def test_reports_quarantine_the_rows_they_count(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "run_folder", lambda spark, name: f"{scratch}/{name}")
    written = Warehouse(f"{scratch}/warehouse")
    junk = jobs.junk_rows_job(spark, f"{data_dir}/sf0.001").collect()
    assert junk
    for row in junk:
        assert written.read(spark, "quarantine", f"junk_rows/{row.source_table}").count() == row.n_rows
    conflicts = jobs.conflicting_series_rows_job(spark, f"{data_dir}/sf0.001").groupBy("source_table").sum("n_rows").collect()
    assert conflicts
    for row in conflicts:
        assert written.read(spark, "quarantine", f"conflicting_rows/{row.source_table}").count() == row[1]
