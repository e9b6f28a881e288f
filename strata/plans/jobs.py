"""Jobs: the layered RAW -> STAGE -> MART build, single-year reloads and exports.

Every job takes its landing folder and its warehouse root as arguments. Each
layer is written once and read back by the next step, which both publishes
it and cuts the lineage, so a lost executor only recomputes the current step.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.headers import KEY_COLUMNS, quote
from strata.operators import marts, quality, stage, users
from strata.operators.calendar import landed_span
from strata.plans.landing import Landing
from strata.plans.user_reports import read_users
from strata.session import run_folder
from strata.sources.delimited import write_delimited
from strata.sources.layers import WIDE_TABLE, NamedWarehouse, Warehouse, as_warehouse, published_tables
from strata.sources.raw import DEFAULT_YEARS, YearTable, landed_path, read_year_table, read_year_tables, year_table

STAGE_TABLE = "daily_totals"
MONTHLY_TABLE = "monthly_new"
YEARLY_TABLE = "yearly_new"
MONTH_ENDS_TABLE = "series_month_ends"  # kept by deliveries of single days; empty once STAGE changed in another way
STAGE_SCHEMA = "country_region string, province_state string, report_date date, cumulative bigint, year int"
WHOLE_TABLE = "whole table"  # the delivery that a conflict was found in, when it wasn't one of single days


def raw_table_name(year: int) -> str:
    return f"raw_{year}"


def _in_parallel(fn, items) -> list:
    """Run independent Spark writes as concurrent jobs (one per item; items are years, a handful)."""
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(fn, items))


def land_raw(spark: SparkSession, tables: list[YearTable], wh: Warehouse) -> list[YearTable]:
    """Write each yearly table unchanged into RAW, tagged with source_file, and read it back.

    The years are independent, so their writes run as concurrent Spark jobs.
    """

    def land(t: YearTable) -> YearTable:
        wh.publish(t.frame.withColumn("source_file", F.lit(t.source)), "raw", t.source, **WIDE_TABLE)
        return year_table(t.source, wh.read(spark, "raw", t.source).drop("source_file"))

    return _in_parallel(land, tables)


def quarantine(spark: SparkSession, tables: list[YearTable], wh: Warehouse) -> None:
    """Write each table's junk rows and rows of conflicting series, unchanged, and which series those are.

    STAGE must hold the tables already: conflicting series are those that it leaves out. Their list is what later
    deliveries of single days are merged by; rows that earlier deliveries held back are replaced with none.
    """
    conflicts = stage.series_left_out(tables, wh.read(spark, "stage", STAGE_TABLE)).checkpoint()
    names = conflicts.select("source_table", F.lit(WHOLE_TABLE).alias("delivery"), *stage.SERIES_KEYS)
    held = spark.createDataFrame([], STAGE_SCHEMA).limit(0)
    writes = [(f"junk_rows/{source}", rows) for source, rows in quality.junk_rows_as_landed(tables)]
    writes += [(f"conflicting_rows/{source}", rows) for source, rows in quality.conflicting_rows_as_landed(tables, conflicts)]
    writes += [(f"conflicting_series/{t.source}", names.where(F.col("source_table") == t.source).drop("source_table")) for t in tables]
    writes += [(f"held_days/{t.source}", held) for t in tables]
    _in_parallel(lambda item: wh.publish(item[1], "quarantine", item[0], **WIDE_TABLE), writes)


def stored_tables(spark: SparkSession, wh: Warehouse, years) -> list[YearTable]:
    """The yearly tables as RAW holds them."""
    return [year_table(name, wh.read(spark, "raw", name).drop("source_file")) for name in map(raw_table_name, years)]


def load_year(spark: SparkSession, table: YearTable, wh: Warehouse) -> YearTable:
    """Replace one year in RAW, in STAGE and in the quarantine, whatever it held before."""
    other = sorted({day.year for day in table.layout.dates} - {table.year})
    if other:
        raise ValueError(f"{table.source} has days of {other}: build all years together")
    (raw,) = land_raw(spark, [table], wh)
    wh.publish_partition(stage.stage_long_table([raw]), "stage", STAGE_TABLE, "year", raw.year)
    quarantine(spark, [raw], wh)
    return raw


def publish_stage(tables: list[YearTable], wh: Warehouse) -> None:
    """Replace STAGE by the rows of the given tables, partitioned by year.

    Each table is written as its year's partition on its own. One write of all years would have to sort the long
    rows by year first. Only where a table also has days of another year can't the years be told apart before.
    """
    if any(day.year != t.year for t in tables for day in t.layout.dates) or len({t.year for t in tables}) < len(tables):
        wh.publish(stage.stage_long_table(tables), "stage", STAGE_TABLE, partition_by=("year",))
        return
    rows = {t.year: stage.stage_long_table([t]) for t in tables}
    wh.publish(rows[tables[0].year].limit(0), "stage", STAGE_TABLE, partition_by=("year",))
    _in_parallel(lambda year: wh.publish_partition(rows[year], "stage", STAGE_TABLE, "year", year), list(rows))


def publish_marts(spark: SparkSession, wh: Warehouse, span) -> DataFrame:
    """Recompute the monthly and yearly marts from all of STAGE and publish them."""
    staged = wh.read(spark, "stage", STAGE_TABLE)
    if wh.find(spark, "runs", MONTH_ENDS_TABLE) is not None:
        wh.publish(staged.limit(0), "runs", MONTH_ENDS_TABLE)
    changes = marts.month_end_changes(staged)
    monthly = marts.monthly_new_counts(changes, span)
    wh.publish(monthly.coalesce(1), "mart", MONTHLY_TABLE)
    published = wh.read(spark, "mart", MONTHLY_TABLE)
    yearly = marts.yearly_new_counts(published)
    wh.publish(yearly.coalesce(1), "mart", YEARLY_TABLE)
    return published.select("year", "month", "new_count")


def build_marts(
    spark: SparkSession,
    landing: str,
    warehouse: str | Warehouse,
    years=DEFAULT_YEARS,
    fmt: str = "parquet",
    sep: str = ";",
    **headers,
) -> DataFrame:
    """The whole layered job; returns the published monthly mart.

    1. Read every year with its own header (missing years fail the job).
    2. RAW: each year unchanged plus source_file, one table per year.
    3. STAGE: one long table partitioned by year.
    4. Quarantine junk rows, conflicting series rows and header issues.
    5. MART: monthly and yearly new counts from all of STAGE.
    Every write replaces its table, so a rerun gives the same layers. Other header styles
    are read with the header options of ``read_year_table``.
    """
    wh = as_warehouse(warehouse)
    tables = read_year_tables(spark, landing, years, fmt, sep, **headers)
    raw = land_raw(spark, tables, wh)
    stage.check_days(raw)
    publish_stage(raw, wh)
    quarantine(spark, raw, wh)
    wh.publish(quality.validate_day_headers(spark, raw), "quarantine", "header_issues")
    return publish_marts(spark, wh, landed_span(raw))


def reload_year(
    spark: SparkSession,
    landing: str,
    warehouse: str | Warehouse,
    year: int,
    years=DEFAULT_YEARS,
    fmt: str = "parquet",
    sep: str = ";",
    **headers,
) -> DataFrame:
    """Reload one year into RAW and STAGE and bring the marts up to date.

    Only that year's RAW table, quarantine and STAGE partition are replaced, the
    partition also when no row is left; the header issues and the marts are recomputed from
    all of STAGE, since a reload can change the next year's first changes.
    Running it again, or after a failed run, gives the same layers.
    """
    wh = as_warehouse(warehouse)
    fresh = read_year_table(spark, landed_path(landing, year, fmt), raw_table_name(year), fmt, sep, **headers)
    raw = load_year(spark, fresh, wh)
    layouts = [raw] + stored_tables(spark, wh, [y for y in years if y != year])
    wh.publish(quality.validate_day_headers(spark, layouts), "quarantine", "header_issues")
    return publish_marts(spark, wh, landed_span(layouts))


def publish_named_layers(spark: SparkSession, landing: str, root: str, years=DEFAULT_YEARS, **options) -> DataFrame:
    """``build_marts`` into tables of the schemas raw, stage and mart; returns how many rows each has.

    ``options`` are those of ``build_marts``; the tables' files lie under ``root``.
    """
    build_marts(spark, landing, NamedWarehouse(root), years, **options)
    names = [("raw", raw_table_name(y)) for y in years]
    return published_tables(spark, [*names, ("stage", STAGE_TABLE), ("mart", MONTHLY_TABLE), ("mart", YEARLY_TABLE)])


def load_raw_layer(
    spark: SparkSession,
    landing: str,
    warehouse: str | Warehouse,
    years=DEFAULT_YEARS,
    fmt: str = "parquet",
    sep: str = ";",
    **headers,
) -> DataFrame:
    """Land every yearly table in RAW and return all RAW rows read back.

    The fixed columns and source_file come first; each year's own day
    columns follow, NULL on the rows of other years.
    """
    wh = as_warehouse(warehouse)
    tables = read_year_tables(spark, landing, years, fmt, sep, **headers)
    land_raw(spark, tables, wh)
    back = [wh.read(spark, "raw", t.source) for t in tables]
    fixed = list(KEY_COLUMNS) + ["source_file"]
    days = [c for df in back for c in df.columns if c not in fixed]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), back)
    return merged.select(*[F.col(quote(c)) for c in fixed + days])


def export_mart_delimited(mart: DataFrame, folder: str, sep: str = ";") -> None:
    """Write a mart as one ``sep``-separated text file with a header, replacing the folder."""
    write_delimited(mart.coalesce(1), folder, sep=sep, mode="overwrite")


def read_mart_delimited(spark: SparkSession, folder: str, sep: str = ";") -> DataFrame:
    """Read an exported monthly mart back with its column types."""
    return spark.read.option("header", True).option("sep", sep).schema(
        "year int, month int, new_count bigint"
    ).csv(folder)


# ---------------------------------------------------------------- registered forms


def build_marts_job(spark: SparkSession, landing: str) -> DataFrame:
    """``build_marts`` into a fresh warehouse under the shared checkpoint folder."""
    return build_marts(spark, landing, run_folder(spark, "warehouse"))


def publish_named_layers_job(spark: SparkSession, landing: str) -> DataFrame:
    """``publish_named_layers`` with a fresh folder under the shared checkpoint folder."""
    return publish_named_layers(spark, landing, run_folder(spark, "warehouse"))


def stage_long_table_job(spark: SparkSession, landing: str) -> DataFrame:
    """STAGE written by year, next to the quarantined junk and conflicting rows, and read back."""
    wh = Warehouse(run_folder(spark, "warehouse"))
    tables = read_year_tables(spark, landing)
    publish_stage(tables, wh)
    quarantine(spark, tables, wh)
    return wh.read(spark, "stage", STAGE_TABLE).select(*stage.STAGE_COLUMNS)


def junk_rows_job(spark: SparkSession, landing: str) -> DataFrame:
    """Quarantine the rows without a country as landed; return their number per table."""
    wh = Warehouse(run_folder(spark, "warehouse"))
    tables = read_year_tables(spark, landing)
    _in_parallel(lambda item: wh.publish(item[1], "quarantine", f"junk_rows/{item[0]}"), quality.junk_rows_as_landed(tables))
    return quality.junk_row_counts(tables)


def conflicting_series_rows_job(spark: SparkSession, landing: str) -> DataFrame:
    """Quarantine the rows of conflicting series as landed; return those series with their row counts."""
    wh = Warehouse(run_folder(spark, "warehouse"))
    tables = read_year_tables(spark, landing)
    conflicts = quality.conflicting_series_rows(tables).checkpoint()
    rows = quality.conflicting_rows_as_landed(tables, conflicts)
    _in_parallel(lambda item: wh.publish(item[1], "quarantine", f"conflicting_rows/{item[0]}"), rows)
    return conflicts


def validate_day_headers_job(spark: SparkSession, landing: str) -> DataFrame:
    """Write the header issues of all yearly tables next to RAW and return them."""
    wh = Warehouse(run_folder(spark, "warehouse"))
    wh.publish(quality.validate_day_headers(spark, read_year_tables(spark, landing)), "quarantine", "header_issues")
    return wh.read(spark, "quarantine", "header_issues")


def unparsed_created_dates_job(spark: SparkSession, landing: str) -> DataFrame:
    """Quarantine the person rows whose date text is not a date; return their number per id and text."""
    wh = Warehouse(run_folder(spark, "warehouse"))
    wh.publish(users.unparsed_date_rows(read_users(spark, landing)), "quarantine", "unparsed_created_dates")
    return users.unparsed_created_dates(wh.read(spark, "quarantine", "unparsed_created_dates"))


def load_raw_layer_job(spark: SparkSession, landing: str) -> DataFrame:
    """``load_raw_layer`` into a fresh warehouse under the shared checkpoint folder."""
    return load_raw_layer(spark, landing, run_folder(spark, "warehouse"))


def export_mart_delimited_job(spark: SparkSession, landing: str) -> DataFrame:
    """Export the monthly mart as ``;`` text and return it read back."""
    folder = run_folder(spark, "mart-export")
    export_mart_delimited(Landing(spark, landing).monthly, folder)
    return read_mart_delimited(spark, folder)

