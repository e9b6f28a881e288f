"""RAW to STAGE: reshape the yearly wide tables into one long table.

Plan shape, chosen for very large inputs:

1. Each year is projected on its own (no shuffle) into a compact row:
   trimmed keys, the year, a fingerprint of all cells and an array of the day
   cells' counts. The compact row is smaller than the long rows it becomes, since
   long rows repeat the keys once per day, and than the cells' text.
2. The compact rows of all years are aggregated once by series key
   (country, province) into a state of fixed size for each table, merged
   map-side so copies never cross the network. The conflict check, the
   reshape to long rows and the pairing of observations all keep
   that hash partitioning, so the pipeline shuffles the data only once.
3. Day cells become rows through ``posexplode`` of the array of counts; the day's
   date is looked up in a literal array of that table's header dates. One
   generator replaces one projection per day column.
4. Reports on changes pair each observation with the one before it inside the
   series' arrays, before they become rows. So the long rows, many times the
   size of the compact ones, are never sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cells import clean_key, parse_count
from strata.functions.headers import KEY_COLUMNS, date_array_sql, day_layout, quote, text_array_sql
from strata.sources.raw import YearTable

SERIES_KEYS = ("country_region", "province_state")
STAGE_COLUMNS = ("country_region", "province_state", "report_date", "cumulative", "year")


def series_rows(table: YearTable) -> DataFrame:
    """One compact row per landed row of a table, junk rows included.

    Columns: source_table, year, raw_country, raw_province, country_region and
    province_state (trimmed keys, empty as NULL), attrs (every other non-day
    cell as text, lat and lon first), cells (the day cells as stored text,
    in header order), counts (the same cells parsed, NULL where a cell is no count), fingerprint
    (equal for rows of a series that agree in every cell), lat and lon (as stored text, NULL in
    a table without them).
    """
    df = table.frame
    extra = [c for c in table.layout.other if c not in KEY_COLUMNS]
    attr_cols = [c for c in ("lat", "lon") if c in df.columns] + extra
    rows = df.select(
        F.lit(table.source).alias("source_table"),
        F.lit(table.year).cast("int").alias("year"),
        F.col("country_region").alias("raw_country"),
        F.col("province_state").alias("raw_province"),
        clean_key("country_region").alias("country_region"),
        clean_key("province_state").alias("province_state"),
        F.expr(text_array_sql(attr_cols)).alias("attrs"),
        F.expr(text_array_sql(table.layout.columns)).alias("cells"),
        *[(F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")).alias(c) for c in ("lat", "lon")],
    )
    # A step of its own: one expression for both would build the array of cells in code too long to be compiled well.
    return rows.withColumns({"counts": F.transform("cells", parse_count), "fingerprint": row_fingerprint("attrs", "cells")})


def unpivot_dates(df: DataFrame, keys: list[str], value_name: str = "cell") -> DataFrame:
    """Move the ``d_yyyy_MM_dd`` day columns of one wide table into rows.

    One row per input row and day column: the key columns, ``report_date``
    and the cell text. A single generator over an array of the cells and a
    literal array of the header dates replaces one projection per column.
    """
    layout = day_layout(df.columns)
    pairs = F.arrays_zip(
        F.expr(date_array_sql(layout.dates)).alias("report_date"),
        F.expr(text_array_sql(layout.columns)).alias(value_name),
    )
    return df.select(*[F.col(quote(k)) for k in keys], F.inline(pairs))


def combine_years(frames: list[DataFrame]) -> DataFrame:
    """Stack already reshaped years into one table, keeping every row (by column name)."""
    return reduce(DataFrame.unionByName, frames)


def landed_rows(tables: list[YearTable]) -> DataFrame:
    """Compact rows of all tables, junk included, unioned without a shuffle."""
    return combine_years([series_rows(t) for t in tables])


def junk_filter() -> Column:
    """Rows that belong to no series: the country is NULL or only white space."""
    return F.col("country_region").isNull()


def check_days(tables: list[YearTable]) -> None:
    """Fail when two tables hold the same day: their totals for it could not both be kept."""
    seen: dict = {}
    for table in tables:
        for day in table.layout.dates:
            if seen.setdefault(day, table.source) != table.source:
                raise ValueError(f"{day} is a day of both {seen[day]} and {table.source}")


def row_fingerprint(*cells: str) -> Column:
    """Equal for rows whose arrays of text, in the given columns, agree in every place.

    Spark's hash skips NULLs in arrays, so the cells are joined with a mark for NULL to tell where they lie.
    """
    return F.xxhash64(*[F.array_join(c, "\x1f", "\x00") for c in cells])


def _series_state(tables: list[YearTable], with_position: bool = False) -> DataFrame:
    """One row per series: for table number n its columns low_n, high_n, counts_n, rows_n and, if asked for, position_n.

    The only shuffle is an aggregation keyed by series, whose output partitioning later steps reuse. Its state
    has a fixed size however many rows a series has: for each table the smallest and largest row fingerprint (they
    differ if any rows do), one row's counts and a number of rows.
    """
    check_days(tables)
    state = []
    for number, table in enumerate(tables):
        own = F.col("source_table") == table.source
        if with_position:
            state.append(F.first(F.when(own, F.struct("lat", "lon")), ignorenulls=True).alias(f"position_{number}"))
        state += [
            F.min(F.when(own, F.col("fingerprint"))).alias(f"low_{number}"),
            F.max(F.when(own, F.col("fingerprint"))).alias(f"high_{number}"),
            F.first(F.when(own, F.col("counts")), ignorenulls=True).alias(f"counts_{number}"),
            F.count_if(own).alias(f"rows_{number}"),
        ]
    return landed_rows(tables).where(~junk_filter()).groupBy(*SERIES_KEYS).agg(*state)


def series_by_table(tables: list[YearTable], with_position: bool = False) -> DataFrame:
    """One row per series and table: its counts, how many rows it has there, and whether they disagree.

    ``with_position`` adds lat and lon as stored text (of any one row, where rows disagree).
    """
    found = [
        F.struct(
            F.lit(table.year).alias("year"),
            F.lit(table.source).alias("source_table"),
            F.col(f"counts_{number}").alias("counts"),
            (F.col(f"low_{number}") != F.col(f"high_{number}")).alias("conflicting"),
            F.col(f"rows_{number}").alias("n_rows"),
            *[F.col(f"position_{number}.{c}").alias(c) for c in ("lat", "lon") if with_position],
        )
        for number, table in enumerate(tables)
    ]
    per_series = _series_state(tables, with_position)
    return per_series.select(*SERIES_KEYS, F.inline(F.filter(F.array(*found), lambda x: x["n_rows"] > 0)))


def series_histories(tables: list[YearTable]) -> DataFrame:
    """One row per series with an observation: ``days``, its (report_date, cumulative) pairs of all tables in date order.

    These are STAGE's rows with a count. A series holds at most one pair for each day column.
    """
    order = sorted((n for n, t in enumerate(tables) if t.layout.dates), key=lambda n: tables[n].layout.first_day)
    none = F.expr("CAST(array() AS array<struct<report_date: date, cumulative: bigint>>)")
    parts = [none]
    for n in order:
        pairs = F.arrays_zip(F.expr(date_array_sql(tables[n].layout.dates)).alias("report_date"), F.col(f"counts_{n}").alias("cumulative"))
        observed = F.filter(pairs, lambda x: x["cumulative"].isNotNull())
        parts.append(F.when(F.col(f"low_{n}") == F.col(f"high_{n}"), observed).otherwise(none))
    days = F.concat(*parts)
    dates = [day for n in order for day in tables[n].layout.dates]
    if dates != sorted(dates):
        days = F.array_sort(days)
    return _series_state(tables).select(*SERIES_KEYS, days.alias("days")).where(F.size("days") > 0)


def _dates_by_year(tables: list[YearTable]) -> Column:
    """For the row's year, the literal array of that table's day-header dates."""
    branches = " ".join(f"WHEN {t.year} THEN {date_array_sql(t.layout.dates)}" for t in tables)
    return F.expr(f"CASE year {branches} END")


def explode_days(kept: DataFrame, tables: list[YearTable], carry: tuple[str, ...] = ()) -> DataFrame:
    """Turn compact series rows into long STAGE rows: one per row and day column, with the columns in ``carry``."""
    cells = kept.select(*SERIES_KEYS, *carry, "year", F.posexplode("counts").alias("pos", "cumulative"))
    dated = cells.withColumn("report_date", F.element_at(_dates_by_year(tables), F.col("pos") + 1))
    return dated.select(
        *SERIES_KEYS, "report_date", "cumulative", F.year("report_date").alias("year"), *carry
    )


def stage_long_table(tables: list[YearTable]) -> DataFrame:
    """STAGE: every kept series row of every table, one row per day column.

    Keys are trimmed, empty keys are NULL, rows without a country are dropped,
    exact repeats count once, and a series with disagreeing rows in one table
    gets no rows for that year. ``cumulative`` is NULL where the cell is not an
    integer; those rows are kept.
    """
    return explode_days(series_by_table(tables).where(~F.col("conflicting")), tables)


def conflicting_series(tables: list[YearTable]) -> DataFrame:
    """Series with different rows in one table: how many rows, and how many different ones.

    Rows are counted by fingerprint first, so no group holds the rows themselves.
    """
    rows = landed_rows(tables).where(~junk_filter())
    different = rows.groupBy("source_table", *SERIES_KEYS, "fingerprint").agg(F.count(F.lit(1)).alias("n"))
    counts = different.groupBy("source_table", *SERIES_KEYS).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return counts.where(F.col("n_distinct") > 1)


def series_left_out(tables: list[YearTable], staged: DataFrame) -> DataFrame:
    """Series with rows in a table but none in STAGE, which are those whose rows disagree there: source_table and keys.

    STAGE has a row of every other series for each day column, so the tables' keys and one day of each table in STAGE are
    enough: no cell is read. ``staged`` is STAGE as written from these tables.
    """
    found = []
    for t in tables:
        if not t.layout.dates:
            found.append(conflicting_series([t]).select("source_table", *SERIES_KEYS))
            continue
        landed = t.frame.select(F.lit(t.source).alias("source_table"), *[clean_key(k).alias(k) for k in SERIES_KEYS])
        day = F.lit(t.layout.first_day)
        kept = staged.where((F.col("year") == F.year(day)) & (F.col("report_date") == day)).select(*[F.col(k).alias(f"_{k}") for k in SERIES_KEYS])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in SERIES_KEYS]
        found.append(landed.where(~junk_filter()).distinct().join(kept, same[0] & same[1], "left_anti"))
    return combine_years(found)


def recover_conflicting_series(tables: list[YearTable]) -> DataFrame:
    """Day by day, what the rows of each conflicting series agree on.

    One row per series that disagrees within a table and per day column of that table: the smallest and largest count of
    that day, and ``cumulative``, the count if it is the only one. A cell that is no count disagrees with nothing. Only the rows
    of such series are reshaped, and each task reduces them to one pair of counts per series and day first.
    """
    conflicts = conflicting_series(tables).select(F.col("source_table").alias("_t"), *[F.col(k).alias(f"_{k}") for k in SERIES_KEYS])
    rows = landed_rows(tables).where(~junk_filter())
    same = rows["source_table"] == conflicts["_t"]
    for k in SERIES_KEYS:
        same = same & rows[k].eqNullSafe(conflicts[f"_{k}"])
    days = explode_days(rows.join(conflicts, same, "left_semi"), tables)
    found = days.groupBy(*SERIES_KEYS, "report_date").agg(F.min("cumulative").alias("lowest"), F.max("cumulative").alias("highest"))
    return found.withColumn("cumulative", F.when(F.col("lowest") == F.col("highest"), F.col("lowest")))


def junk_rows(tables: list[YearTable]) -> DataFrame:
    """Landed rows without a country, in compact form, with their table."""
    return landed_rows(tables).where(junk_filter())
