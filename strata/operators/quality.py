"""Data-quality reports on the landed yearly tables.

Header checks read table metadata only. Cell and row checks run over the
compact per-row form of ``stage.series_rows`` and explode the day cells with
their dates, like STAGE does, without a shuffle before aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cells import clean_key, is_blank, is_count, is_padded_count, parse_count
from strata.functions.headers import KEY_COLUMNS, date_array
from strata.operators.stage import SERIES_KEYS, conflicting_series, junk_filter, landed_rows, series_by_table, series_rows
from strata.sources.raw import YearTable

FEW_SERIES = 100_000  # the keys of so many series take some megabytes

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("n_columns", T.IntegerType()),
        T.StructField("n_day_columns", T.IntegerType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
    ]
)


def raw_file_manifest(spark: SparkSession, tables: list[YearTable]) -> DataFrame:
    """Rows, columns, day columns and first and last day of every yearly table.

    Row counts are one distributed count per table; the header facts come
    from each table's schema.
    """
    headers = spark.createDataFrame(
        [
            (t.source, len(t.frame.columns), len(t.layout.columns), t.layout.first_day, t.layout.last_day)
            for t in tables
        ],
        _MANIFEST_SCHEMA,
    )
    counts = landed_rows(tables).groupBy("source_table").agg(F.count(F.lit(1)).alias("n_rows"))
    return headers.join(counts, "source_table", "left").select(
        "source_table",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "n_columns",
        "n_day_columns",
        "first_day",
        "last_day",
    )


def header_issues(tables: list[YearTable]) -> list[tuple]:
    """Header problems of every table, found from the schemas alone.

    ``not_a_date``: a non-fixed column that is not a ``d_yyyy_MM_dd`` day;
    ``wrong_year``: a day of another year than the table's; ``missing``: a
    calendar day strictly between the first and last day header without a
    column.
    """
    issues = []
    for t in tables:
        for name in t.layout.other:
            if name not in KEY_COLUMNS:
                issues.append((t.source, "not_a_date", name, None))
        for name, day in zip(t.layout.columns, t.layout.dates):
            if day.year != t.year:
                issues.append((t.source, "wrong_year", name, day))
        present = set(t.layout.dates)
        if present:
            day = t.layout.first_day + dt.timedelta(days=1)
            while day < t.layout.last_day:
                if day not in present:
                    issues.append((t.source, "missing", None, day))
                day += dt.timedelta(days=1)
    return issues


def validate_day_headers(spark: SparkSession, tables: list[YearTable]) -> DataFrame:
    """Header problems of every table as a DataFrame (see ``header_issues``)."""
    return spark.createDataFrame(
        header_issues(tables), "source_table string, issue string, header string, report_date date"
    )


def _cells_with_dates(tables: list[YearTable], keep_junk: bool = False) -> DataFrame:
    """One row per landed row and day column: keys, source_table, report_date, cell text."""
    parts = []
    for t in tables:
        rows = series_rows(t)
        if not keep_junk:
            rows = rows.where(~junk_filter())
        dates = date_array(t.layout.dates)
        parts.append(
            rows.select(
                "source_table",
                *SERIES_KEYS,
                F.inline(F.arrays_zip(dates.alias("report_date"), F.col("cells").alias("cell"))),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bad_cell_report(tables: list[YearTable]) -> DataFrame:
    """Blank, padded and unparseable day cells per table, over non-junk rows as stored."""
    cells = _cells_with_dates(tables)
    c = F.col("cell")
    # One class per cell; the common case (a count) is tested first, so most
    # cells need one pattern match and padded counts a second.
    kind = (
        F.when(is_count(c), F.when(is_padded_count(c), F.lit("padded")).otherwise(F.lit("count")))
        .when(is_blank(c), F.lit("blank"))
        .otherwise(F.lit("unparseable"))
    )
    classed = cells.select("source_table", kind.alias("kind"))
    counts = classed.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.col("kind") == "blank").alias("n_blank"),
        F.count_if(F.col("kind") == "padded").alias("n_padded"),
        F.count_if(F.col("kind") == "unparseable").alias("n_unparseable"),
    )
    # A table without non-junk rows still gets its row of zeros; the names come from the table list.
    names = counts.sparkSession.createDataFrame([(t.source,) for t in tables], "source_table string")
    return F.broadcast(names).join(counts, "source_table", "left").select(
        "source_table", *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("n_cells", "n_blank", "n_padded", "n_unparseable")]
    )


def unparseable_cells(tables: list[YearTable]) -> DataFrame:
    """Every distinct non-blank day cell that is not a count, with its series and day."""
    cells = _cells_with_dates(tables)
    c = F.col("cell")
    bad = cells.where(~is_blank(c) & ~is_count(c))
    return bad.select("source_table", *SERIES_KEYS, "report_date", c.alias("raw_text")).distinct()


def blank_day_columns(tables: list[YearTable]) -> DataFrame:
    """Day columns in which no non-junk row has a cell that parses as a count."""
    days = [(t.source, day) for t in tables for day in t.layout.dates]
    headers = tables[0].frame.sparkSession.createDataFrame(days, "source_table string, report_date date")
    valued = _cells_with_dates(tables).where(parse_count("cell").isNotNull()).select("source_table", "report_date").distinct()
    return headers.join(valued, ["source_table", "report_date"], "left_anti")


def junk_row_counts(tables: list[YearTable]) -> DataFrame:
    """Tables with rows whose country is missing, and how many such rows they have."""
    return (
        landed_rows(tables)
        .where(junk_filter())
        .groupBy("source_table")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def account_for_raw_rows(tables: list[YearTable]) -> DataFrame:
    """For every table, what became of its rows on their way to STAGE.

    n_rows is the sum of n_junk (no country), n_conflicting (of series that disagree, copies included), n_kept (series
    that reach STAGE) and n_repeated (their further copies). n_stage_rows are the table's rows in STAGE, n_observations
    those with a count. A table without rows gives zeros.
    """
    kept = ~F.col("conflicting")
    width = F.expr("CASE source_table " + " ".join(f"WHEN '{t.source}' THEN {len(t.layout.columns)}L" for t in tables) + " END")
    counts = series_by_table(tables).groupBy("source_table").agg(
        F.sum(F.when(~kept, F.col("n_rows"))).alias("n_conflicting"),
        F.sum(F.when(kept, F.col("n_rows") - 1)).alias("n_repeated"),
        F.count_if(kept).alias("n_kept"),
        F.sum(F.when(kept, F.size(F.filter("counts", lambda c: c.isNotNull())))).alias("n_observations"),
    )
    junk = junk_row_counts(tables).withColumnRenamed("n_rows", "n_junk")
    names = counts.sparkSession.createDataFrame([(t.source,) for t in tables], "source_table string")
    found = names.join(counts, "source_table", "left").join(junk, "source_table", "left").fillna(0)
    return found.select(
        "source_table",
        (F.col("n_junk") + F.col("n_conflicting") + F.col("n_repeated") + F.col("n_kept")).alias("n_rows"),
        "n_junk", "n_conflicting", "n_repeated", "n_kept",
        (F.col("n_kept") * width).alias("n_stage_rows"),
        "n_observations",
    )


def junk_rows_as_landed(tables: list[YearTable]) -> list[tuple[str, DataFrame]]:
    """Each table's junk rows, unchanged and tagged with source_table, for quarantine."""
    out = []
    for t in tables:
        df = t.frame
        out.append((t.source, df.where(clean_key("country_region").isNull()).withColumn("source_table", F.lit(t.source))))
    return out


def conflicting_series_rows(tables: list[YearTable]) -> DataFrame:
    """Series with at least two different rows in one table (which STAGE leaves out)."""
    return conflicting_series(tables).select("source_table", *SERIES_KEYS, "n_rows", "n_distinct")


def conflicting_rows_as_landed(tables: list[YearTable], conflicts: DataFrame) -> list[tuple[str, DataFrame]]:
    """Each table's rows of the series in ``conflicts``, unchanged, copies included, and tagged with source_table.

    Spark judges the list of series by the size of the tables it comes from. Over large tables it would shuffle and sort every
    wide row to join the list, so up to FEW_SERIES are sent to the tasks instead. ``conflicts`` is read more than once.
    """
    few = conflicts.count() <= FEW_SERIES
    out = []
    for t in tables:
        bad = conflicts.where(F.col("source_table") == t.source).select(*[F.col(k).alias(f"_{k}") for k in SERIES_KEYS])
        bad = F.broadcast(bad) if few else bad
        same = [clean_key(t.frame[k]).eqNullSafe(bad[f"_{k}"]) for k in SERIES_KEYS]
        out.append((t.source, t.frame.join(bad, same[0] & same[1], "left_semi").withColumn("source_table", F.lit(t.source))))
    return out


def key_whitespace_variants(tables: list[YearTable]) -> DataFrame:
    """Raw key spellings that trimming changes, with the keys they become."""
    rows = landed_rows(tables).where(~junk_filter())
    changed = (
        (F.col("raw_country") != F.col("country_region"))
        | F.col("raw_province").isNotNull() & F.col("province_state").isNull()
        | (F.col("raw_province") != F.col("province_state"))
    )
    return (
        rows.where(changed)
        .select("source_table", "raw_country", "raw_province", *SERIES_KEYS)
        .distinct()
    )


def series_count_by_country_year(tables: list[YearTable]) -> DataFrame:
    """Rows, distinct series and kept series per country in each yearly table."""
    return series_by_table(tables).groupBy("country_region", "year").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_series"),
        F.count_if(~F.col("conflicting")).alias("n_kept"),
    )
