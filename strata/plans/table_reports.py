"""Shape, schema and previews of the input tables of a folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cells import parse_count
from strata.functions.headers import quote
from strata.operators import tables

# The tables a landing folder holds: the yearly wide tables, the person rows
# and the catalog relations.
INPUT_TABLES = (
    "raw_2020",
    "raw_2021",
    "raw_2022",
    "raw_2023",
    "user_records",
    "catalog_databases",
    "catalog_schemata",
    "catalog_tables",
    "catalog_columns",
)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_shape(spark: SparkSession, folder: str, names=INPUT_TABLES) -> DataFrame:
    """Exact row and column counts of every input table."""
    shapes = [
        tables.table_shape(_read(spark, folder, n)).select(F.lit(n).alias("table_name"), "n_rows", "n_columns")
        for n in names
    ]
    return reduce(DataFrame.unionByName, shapes)


def describe_schema(spark: SparkSession, folder: str, names=INPUT_TABLES) -> DataFrame:
    """Position, name, type and nullability, as its file declares it, of every column of every input table."""

    def describe(name: str) -> DataFrame:
        df = _read(spark, folder, name)
        files = df.inputFiles()
        return tables.describe_schema(spark, df, name, tables.required_columns(spark, files[0]) if files else ())

    return reduce(DataFrame.unionByName, [describe(n) for n in names])


def raw_preview_top20(spark: SparkSession, folder: str, sort_day: str = "d_2020_01_29", table: str = "raw_2020") -> DataFrame:
    """The first ten columns of a yearly table, ordered by one day's parsed total.

    Rows are ordered by the parsed total (NULL first), then by the shown
    columns as text; the first twenty are returned with their rank. The
    ordering is a per-task top-k, never a full sort.
    """
    df = _read(spark, folder, table)
    shown = df.columns[:10]
    sort_value = parse_count(F.col(quote(sort_day))).alias("sort_value")
    order = [F.col("sort_value").asc_nulls_first()] + [F.col(quote(c)).asc_nulls_first() for c in shown]
    top = tables.top_rows(df.select(sort_value, *[F.col(quote(c)) for c in shown]), order, 20)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sort_value", *[F.col(quote(c)) for c in shown])


# ---------------------------------------------------------------- expected results in SQL

RAW_PREVIEW_TOP20_SQL = r"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sort_value ASC NULLS FIRST,
           province_state COLLATE "C" ASC NULLS FIRST, country_region COLLATE "C" ASC NULLS FIRST,
           lat COLLATE "C" ASC NULLS FIRST, lon COLLATE "C" ASC NULLS FIRST,
           d_2020_01_22 COLLATE "C" ASC NULLS FIRST, d_2020_01_23 COLLATE "C" ASC NULLS FIRST,
           d_2020_01_24 COLLATE "C" ASC NULLS FIRST, d_2020_01_25 COLLATE "C" ASC NULLS FIRST,
           d_2020_01_26 COLLATE "C" ASC NULLS FIRST, d_2020_01_27 COLLATE "C" ASC NULLS FIRST)::INTEGER AS rank,
         sort_value, province_state, country_region, lat, lon,
         d_2020_01_22, d_2020_01_23, d_2020_01_24, d_2020_01_25, d_2020_01_26, d_2020_01_27
  FROM (SELECT *, TRY_CAST(NULLIF(regexp_extract(d_2020_01_29, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS sort_value
        FROM raw_2020)
) WHERE rank <= 20
"""

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*)::BIGINT AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {n}))::INTEGER AS n_columns FROM {n}"
    for n in INPUT_TABLES
)

DESCRIBE_SCHEMA_SQL = """
SELECT table_name, column_index::INTEGER AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type,
       true AS nullable
FROM duckdb_columns()
WHERE table_name IN (""" + ", ".join(f"'{n}'" for n in INPUT_TABLES) + ")"
