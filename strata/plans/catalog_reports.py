"""Catalog reports over a folder holding the server's catalog relations.

The folder holds ``catalog_databases``, ``catalog_schemata``,
``catalog_tables`` and ``catalog_columns`` as Parquet, exported from (or
standing in for) ``pg_database`` and ``information_schema``. For a live
server, read the same relations with ``strata.sources.jdbc.read_catalog``
and call the operators in ``strata.operators.catalog`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import catalog

# The schemas the layer tables must have, in the warehouse database:
# (schema, table, column, data type as the server reports it).
LAYER_SCHEMAS = (
    ("stage", "daily_totals", "country_region", "text"),
    ("stage", "daily_totals", "province_state", "text"),
    ("stage", "daily_totals", "report_date", "date"),
    ("stage", "daily_totals", "cumulative", "bigint"),
    ("stage", "daily_totals", "year", "integer"),
    ("mart", "monthly_new", "year", "integer"),
    ("mart", "monthly_new", "month", "integer"),
    ("mart", "monthly_new", "new_count", "bigint"),
    ("raw", "users", "id", "integer"),
    ("raw", "users", "first_name", "character varying"),
    ("raw", "users", "last_name", "character varying"),
    ("raw", "users", "age", "integer"),
    ("raw", "users", "created_date", "date"),
)
LAYER_DATABASE = "warehouse"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def list_databases(spark: SparkSession, folder: str) -> DataFrame:
    """Databases that are not templates."""
    return catalog.list_databases(_read(spark, folder, "catalog_databases"))


def list_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted user schemas of each database."""
    return catalog.list_schemas(_read(spark, folder, "catalog_schemata"))


def list_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted tables and views of every listed schema."""
    return catalog.list_tables(_read(spark, folder, "catalog_schemata"), _read(spark, folder, "catalog_tables"))


def list_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column definitions of every table."""
    return catalog.list_columns(_read(spark, folder, "catalog_columns"))


def table_column_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, nullable columns and defaulted columns per table."""
    return catalog.table_column_counts(_read(spark, folder, "catalog_tables"), _read(spark, folder, "catalog_columns"))


def tables_without_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Tables and views without any column."""
    return catalog.tables_without_columns(
        _read(spark, folder, "catalog_tables"), _read(spark, folder, "catalog_columns")
    )


def shared_table_names(spark: SparkSession, folder: str) -> DataFrame:
    """Table names used in more than one schema."""
    return catalog.shared_table_names(_read(spark, folder, "catalog_tables"))


def schema_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Relations and columns of every schema."""
    return catalog.schema_summary(
        _read(spark, folder, "catalog_schemata"),
        _read(spark, folder, "catalog_tables"),
        _read(spark, folder, "catalog_columns"),
    )


def column_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Use of each data type across all columns."""
    return catalog.column_type_profile(_read(spark, folder, "catalog_columns"))


def layer_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """The layer tables' catalog columns against the schemas they must have."""
    expected = spark.createDataFrame(
        list(LAYER_SCHEMAS), "table_schema string, table_name string, column_name string, expected_type string"
    )
    return catalog.layer_schema_check(_read(spark, folder, "catalog_columns"), expected, LAYER_DATABASE)


def orphan_catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose parent row is missing."""
    return catalog.orphan_catalog_rows(
        _read(spark, folder, "catalog_databases"),
        _read(spark, folder, "catalog_schemata"),
        _read(spark, folder, "catalog_tables"),
        _read(spark, folder, "catalog_columns"),
    )


# ---------------------------------------------------------------- expected results in SQL
#
# The same reports in DuckDB SQL over the catalog tables registered as views.

LIST_DATABASES_SQL = "SELECT datname FROM catalog_databases WHERE NOT datistemplate"

LIST_SCHEMAS_SQL = """
SELECT catalog_name, schema_name,
       row_number() OVER (PARTITION BY catalog_name ORDER BY schema_name COLLATE "C")::INTEGER AS position
FROM catalog_schemata WHERE schema_name NOT IN ('pg_catalog', 'information_schema')
"""

LIST_TABLES_SQL = """
SELECT t.table_catalog, t.table_schema, t.table_name, t.table_type,
       row_number() OVER (PARTITION BY t.table_catalog, t.table_schema ORDER BY t.table_name COLLATE "C")::INTEGER AS position
FROM catalog_tables t
JOIN catalog_schemata s ON s.catalog_name = t.table_catalog AND s.schema_name = t.table_schema
WHERE s.schema_name NOT IN ('pg_catalog', 'information_schema')
"""

LIST_COLUMNS_SQL = """
SELECT table_catalog, table_schema, table_name, ordinal_position::INTEGER AS ordinal_position, column_name,
       data_type, is_nullable, character_maximum_length::INTEGER AS character_maximum_length, column_default
FROM catalog_columns
"""

TABLE_COLUMN_COUNTS_SQL = """
SELECT t.table_catalog, t.table_schema, t.table_name, t.table_type,
       count(c.column_name)::BIGINT AS n_columns,
       count(c.column_name) FILTER (WHERE c.is_nullable = 'YES')::BIGINT AS n_nullable,
       count(c.column_default)::BIGINT AS n_with_default
FROM catalog_tables t LEFT JOIN catalog_columns c
  ON c.table_catalog = t.table_catalog AND c.table_schema = t.table_schema AND c.table_name = t.table_name
GROUP BY ALL
"""

TABLES_WITHOUT_COLUMNS_SQL = """
SELECT table_catalog, table_schema, table_name, table_type FROM catalog_tables t
WHERE NOT EXISTS (SELECT 1 FROM catalog_columns c WHERE c.table_catalog = t.table_catalog
                  AND c.table_schema = t.table_schema AND c.table_name = t.table_name)
"""

SHARED_TABLE_NAMES_SQL = """
SELECT table_name, count(DISTINCT (table_catalog, table_schema))::BIGINT AS n_schemas,
       count(DISTINCT table_catalog)::BIGINT AS n_databases
FROM catalog_tables GROUP BY table_name HAVING count(DISTINCT (table_catalog, table_schema)) >= 2
"""

SCHEMA_SUMMARY_SQL = """
SELECT s.catalog_name, s.schema_name, s.schema_owner,
       (SELECT count(*) FROM catalog_tables t WHERE t.table_catalog = s.catalog_name
          AND t.table_schema = s.schema_name AND t.table_type = 'BASE TABLE')::BIGINT AS n_tables,
       (SELECT count(*) FROM catalog_tables t WHERE t.table_catalog = s.catalog_name
          AND t.table_schema = s.schema_name AND t.table_type = 'VIEW')::BIGINT AS n_views,
       (SELECT count(*) FROM catalog_tables t WHERE t.table_catalog = s.catalog_name
          AND t.table_schema = s.schema_name AND t.table_type NOT IN ('BASE TABLE', 'VIEW'))::BIGINT AS n_other,
       (SELECT count(*) FROM catalog_columns c WHERE c.table_catalog = s.catalog_name
          AND c.table_schema = s.schema_name)::BIGINT AS n_columns
FROM catalog_schemata s
"""

COLUMN_TYPE_PROFILE_SQL = """
SELECT data_type, count(*)::BIGINT AS n_columns,
       count(*) FILTER (WHERE is_nullable = 'YES')::BIGINT AS n_nullable,
       count(DISTINCT (table_catalog, table_schema, table_name))::BIGINT AS n_tables
FROM catalog_columns GROUP BY data_type
"""

LAYER_SCHEMA_CHECK_SQL = """
WITH expected(table_schema, table_name, column_name, expected_type) AS (VALUES
  ('stage', 'daily_totals', 'country_region', 'text'),
  ('stage', 'daily_totals', 'province_state', 'text'),
  ('stage', 'daily_totals', 'report_date', 'date'),
  ('stage', 'daily_totals', 'cumulative', 'bigint'),
  ('stage', 'daily_totals', 'year', 'integer'),
  ('mart', 'monthly_new', 'year', 'integer'),
  ('mart', 'monthly_new', 'month', 'integer'),
  ('mart', 'monthly_new', 'new_count', 'bigint'),
  ('raw', 'users', 'id', 'integer'),
  ('raw', 'users', 'first_name', 'character varying'),
  ('raw', 'users', 'last_name', 'character varying'),
  ('raw', 'users', 'age', 'integer'),
  ('raw', 'users', 'created_date', 'date')),
actual AS (
  SELECT table_schema, table_name, column_name, data_type AS actual_type FROM catalog_columns
  WHERE table_catalog = 'warehouse'
    AND (table_schema, table_name) IN (SELECT DISTINCT (table_schema, table_name) FROM expected)
)
SELECT coalesce(e.table_schema, a.table_schema) AS table_schema, coalesce(e.table_name, a.table_name) AS table_name,
       coalesce(e.column_name, a.column_name) AS column_name, e.expected_type, a.actual_type,
       CASE WHEN a.actual_type IS NULL THEN 'missing' WHEN e.expected_type IS NULL THEN 'extra'
            WHEN e.expected_type = a.actual_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM expected e FULL OUTER JOIN actual a
  ON a.table_schema = e.table_schema AND a.table_name = e.table_name AND a.column_name = e.column_name
"""

ORPHAN_CATALOG_ROWS_SQL = """
SELECT 'column_table' AS kind, table_catalog AS catalog_name, table_schema AS schema_name, table_name,
       count(*)::BIGINT AS n_rows
FROM catalog_columns c
WHERE NOT EXISTS (SELECT 1 FROM catalog_tables t WHERE t.table_catalog = c.table_catalog
                  AND t.table_schema = c.table_schema AND t.table_name = c.table_name)
GROUP BY ALL
UNION ALL
SELECT 'table_schema', table_catalog, table_schema, NULL, count(*)::BIGINT
FROM catalog_tables t
WHERE NOT EXISTS (SELECT 1 FROM catalog_schemata s WHERE s.catalog_name = t.table_catalog
                  AND s.schema_name = t.table_schema)
GROUP BY ALL
UNION ALL
SELECT 'schema_database', catalog_name, NULL, NULL, count(*)::BIGINT
FROM catalog_schemata s
WHERE NOT EXISTS (SELECT 1 FROM catalog_databases d WHERE d.datname = s.catalog_name)
GROUP BY ALL
"""
