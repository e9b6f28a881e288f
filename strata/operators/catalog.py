"""Browsing a database server's catalog: databases, schemas, tables and columns.

The inputs are the server's catalog relations (read over JDBC, or any
DataFrame with the same columns): ``pg_database`` (``datname``,
``datistemplate``), ``information_schema.schemata``, ``.tables`` and
``.columns``. One query covers every database and schema at once instead of
one round trip per schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.tables import position_within

# Schemas the server itself owns, left out of schema listings.
SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")

TABLE_KEY = ("table_catalog", "table_schema", "table_name")


def list_databases(databases: DataFrame) -> DataFrame:
    """Names of the databases that are not templates."""
    return databases.where(~F.col("datistemplate")).select("datname")


def list_schemas(schemata: DataFrame) -> DataFrame:
    """Schema names of each database without the two system schemas, numbered in sorted order."""
    kept = schemata.where(~F.col("schema_name").isin(*SYSTEM_SCHEMAS)).select("catalog_name", "schema_name")
    return position_within(kept, ["catalog_name"], "schema_name")


def list_tables(schemata: DataFrame, tables: DataFrame) -> DataFrame:
    """Tables and views of every listed schema, numbered by name within the schema."""
    listed = list_schemas(schemata).select(
        F.col("catalog_name").alias("table_catalog"), F.col("schema_name").alias("table_schema")
    )
    kept = tables.join(listed, ["table_catalog", "table_schema"], "left_semi").select(*TABLE_KEY, "table_type")
    return position_within(kept, ["table_catalog", "table_schema"], "table_name")


def list_columns(columns: DataFrame) -> DataFrame:
    """Column definitions of every table, identified by table and ordinal position."""
    return columns.select(
        *TABLE_KEY,
        F.col("ordinal_position").cast("int").alias("ordinal_position"),
        "column_name",
        "data_type",
        "is_nullable",
        F.col("character_maximum_length").cast("int").alias("character_maximum_length"),
        "column_default",
    )


def table_columns(columns: DataFrame, schema: str, table: str) -> DataFrame:
    """One table's columns in ordinal order, as the inspection of a single table shows them."""
    return (
        columns.where((F.col("table_schema") == schema) & (F.col("table_name") == table))
        .orderBy("ordinal_position")
        .select("column_name", "data_type", "is_nullable", "character_maximum_length", "column_default")
    )


def _column_counts(columns: DataFrame) -> DataFrame:
    return columns.groupBy(*TABLE_KEY).agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count_if(F.col("is_nullable") == "YES").alias("n_nullable"),
        F.count_if(F.col("column_default").isNotNull()).alias("n_with_default"),
    )


def table_column_counts(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """How many columns each table has, and how many are nullable or have a default."""
    counts = _column_counts(columns)
    return tables.join(counts, list(TABLE_KEY), "left").select(
        *TABLE_KEY,
        "table_type",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_columns", "n_nullable", "n_with_default")],
    )


def tables_without_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Tables and views with no column at all."""
    return tables.join(columns.select(*TABLE_KEY), list(TABLE_KEY), "left_anti").select(*TABLE_KEY, "table_type")


def shared_table_names(tables: DataFrame) -> DataFrame:
    """Table names used in more than one schema, with how many schemas and databases use them."""
    pairs = tables.select("table_name", "table_catalog", "table_schema").distinct()
    per_name = pairs.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_schemas"), F.count_distinct("table_catalog").alias("n_databases")
    )
    return per_name.where(F.col("n_schemas") >= 2)


def schema_summary(schemata: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Tables, views, other relations and columns of every schema, empty schemas included."""
    t = F.col("table_type")
    rel = tables.groupBy(F.col("table_catalog").alias("catalog_name"), F.col("table_schema").alias("schema_name")).agg(
        F.count_if(t == "BASE TABLE").alias("n_tables"),
        F.count_if(t == "VIEW").alias("n_views"),
        F.count_if(~t.isin("BASE TABLE", "VIEW")).alias("n_other"),
    )
    cols = columns.groupBy(
        F.col("table_catalog").alias("catalog_name"), F.col("table_schema").alias("schema_name")
    ).agg(F.count(F.lit(1)).alias("n_columns"))
    keys = ["catalog_name", "schema_name"]
    out = schemata.join(rel, keys, "left").join(cols, keys, "left")
    return out.select(
        *keys,
        "schema_owner",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_tables", "n_views", "n_other", "n_columns")],
    )


def column_type_profile(columns: DataFrame) -> DataFrame:
    """How often each data type is used, how often nullable, and by how many tables.

    Pre-aggregated per (type, table) so that a type used by most columns is
    combined from per-table partials.
    """
    per_table = columns.groupBy("data_type", *TABLE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_nullable") == "YES").alias("nn")
    )
    return per_table.groupBy("data_type").agg(
        F.sum("n").cast("bigint").alias("n_columns"),
        F.sum("nn").cast("bigint").alias("n_nullable"),
        F.count(F.lit(1)).alias("n_tables"),
    )


def layer_schema_check(columns: DataFrame, expected: DataFrame, database: str) -> DataFrame:
    """Compare the layer tables' catalog columns in ``database`` with the expected schemas.

    ``expected`` has table_schema, table_name, column_name and expected_type.
    Status is ``ok``, ``type_mismatch``, ``missing`` or ``extra``.
    """
    keys = ["table_schema", "table_name", "column_name"]
    wanted = expected.select(*keys, "expected_type")
    layer_tables = wanted.select("table_schema", "table_name").distinct()
    actual = (
        columns.where(F.col("table_catalog") == database)
        .join(F.broadcast(layer_tables), ["table_schema", "table_name"], "left_semi")
        .select(*keys, F.col("data_type").alias("actual_type"))
    )
    both = wanted.join(actual, keys, "full_outer")
    status = (
        F.when(F.col("actual_type").isNull(), "missing")
        .when(F.col("expected_type").isNull(), "extra")
        .when(F.col("expected_type") == F.col("actual_type"), "ok")
        .otherwise("type_mismatch")
    )
    return both.select(*keys, "expected_type", "actual_type", status.alias("status"))


def orphan_catalog_rows(databases: DataFrame, schemata: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Catalog rows whose parent is missing, one row per distinct missing parent."""
    col_parents = columns.groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    no_table = col_parents.join(tables.select(*TABLE_KEY), list(TABLE_KEY), "left_anti").select(
        F.lit("column_table").alias("kind"),
        F.col("table_catalog").alias("catalog_name"),
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "n_rows",
    )
    tab_parents = tables.groupBy(
        F.col("table_catalog").alias("catalog_name"), F.col("table_schema").alias("schema_name")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    no_schema = tab_parents.join(
        schemata.select("catalog_name", "schema_name"), ["catalog_name", "schema_name"], "left_anti"
    ).select(F.lit("table_schema").alias("kind"), "catalog_name", "schema_name", F.lit(None).cast("string").alias("table_name"), "n_rows")
    sch_parents = schemata.groupBy("catalog_name").agg(F.count(F.lit(1)).alias("n_rows"))
    no_db = sch_parents.join(
        databases.select(F.col("datname").alias("catalog_name")), ["catalog_name"], "left_anti"
    ).select(
        F.lit("schema_database").alias("kind"),
        "catalog_name",
        F.lit(None).cast("string").alias("schema_name"),
        F.lit(None).cast("string").alias("table_name"),
        "n_rows",
    )
    return no_table.unionByName(no_schema).unionByName(no_db)
