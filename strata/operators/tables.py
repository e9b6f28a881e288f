"""General table operators: shape, schema, projection, filters, sorts and previews."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.headers import quote


def leading_columns(df: DataFrame, n: int = 10) -> DataFrame:
    """Keep the first ``n`` columns by position (names with any characters allowed)."""
    return df.select([F.col(quote(c)) for c in df.columns[:n]])


def filter_rows(df: DataFrame, equals: Mapping[str, object] | None = None, not_in: Mapping[str, Iterable] | None = None) -> DataFrame:
    """Rows equal to every ``equals`` literal and outside every ``not_in`` list.

    Plain column predicates, so Catalyst pushes them into Parquet and JDBC scans.
    """
    cond: Column = F.lit(True)
    for name, value in (equals or {}).items():
        cond = cond & (F.col(quote(name)) == F.lit(value))
    for name, values in (not_in or {}).items():
        cond = cond & ~F.col(quote(name)).isin(*list(values))
    return df.where(cond)


def sort_rows(df: DataFrame, by: list[str], ascending: bool = True) -> DataFrame:
    """Sort by the given columns (NULL first when ascending, last when descending)."""
    cols = [F.col(quote(c)).asc_nulls_first() if ascending else F.col(quote(c)).desc_nulls_last() for c in by]
    return df.orderBy(*cols)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, unordered: a quick look that reads only as much as it needs."""
    return df.limit(n)


def top_rows(df: DataFrame, order: list[Column], k: int = 20) -> DataFrame:
    """The first ``k`` rows under ``order`` (a per-task top-k and a small merge)."""
    return df.orderBy(*order).limit(k)


def table_shape(df: DataFrame) -> DataFrame:
    """Exact row count and column count of a table, as one row."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def required_columns(spark: SparkSession, path: str) -> set[str]:
    """Columns that a Parquet file declares as never NULL, from its footer (Spark reads every column as nullable)."""
    jvm = spark._jvm
    file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(file, spark._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        fields = reader.getFileMetaData().getSchema().getFields()
        return {field.getName() for field in fields if field.getRepetition().name() == "REQUIRED"}
    finally:
        reader.close()


def describe_schema(
    spark: SparkSession, df: DataFrame, table_name: str | None = None, required: Iterable[str] = ()
) -> DataFrame:
    """Position, name, type and nullability of each column, from the schema; ``required`` ones are not nullable."""
    required = set(required)
    rows = [
        (table_name, i + 1, f.name, f.dataType.simpleString(), f.nullable and f.name not in required)
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )


def position_within(df: DataFrame, group_cols: list[str], order_col: str, name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... within each group in ascending ``order_col`` order (values unique per group).

    A plain window would put a whole group in one task, and one group may
    hold a large share of all rows. Instead the rows are range-partitioned on
    (group, order) so a large group spreads over several tasks; rows are
    numbered within each (task, group) slice, and each slice is shifted by
    the sizes of the same group's slices in earlier tasks. The offsets come
    from one count per (task, group), whose number is bounded by tasks times
    groups, not by rows. The sliced rows are checkpointed (to the shared
    checkpoint folder) so that both uses see the same slice boundaries: range
    boundaries come from a sample and must not be drawn twice.
    """
    keys = [*group_cols, order_col]
    ranged = df.repartitionByRange(*keys).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy("_slice", *group_cols).orderBy(order_col)
    local = ranged.withColumn("_local", F.row_number().over(local_w))
    sizes = ranged.groupBy("_slice", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = [local["_slice"] == offsets["_slice"]] + [local[c].eqNullSafe(offsets[c]) for c in group_cols]
    joined = local.join(offsets, cond)
    return joined.select(
        *[local[c] for c in df.columns], (offsets["_offset"] + local["_local"]).cast("int").alias(name)
    )


def running_sum_before(df: DataFrame, order_col: str, value_col: str, name: str = "sum_before") -> DataFrame:
    """For each row, the sum of ``value_col`` over the rows with a smaller ``order_col`` (values unique).

    Like ``position_within`` but over the whole table: rows are
    range-partitioned on ``order_col`` (NULL first), summed within each task
    slice, and shifted by the totals of the earlier slices. Those totals are
    one row per slice, so broadcasting them is bounded by the task count.
    """
    ranged = df.repartitionByRange(F.col(order_col).asc_nulls_first()).withColumn(
        "_slice", F.spark_partition_id()
    ).checkpoint(eager=True)
    local_w = Window.partitionBy("_slice").orderBy(F.col(order_col).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_local", F.coalesce(F.sum(value_col).over(local_w), F.lit(0)))
    totals = ranged.groupBy("_slice").agg(F.sum(value_col).alias("_n"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = local.join(F.broadcast(offsets), "_slice")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))
