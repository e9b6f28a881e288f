"""Layer storage: RAW, STAGE and MART tables as Parquet folders under a warehouse root, with or without names.

A table lives at ``<root>/<layer>/<name>``. Publishing replaces the table,
so rerunning a job never doubles rows. Of a partitioned table a single named
partition can be replaced instead, which is how a year is reloaded without
touching the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("raw", "stage", "mart", "quarantine", "runs")
SCHEMAS = ("raw", "stage", "mart")  # the layers that can be queried by name

#: How tables with hundreds of text columns are written. Their cells are mostly distinct, so a dictionary for each column
#: saves no space, and building and loading it takes most of the time of a write or a read.
WIDE_TABLE = {"parquet.enable.dictionary": "false", "compression": "zstd"}


@dataclass(frozen=True)
class Warehouse:
    """A root folder holding one subfolder per layer."""

    root: str

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: tuple[str, ...] = (),
        **options: str,
    ) -> str:
        """Write ``df`` as the table ``layer.name``, replacing it. ``options`` are those of Spark's Parquet writer."""
        path = self.path(layer, name)
        writer = df.write.mode("overwrite").options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish_partition(self, df: DataFrame, layer: str, name: str, column: str, value: int) -> str:
        """Replace the partition ``column=value`` of a table by ``df``, also when ``df`` has no rows."""
        path = f"{self.path(layer, name)}/{column}={value}"
        df.where(df[column] == value).drop(column).write.mode("overwrite").parquet(path)
        return path

    def publish_part(self, df: DataFrame, layer: str, name: str, folder: str) -> str:
        """Replace one subfolder of a table by ``df``, also when ``df`` has no rows.

        Of a partitioned table this may be a partition, such as ``year=2020/month=1``, or a folder of another name
        inside one, which readers take as part of that partition.
        """
        path = f"{self.path(layer, name)}/{folder}"
        df.write.mode("overwrite").parquet(path)
        return path

    def find(self, spark: SparkSession, layer: str, name: str) -> DataFrame | None:
        """The table ``layer.name``, or None if there is none; any other error is raised."""
        try:
            return self.read(spark, layer, name)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        """Read the table ``layer.name`` back."""
        return spark.read.parquet(self.path(layer, name))


@dataclass(frozen=True)
class NamedWarehouse(Warehouse):
    """A warehouse whose raw, stage and mart tables can be queried by schema and name.

    The layers are schemas of the session's catalog, created when absent. Their tables lie in the same folders as
    without names, so that a new session without a shared catalog can publish over them. Other tables of the schemas are left
    alone. The quarantine and the list of runs stay folders.
    """

    def publish(self, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = (), **options: str) -> str:
        if layer not in SCHEMAS:
            return super().publish(df, layer, name, partition_by, **options)
        path = self.path(layer, name)
        self._create_schema(df.sparkSession, layer)
        writer = df.write.mode("overwrite").format("parquet").options(**options).option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self._name(layer, name))
        return path

    def publish_partition(self, df: DataFrame, layer: str, name: str, column: str, value: int) -> str:
        path = super().publish_partition(df, layer, name, column, value)
        if layer in SCHEMAS:
            spark, table = df.sparkSession, self._name(layer, name)
            self._create_schema(spark, layer)
            if not spark.catalog.tableExists(table):
                columns = ", ".join(f"`{c}` {kind}" for c, kind in df.dtypes)
                spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{self.path(layer, name)}'")
            spark.catalog.recoverPartitions(table)
            spark.catalog.refreshTable(table)
        return path

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return spark.table(self._name(layer, name)) if layer in SCHEMAS else super().read(spark, layer, name)

    def find(self, spark: SparkSession, layer: str, name: str) -> DataFrame | None:
        if layer in SCHEMAS:
            return self.read(spark, layer, name) if spark.catalog.tableExists(self._name(layer, name)) else None
        return super().find(spark, layer, name)

    def _create_schema(self, spark: SparkSession, layer: str) -> None:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}` LOCATION '{self.root.rstrip('/')}/{layer}'")

    @staticmethod
    def _name(layer: str, name: str) -> str:
        return f"`{layer}`.`{name}`"


def as_warehouse(target: str | Warehouse) -> Warehouse:
    """The warehouse itself, or the one in a folder."""
    return target if isinstance(target, Warehouse) else Warehouse(target)


def published_tables(spark: SparkSession, names: list[tuple[str, str]]) -> DataFrame:
    """table_schema, table_name and n_rows of tables found by schema and name."""
    counts = [
        spark.table(f"`{schema}`.`{table}`").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(schema).alias("table_schema"), F.lit(table).alias("table_name"), "n_rows"
        )
        for schema, table in names
    ]
    return reduce(DataFrame.unionByName, counts)
