"""The scheduled run: load the yearly tables that are new or replaced since the last one, and nothing else.

What each finished run loaded is kept in a list of runs next to the layers. A table counts as replaced when its
files do: their names, sizes or times. The list grows only at the end of a run, so a run that stopped is simply done
again: the same tables still count as changed, and loading a year replaces whatever an earlier attempt left of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.operators.calendar import landed_span
from strata.plans.jobs import STAGE_TABLE, _in_parallel, load_year, publish_marts, stored_tables
from strata.sources.delimited import file_manifest
from strata.sources.layers import Warehouse, as_warehouse
from strata.sources.raw import landed_path, read_year_table, year_of

RUNS_TABLE = "loaded_tables"


def landed_versions(spark: SparkSession, landing: str) -> dict[str, int]:
    """A number for each landed yearly table that changes whenever its files do.

    The files are combined where they are listed; one row for each year comes back.
    """
    files = file_manifest(spark, landing, "*")
    source = F.regexp_extract("path", r"/(raw_[0-9]{4})[^/]*(/[^/]*)?$", 1)
    version = F.bit_xor(F.xxhash64("path", "size_bytes", "modified_at")).alias("version")
    found = files.select("*", source.alias("source_table")).where("source_table <> ''").groupBy("source_table").agg(version)
    return {r.source_table: r.version for r in found.collect()}


def loaded_versions(spark: SparkSession, wh: Warehouse) -> dict[str, int]:
    """The version of each yearly table that the layers hold, from the list of finished runs."""
    runs = wh.find(spark, "runs", RUNS_TABLE)
    if runs is None:
        return {}
    latest = runs.groupBy("source_table").agg(F.max_by("version", "finished_at").alias("version"))
    return {r.source_table: r.version for r in latest.collect()}


def refresh_changed_years(
    spark: SparkSession, landing: str, warehouse: str | Warehouse, fmt: str = "parquet", sep: str = ";", **headers
) -> DataFrame:
    """Bring all layers up to date with the landing folder, loading only what changed there.

    Returns for each landed table what happened to it (``new``, ``replaced`` or ``unchanged``) and how many rows STAGE
    has of it now. Other years' STAGE rows are left as they are; the marts are written again when any year changed. A
    year whose table has gone from the folder keeps its rows. Days of another year than the table's are refused.
    """
    wh = as_warehouse(warehouse)
    landed, loaded = landed_versions(spark, landing), loaded_versions(spark, wh)
    actions = {t: "new" if t not in loaded else "replaced" if loaded[t] != v else "unchanged" for t, v in sorted(landed.items())}
    changed = [t for t, action in actions.items() if action != "unchanged"]
    if changed:
        fresh = [read_year_table(spark, landed_path(landing, year_of(t), fmt), t, fmt, sep, **headers) for t in changed]
        _in_parallel(lambda table: load_year(spark, table, wh), fresh)
        stored = stored_tables(spark, wh, sorted({year_of(t) for t in (*landed, *loaded)}))
        wh.publish(quality.validate_day_headers(spark, stored), "quarantine", "header_issues")
        publish_marts(spark, wh, landed_span(stored))
        done = spark.createDataFrame([(t, landed[t]) for t in changed], "source_table string, version long")
        done.withColumn("finished_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(wh.path("runs", RUNS_TABLE))
    report = spark.createDataFrame([(t, a, year_of(t)) for t, a in actions.items()], "source_table string, action string, year int")
    rows = wh.find(spark, "stage", STAGE_TABLE) if actions else None
    if rows is None:
        return report.select("source_table", "action", F.lit(0).cast("long").alias("n_stage_rows"))
    counts = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n_stage_rows"))
    return report.join(counts, "year", "left").select("source_table", "action", F.coalesce("n_stage_rows", F.lit(0)).cast("long").alias("n_stage_rows"))
