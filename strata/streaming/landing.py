"""Continuous loads: yearly files landing in a folder, and appended person rows.

Yearly files each carry their own day headers, so no single streaming schema
fits them. The stream therefore watches the folder only for *which* files
arrived (Structured Streaming's file source, its checkpoint recording every
file already processed), and each micro-batch reads its new files as whole
tables with their own headers. Every write a micro-batch makes replaces a
year's STAGE partition or a whole derived table, so replaying a batch after
a crash rewrites the same rows: nothing is lost or doubled on restart.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import marts
from strata.operators.series import observations_since, series_increments
from strata.operators.calendar import Span
from strata.plans.jobs import STAGE_TABLE, load_year, publish_marts
from strata.sources.layers import Warehouse
from strata.sources.raw import read_year_table

ALERTS_TABLE = "daily_alerts"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _landed_files(spark: SparkSession, folder: str, glob: str, fmt: str) -> DataFrame:
    """A stream of the paths of newly landed files: the tables matching ``glob``, or the parts of one in a folder."""
    reader = spark.readStream.format(fmt).schema("country_region string")
    if fmt == "csv":
        reader = reader.option("header", True).option("sep", ";")
    return reader.load(f"{folder.rstrip('/')}/{glob}").select(F.col("_metadata.file_path").alias("path"))


def _table_path(file: str) -> str:
    """The landed table that a file is, or is a part of."""
    folder = os.path.dirname(file)
    return folder if re.fullmatch(r"raw_[0-9]{4}", _source_name(folder)) else file


def _source_name(path: str) -> str:
    return os.path.basename(path.rstrip("/")).split(".")[0]


def load_landed_file(spark: SparkSession, path: str, wh: Warehouse, fmt: str = "parquet") -> int:
    """Load one landed yearly file into RAW, its STAGE partition and the quarantine; return its year."""
    table = read_year_table(spark, path, _source_name(path), fmt)
    return load_year(spark, table, wh).year


def daily_alerts(staged: DataFrame, span, min_count: int = 100, factor: float = 2.0) -> DataFrame:
    """Country days whose count is at least ``min_count`` and over ``factor`` times the prior week's mean."""
    daily = marts.daily_new_by_country(series_increments(staged))
    grid = marts.country_daily_grid(daily, span)
    w = Window.partitionBy("country_region").orderBy("report_date").rowsBetween(-7, -1)
    base = grid.select(
        "country_region",
        "report_date",
        "new_count",
        (F.coalesce(F.sum("new_count").over(w), F.lit(0)) / 7.0).cast("double").alias("baseline"),
    )
    return base.where((F.col("new_count") >= min_count) & (F.col("new_count") > factor * F.col("baseline"))).select(
        "country_region", "report_date", "new_count", "baseline", F.year("report_date").cast("int").alias("year")
    )


def start_landing_stream(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    checkpoint: str,
    publish_mart: bool = True,
    publish_alerts: bool = False,
    glob: str = "raw_*",
    fmt: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``landing`` for yearly files and keep STAGE (and the marts, alerts) up to date.

    A year lands as one file or as a folder of part files. Whenever any of it
    is new, the whole year replaces its RAW table and STAGE partition. The monthly
    and yearly marts are then recomputed from all of STAGE, so a late
    earlier year corrects the first changes of the years after it. Alerts
    are recomputed for the landed year and every later one.
    """
    wh = Warehouse(warehouse)

    def process(batch: DataFrame, batch_id: int) -> None:
        paths = sorted({_table_path(r.path) for r in batch.distinct().collect()})
        if not paths:
            return
        landed_years = [load_landed_file(spark, p, wh, fmt) for p in paths]
        span = span_of_stage(wh.read(spark, "stage", STAGE_TABLE))
        if publish_mart:
            publish_marts(spark, wh, span)
        if publish_alerts:
            # Alerts of the first days look back a week.
            week_before = dt.date(min(landed_years), 1, 1) - dt.timedelta(days=7)
            recent = observations_since(wh.read(spark, "stage", STAGE_TABLE), week_before)
            alerts = daily_alerts(recent, span).where(F.col("year") >= min(landed_years)).checkpoint()
            for year in span.years:
                if year >= min(landed_years):
                    wh.publish_partition(alerts, "mart", ALERTS_TABLE, "year", year)

    writer = (
        _landed_files(spark, landing, glob, fmt)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .queryName(f"landing_{os.path.basename(checkpoint.rstrip('/'))}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_user_append_stream(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Load appended person-row files continuously, writing each distinct row exactly once.

    Streaming deduplication over all five columns keeps the rows already
    seen in the state store, which lives in the checkpoint and survives
    restarts; the file sink commits each batch once. The store is RocksDB, which
    keeps that growing set on disk; a session of its own holds this setting.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STORE)
    rows = (
        session.readStream.format("parquet")
        .schema("id bigint, first_name string, last_name string, age int, created_date string")
        .load(landing)
    )
    distinct = rows.dropDuplicates(["id", "first_name", "last_name", "age", "created_date"])
    writer = (
        distinct.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def days_of_stage(staged: DataFrame) -> DataFrame:
    """STAGE's different days and their years: at most a row for each calendar day.

    Spark compiles this into the scan; sets collected over the long rows would take several times as long.
    """
    return staged.select("year", "report_date").distinct()


def span_of_stage(staged: DataFrame) -> Span:
    """The calendar span of the day columns already in STAGE."""
    rows = days_of_stage(staged).collect()
    days = sorted({r.report_date for r in rows})
    months = sorted({(day.year, day.month) for day in days})
    return Span(days[0] if days else None, days[-1] if days else None, tuple(months), tuple(sorted({r.year for r in rows})))
