"""The generator reshape of STAGE against Spark's own unpivot, as a cross-check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cells import clean_key, parse_count, with_period
from strata.functions.headers import header_date
from strata.operators import stage
from strata.sources.raw import read_year_tables


def _by_unpivot(tables) -> DataFrame:
    """STAGE without conflicts or repeats handling, built with DataFrame.unpivot."""
    parts = []
    for t in tables:
        long = t.frame.unpivot(["province_state", "country_region"], list(t.layout.columns), "hdr", "cell")
        dates = F.create_map(*[x for c in t.layout.columns for x in (F.lit(c), F.lit(header_date(c)))])
        parts.append(
            long.select(
                clean_key("country_region").alias("country_region"),
                clean_key("province_state").alias("province_state"),
                dates[F.col("hdr")].alias("report_date"),
                parse_count("cell").alias("cumulative"),
                F.lit(t.year).alias("year"),
            )
        )
    return reduce(DataFrame.unionByName, parts).where(F.col("country_region").isNotNull())


def test_generator_matches_unpivot(spark, data_dir):
    tables = read_year_tables(spark, f"{data_dir}/sf0.001")
    mine = stage.stage_long_table(tables)
    # Series kept by STAGE (no conflicts) have exactly the unpivot's rows, once.
    kept = mine.select(*stage.SERIES_KEYS, "year").distinct()
    theirs = _by_unpivot(tables).join(kept, [*stage.SERIES_KEYS, "year"], "left_semi").distinct()
    ns = [F.coalesce(F.col(c), F.lit("<null>")).alias(c) if c == "province_state" else F.col(c) for c in mine.columns]
    a, b = mine.select(*ns), theirs.select(*ns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_with_period(spark):
    df = spark.createDataFrame([("2021-02-03",)], "d string").select(F.to_date("d").alias("report_date"))
    row = with_period(df).first()
    assert (row.year, row.month) == (2021, 2)


def test_unpivot_dates_and_load_raw(spark, data_dir):
    from strata.sources.raw import load_raw

    wide = load_raw(spark, f"{data_dir}/sf0.001")
    assert sorted(wide) == [2020, 2021, 2022, 2023]
    long = stage.combine_years(
        [stage.unpivot_dates(df, ["province_state", "country_region"]).withColumn("year", F.lit(y)) for y, df in wide.items()]
    )
    n_days = sum(len([c for c in df.columns if c.startswith("d_")]) * df.count() for df in wide.values())
    assert long.count() == n_days
    assert long.where(F.year("report_date") != F.col("year")).count() == 0
