"""A small hand-made landing: two yearly tables with every awkward case.

All values are made up for the tests. Aland has a NULL province and is revised
downward twice; North has a blank cell at the year boundary; South stops
after 2020 and Cland starts in 2021. Expected new counts by month:
2020-11: 3, 2020-12: 9, 2021-01: 12, 2021-02: 0.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.sources.raw import YearTable, year_table

HEAD_2020 = ["province_state", "country_region", "lat", "lon", "d_2020_11_30", "d_2020_12_01", "d_2020_12_30", "d_2020_12_31"]
ROWS_2020 = [
    (None, "Aland", "1.0", "2.0", "2", "3", "7", "6"),
    ("North", "Bland", None, None, "0", "1", "4", None),
    ("South", "Bland", None, None, "1", "1", "2", "2"),
]
HEAD_2021 = ["province_state", "country_region", "lat", "lon", "d_2021_01_01", "d_2021_01_31", "d_2021_02_01"]
ROWS_2021 = [
    ("", "Aland ", "1.0", "2.0", "8", "10", "9"),
    ("North", "Bland", None, None, "5", "9", "9"),
    (None, "Cland", None, None, "3", "3", "4"),
]
EXPECTED_MONTHLY = {(2020, 11): 3, (2020, 12): 9, (2021, 1): 12, (2021, 2): 0}


def _frame(spark: SparkSession, head, rows):
    schema = ", ".join(f"{c} string" for c in head)
    return spark.createDataFrame(rows, schema)


def golden_tables(spark: SparkSession, extra_2020=(), extra_2021=()) -> list[YearTable]:
    return [
        year_table("raw_2020", _frame(spark, HEAD_2020, ROWS_2020 + list(extra_2020))),
        year_table("raw_2021", _frame(spark, HEAD_2021, ROWS_2021 + list(extra_2021))),
    ]


def write_golden_landing(spark: SparkSession, folder: str, extra_2020=(), extra_2021=()) -> None:
    for t in golden_tables(spark, extra_2020, extra_2021):
        t.frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{t.source}.parquet")
