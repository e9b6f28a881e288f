"""General table operators, including numbering within a group far larger than a task."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.operators import tables


def test_position_within_a_hot_group(spark):
    hot = spark.range(6000).select(F.lit("big").alias("g"), F.format_string("n%05d", "id").alias("name"))
    small = spark.range(30).select(F.format_string("g%02d", F.col("id") % 7).alias("g"), F.format_string("m%03d", "id").alias("name"))
    df = hot.unionByName(small).repartition(5)
    out = tables.position_within(df, ["g"], "name").toPandas()
    assert len(out) == 6030
    for _, grp in out.groupby("g"):
        grp = grp.sort_values("name")
        assert grp["position"].tolist() == list(range(1, len(grp) + 1))


def test_projection_filters_sorts_and_shape(spark):
    df = spark.createDataFrame(
        [(3, "c", "x"), (1, "a", "y"), (None, "b", "x"), (2, "d", "z")], "n int, s string, `odd name` string"
    )
    assert tables.leading_columns(df, 2).columns == ["n", "s"]
    kept = tables.filter_rows(df, equals={"odd name": "x"}, not_in={"s": ["c"]}).collect()
    assert [r.s for r in kept] == ["b"]
    assert [r.n for r in tables.sort_rows(df, ["n"]).collect()] == [None, 1, 2, 3]
    assert [r.n for r in tables.top_rows(df, [F.col("n").desc_nulls_last()], 2).collect()] == [3, 2]
    assert tables.table_shape(df).first().asDict() == {"n_rows": 4, "n_columns": 3}
    assert tables.preview(df, 2).count() == 2


def test_running_sum_before_across_slices(spark):
    df = spark.range(5000).select((F.col("id") * 3).alias("k"), (F.col("id") % 7).alias("w"))
    df = df.unionByName(spark.createDataFrame([(None, 5)], "k bigint, w bigint")).repartition(6)
    out = tables.running_sum_before(df, "k", "w", "before").toPandas()
    out = out.sort_values("k", na_position="first")
    expected = out["w"].cumsum() - out["w"]
    assert out["before"].tolist() == expected.tolist()


def test_required_columns_come_from_the_file(spark, scratch):
    schema = pa.schema([pa.field("id", pa.int64(), nullable=False), pa.field("name", pa.string())])
    pq.write_table(pa.table({"id": [1], "name": ["a"]}, schema=schema), f"{scratch}/a table.parquet")
    df = spark.read.parquet(f"{scratch}/a table.parquet")
    required = tables.required_columns(spark, df.inputFiles()[0])
    assert [r.nullable for r in tables.describe_schema(spark, df, "t", required).collect()] == [False, True]
