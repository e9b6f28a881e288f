"""Delimited text files: read with inferred or text types, write, and list.

A landed file has a header row and a configurable separator (``;`` for the
yearly tables). Blank fields read as NULL.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited(spark: SparkSession, path: str, sep: str = ",", schema=None) -> DataFrame:
    """Read a headed delimited file, inferring column types unless a schema is given.

    Inference makes one extra pass over the file; pass ``schema`` to skip it on
    large inputs.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_text_table(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read headed delimited files as one table, every column as text and matched by the file's own header.

    ``path`` names a file, a folder of files or a pattern. Files may have their columns in different orders, but need
    the same names. Fails on a name that a header repeats (Spark would rename it) and on files that lack a column.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in sorted(read_headers(spark, path, sep).items()):
        repeated = sorted({h for h in header if header.count(h) > 1})
        if repeated:
            raise ValueError(f"{file}: repeated header names {repeated}")
        groups.setdefault(header, []).append(file)
    if not groups:
        raise ValueError(f"{path}: no file has a header line")
    first, *others = groups
    for header in others:
        if set(header) != set(first):
            raise ValueError(f"{groups[header][0]}: the header differs from that of {groups[first][0]} by {sorted(set(header) ^ set(first))}")
    reader = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).option("enforceSchema", False)
    return reduce(DataFrame.unionByName, [reader.csv(files) for files in groups.values()])


def read_headers(spark: SparkSession, path: str, sep: str = ";") -> dict[str, tuple[str, ...]]:
    """The header line of every file of a landed table, split on the separator.

    One job reads the start of all files; a name and a line for each file reach the caller. Empty files have none.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    heads = lines.where("file_block_start = 0").groupBy("file_path").agg(F.first("value").alias("header"))
    return {unquote(r.file_path): tuple(next(csv.reader([r.header], delimiter=sep), [])) for r in heads.collect()}


def write_delimited(df: DataFrame, path: str, sep: str = ";", mode: str = "overwrite") -> None:
    """Write a DataFrame as a headed delimited text folder; NULL becomes a blank field.

    ``mode="overwrite"`` replaces the folder, so a rerun never doubles rows.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def file_manifest(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """List the files under ``root`` matching ``glob`` with size and modification time.

    Only file metadata is read: the content column of the binary file source
    is pruned, so listing large files costs no data transfer. Empty files, which
    Spark's scan leaves out, are added from its file list, without a time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(root)
    )
    names = [unquote(path) for path in files.inputFiles()]
    names = [path.replace(":///", ":/", 1) for path in names]  # as the path column has local files
    listed = spark.createDataFrame([(path,) for path in names], "path string")
    files = files.select("path", "length", "modificationTime")
    files = files.join(listed, "path", "full").withColumn("length", F.coalesce("length", F.lit(0)))
    return files.select(
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
