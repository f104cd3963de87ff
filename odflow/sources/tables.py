"""Batch readers for the input tables, always with an explicit schema.

The storage format and options are parameters: Parquet by default, but any
Spark data source (ORC, CSV, JSON, a table connector supplied by the deployer)
can be named, and ``table`` stands for a table or view of the session's catalog. Column pruning and filter pushdown reach the scan because the
readers only declare the schema; callers select what they need.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from odflow import schemas


def _files_by_header(spark: SparkSession, path: str, options: dict[str, str]) -> list[list[str]]:
    """The text files under ``path``, those with the same first line together."""
    lines = spark.read.options(**options).text(path).where("value <> ''")
    lines = lines.select("value", F.monotonically_increasing_id().alias("place"), F.col("_metadata.file_path").alias("file"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    found = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header")
    return [[unquote(file) for file in row["files"]] for row in found.collect()]


def _read_by_header(spark: SparkSession, path: str, schema: StructType, options: dict[str, str]) -> DataFrame:
    """Delimited files whose columns are found by the names in each file's own header."""
    reader = lambda: spark.read.format("csv").options(**options)
    parts = []
    for files in _files_by_header(spark, path, options):
        header = reader().load(files[0]).columns
        types = {f.name.lower(): f.dataType for f in schema.fields}
        in_file = StructType([StructField(name, types.get(name.lower(), StringType())) for name in header])
        rows = reader().schema(in_file).option("enforceSchema", "false").load(files)
        there = {name.lower(): name for name in header}
        parts.append(rows.select(*[
            (F.col(f"`{there[f.name.lower()]}`") if f.name.lower() in there else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` in format ``fmt`` with ``schema``.

    With format ``table``, ``path`` names a catalog table, whose own column
    types are kept. CSV files with a header are read by column name: each file's
    columns may come in any order, others are ignored and missing ones are
    NULL. One pass over the files finds their headers first.
    """
    options = options or {}
    if fmt == "table":
        return spark.read.options(**options).table(path)
    named = {k.lower(): str(v).lower() for k, v in options.items()}
    if fmt.lower() == "csv" and named.get("header") == "true":
        return _read_by_header(spark, path, schema, options)
    return spark.read.format(fmt).options(**options).schema(schema).load(path)


def read_hires(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Hire rows: ids, times and station ids of each hire as loaded."""
    return read_table(spark, path, schemas.HIRES, fmt, options)


def read_stations(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Station records with their coordinates."""
    return read_table(spark, path, schemas.STATIONS, fmt, options)


def read_export_lines(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Lines of exported hire files, each holding one raw JSON record."""
    return read_table(spark, path, schemas.EXPORT_LINES, fmt, options)


def read_station_feed(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Station status snapshots with every field as text."""
    return read_table(spark, path, schemas.STATION_FEED, fmt, options)


def read_point_pairs(spark: SparkSession, path: str, fmt: str = "parquet", options=None) -> DataFrame:
    """Pairs of points to measure."""
    return read_table(spark, path, schemas.POINT_PAIRS, fmt, options)
