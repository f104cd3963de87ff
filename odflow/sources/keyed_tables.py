"""Tables that take corrections: loads may overlap, repeat and arrive in any order.

A table is divided into parts, such as days or ranges of ids. A run writes
complete new parts for those that its load changes, into a folder of its own,
``run=<number>``, and never touches what earlier runs wrote. A reader takes each
part from the newest run that has it. So the other parts are neither read nor
written again, a run that dies halfway can simply be repeated, and readers are
not disturbed. One run at a time may write to a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from odflow.workspace import staged

IDS_PER_PART = 10_000_000


def id_part(key: str) -> Column:
    """The part of a row in a table divided by ranges of ids."""
    return F.floor(F.col(key) / IDS_PER_PART).cast("long")


def _all_runs(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Rows of every run with the column ``run``; none if there is no table yet."""
    schema = StructType([*schema.fields, StructField("run", IntegerType())])
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_rows(spark: SparkSession, folder: str, schema: StructType, part: str) -> DataFrame:
    """The table as it stands, with its columns in the order of ``schema``, which includes ``part``."""
    rows = _all_runs(spark, folder, schema)
    newest = rows.groupBy(part).agg(F.max("run").alias("run"))
    return rows.join(newest, [part, "run"]).select(schema.names)


def write_parts(rows: DataFrame, folder: str, part: str, tasks: int | None = None) -> None:
    """Write complete new parts as the newest run of the table in ``folder``.

    A small part becomes one file. Spark divides a large one among several
    tasks, so that none has to sort more than a bounded share of it. Many small
    parts are written faster by a given number of ``tasks``, each part by one.
    """
    last = _all_runs(rows.sparkSession, folder, StructType()).agg(F.max("run")).first()[0]
    dealt = rows.repartition(tasks, part) if tasks else rows.hint("rebalance", part)
    dealt.write.partitionBy(part).parquet(f"{folder}/run={(last or 0) + 1}")


@dataclass
class Changes:
    """What a load changes in a table with one row per key."""

    rows: DataFrame  # each key of the changed parts: its row, ``changed``, and ``before``, the row it replaces
    parts: list  # values of the changed parts

    def written(self, folder: str, schema: StructType, part: str) -> None:
        if self.parts:
            write_parts(self.rows.select(schema.names), folder, part)


def changes(load: DataFrame, folder: str, schema: StructType, key: str, order: list[str], part: str = "part") -> Changes:
    """Compare the rows of ``load`` with the table in ``folder``, which holds one row per ``key``.

    Of all rows with the same key, the one with the greatest ``order`` counts,
    null below every value; equal rows change nothing. Rows without a key are
    left out. ``schema`` has the columns of the table, among them ``part``.
    """
    spark = load.sparkSession
    load = load.where(F.col(key).isNotNull()).select(schema.names)
    touched = [r[0] for r in load.select(part).distinct().collect()]
    known = current_rows(spark, folder, schema, part).where(F.col(part).isin(touched))
    others = [c for c in schema.names if c not in (*order, key, part)]
    row = F.struct(*order, *others)
    both = load.select(key, part, row.alias("row"), F.lit(False).alias("old")).unionByName(
        known.select(key, part, row.alias("row"), F.lit(True).alias("old"))
    )
    latest = both.groupBy(key, part).agg(F.max("row").alias("row"), F.max(F.when(F.col("old"), F.col("row"))).alias("before"))
    latest = latest.select(key, part, "row.*", "before", (~F.col("row").eqNullSafe(F.col("before"))).alias("changed"))
    latest = staged(latest, "changes")
    parts = [r[0] for r in latest.where("changed").select(part).distinct().collect()]
    return Changes(latest.where(F.col(part).isin(parts)), parts)
