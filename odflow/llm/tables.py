"""Intermediate tables, bounded samples and broadcasts of a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.workspace import new_work_folder


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written to a new table in the session's shared folder and read back.

    The table cuts the lineage, outlives lost executors, and gives Spark the
    real size of the data when it plans the next join. ``options`` go to the writer.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def about(df: DataFrame, rows: int, *identity: str | Column) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if fewer), chosen by a hash of ``identity``."""
    there = df.count()
    if there <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(*identity, F.lit(17)), F.lit(1 << 30)) < int(rows / there * (1 << 30)))
