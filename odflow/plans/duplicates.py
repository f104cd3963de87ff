"""Hires that were loaded more than once.

The reports count every row, so a hire delivered twice counts twice. This
report shows how much that happens: per rental id seen more than once, the
number of copies, how many different versions of the row there are, and how
many different load times.

One aggregate by rental id finds the repeated ids and settles those seen twice
from their smallest and largest row hash and load time. Only ids seen more
often are looked at again. Every aggregate starts before its shuffle, so no
rental id, however often repeated, is gathered raw into one task. Two versions
of one rental would only be merged if their 64-bit hashes collided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow import schemas


def hire_duplicates(hires: DataFrame) -> DataFrame:
    """Columns: rental_id, copies, versions, loads; one row per repeated rental id."""
    cols = [F.col(f.name) for f in schemas.HIRES.fields]
    # Spark's hashes skip NULLs, so the positions of the NULLs go in as a bitmask.
    null_mask = sum(F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols))
    content = F.xxhash64(*cols, null_mask)
    rows = hires.select("rental_id", content.alias("version"), "loaded_at")
    ends = [f(c).alias(f"{n}_{c}") for c in ("version", "loaded_at") for n, f in (("min", F.min), ("max", F.max))]
    repeated = rows.groupBy("rental_id").agg(F.count(F.lit(1)).alias("copies"), *ends).where(F.col("copies") > 1)
    different = lambda c: F.when(F.col(f"min_{c}") == F.col(f"max_{c}"), 1).otherwise(2).cast("bigint")
    twice = repeated.where(F.col("copies") == 2).select(
        "rental_id", "copies", different("version").alias("versions"), different("loaded_at").alias("loads")
    )
    # The hash covers loaded_at, so each (rental_id, version) row is one version.
    often = (
        rows.join(repeated.where(F.col("copies") > 2).select("rental_id"), "rental_id", "left_semi")
        .groupBy("rental_id", "version", "loaded_at").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("rental_id")
        .agg(
            F.sum("rows").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("loaded_at").alias("loads"),
        )
    )
    return twice.unionByName(often)
