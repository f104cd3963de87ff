"""A table of rides per day and directed pair that later loads correct.

A hire may be loaded again with other values, weeks later, and then no longer
counts where it did. Each load is compared with the latest copy of every hire it
names, kept in ``<folder>/hires``. Only the days that a change touches are
counted again and written to ``<folder>/counts``, which can be read by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.functions.utc import utc_date
from odflow.operators.rides import END, START
from odflow.schemas import DAILY_PAIR_COUNTS, LATEST_RIDES
from odflow.sources.keyed_tables import changes, current_rows, id_part, write_parts

DAYS_PER_TASK = 16  # of counts; a day has one row for each pair with rides

def daily_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per day and directed pair as the loads so far give them."""
    return current_rows(spark, f"{folder}/counts", DAILY_PAIR_COUNTS, "ride_day").where("ride_count > 0")


def load_daily_pair_counts(hires: DataFrame, folder: str) -> None:
    """Add newly loaded ``hires`` to the tables in ``folder``, made by the first load.

    Each hire counts once, by its copy with the greatest loaded_at (ties: the
    greatest start time and stations), on the UTC date of its start, if it has
    both station ids. Loads may repeat, overlap and come in any order. Hires
    without a rental id cannot be told apart and are left out.
    """
    spark = hires.sparkSession
    load = hires.withColumn("part", id_part("rental_id"))
    found = changes(load, f"{folder}/hires", LATEST_RIDES, "rental_id", ["loaded_at", "start_time", START, END])
    if not found.parts:
        return
    changed = found.rows.where("changed")
    days = changed.select(F.explode(F.array(utc_date("start_time"), utc_date("before.start_time"))).alias("ride_day"))
    days = days.where("ride_day IS NOT NULL").distinct()
    touched = [r[0] for r in days.collect()]  # at most one for each day of service
    others = current_rows(spark, f"{folder}/hires", LATEST_RIDES, "part").where(~F.col("part").isin(found.parts))
    rides = others.unionByName(found.rows.select(LATEST_RIDES.names)).withColumn("ride_day", utc_date("start_time"))
    rides = rides.where(F.col("ride_day").isin(touched) & F.col(START).isNotNull() & F.col(END).isNotNull())
    counts = rides.groupBy("ride_day", START, END).agg(F.count("*").alias("ride_count"))
    # A day may lose its last ride. The row without rides makes it a part of this run all the same.
    empty = spark.createDataFrame([(day, None, None, 0) for day in touched], DAILY_PAIR_COUNTS)
    # The counts come first: if the run ends in between, the same load still finds its changes.
    write_parts(counts.unionByName(empty), f"{folder}/counts", "ride_day", len(touched) // DAYS_PER_TASK + 1)
    found.written(f"{folder}/hires", LATEST_RIDES, "part")
