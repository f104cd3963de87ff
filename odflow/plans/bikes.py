"""Where bikes are: shown by the feed when a hire begins, standing at stations, or on two hires at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from odflow.functions.evaluation import evaluated_once
from odflow.functions.parsing import text_to_long
from odflow.functions.utc import midnight, utc_date
from odflow.operators.latest_readings import SLICE_SECONDS, with_latest_reading
from odflow.operators.rides import END, START


def latest_copies(hires: DataFrame, *ties: str) -> DataFrame:
    """Each rental_id once, by its copy with the greatest loaded_at, then the greatest ``ties``, null below every value."""
    copy = F.max(F.struct("loaded_at", *ties)).alias("copy")
    return hires.groupBy("rental_id").agg(copy).select("rental_id", "copy.*")


def bikes_at_hire_start(hires: DataFrame, feed: DataFrame) -> DataFrame:
    """The bikes that the feed last showed at the station when each hire began.

    One row per hire with a start station, repeated hires included. Snapshots
    count if they have a number of bikes and an id that converts to an integer;
    of those fetched at one time, the one with the greatest snapshot_id counts.
    """
    starts = hires.where(F.col(START).isNotNull()).select("rental_id", START, "start_time")
    snapshots = feed.where("nb_bikes IS NOT NULL").select(text_to_long(F.col("id")).alias(START), "fetched_at", "snapshot_id", "nb_bikes")
    found = with_latest_reading(starts, evaluated_once(snapshots), START, "start_time", "fetched_at", "snapshot_id")
    return found.select("rental_id", START, "start_time", "reading.snapshot_id", "reading.fetched_at", "reading.nb_bikes")


def station_stock(hires: DataFrame) -> DataFrame:
    """Fewest, most and last bikes standing at each station on every day that changes them.

    A bike stands where a hire ended from then until its next hire begins. Each
    hire counts by its latest copy; hires without a bike are left out. Changes
    are added up within slices of time first, and only the slices' totals, a few
    thousand rows a year, meet in one task per station.
    """
    copies = latest_copies(hires, "start_time", "end_time", "bike_id", END).where("bike_id IS NOT NULL")
    following = F.lead("start_time").over(Window.partitionBy("bike_id").orderBy("start_time", "rental_id"))
    stays = (
        copies.withColumn("left_at", following)
        .where(F.col("end_time").isNotNull() & F.col(END).isNotNull())
        .select(F.col(END).alias("station_id"), F.greatest("end_time", "start_time").alias("came_at"), "left_at")
        .where("left_at IS NULL OR left_at > came_at")
    )
    arrived = F.struct(F.col("came_at").alias("moment"), F.lit(1).alias("change"))
    left = F.struct(F.col("left_at").alias("moment"), F.lit(-1).alias("change"))
    moves = stays.select("station_id", F.inline(F.array(arrived, left))).where("moment IS NOT NULL")
    net = moves.groupBy("station_id", "moment").agg(F.sum("change").alias("change"))
    # What stands there when the day begins counts as well, so each day has a moment at its start.
    starts = net.select("station_id", midnight(utc_date("moment")).alias("moment"), F.lit(0).cast("long").alias("change")).distinct()
    net = net.unionByName(starts).groupBy("station_id", "moment").agg(F.sum("change").alias("change"))
    net = net.withColumn("slice", F.floor(F.unix_seconds("moment") / SLICE_SECONDS))

    slices = net.groupBy("station_id", "slice").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("station_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("station_id", "slice", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("station_id", "slice").orderBy("moment")
    bikes = F.col("before") + F.sum("change").over(within)
    return (
        net.join(slices, ["station_id", "slice"])
        .select("station_id", "moment", bikes.alias("bikes"))
        .groupBy("station_id", utc_date("moment").alias("stock_day"))
        .agg(F.min("bikes").alias("min_bikes"), F.max("bikes").alias("max_bikes"), F.max_by("bikes", "moment").alias("end_bikes"))
    )


def overlapping_hires(hires: DataFrame) -> DataFrame:
    """Hires during which the same bike was on another hire, with the number of these.

    The hires that overlap one are those that start before it ends, less those
    that end by its start. Both are places in the order of the bike's starts and
    ends, so no two hires are ever compared. Each hire counts by its latest copy,
    if it ends after it starts.
    """
    copies = latest_copies(hires, "start_time", "end_time", "bike_id").where("bike_id IS NOT NULL AND end_time > start_time")
    ends = [F.struct(F.col(c).alias("moment"), F.lit(c == "start_time").alias("starts")) for c in ("start_time", "end_time")]
    moments = copies.select("rental_id", "bike_id", F.inline(F.array(*ends)))
    # Ends come before starts of the same moment, since hires that only touch don't overlap.
    so_far = Window.partitionBy("bike_id").orderBy("moment", "starts").rowsBetween(Window.unboundedPreceding, 0)
    placed = moments.select("rental_id", "bike_id", "starts", F.count_if("starts").over(so_far).alias("begun"), F.count_if(~F.col("starts")).over(so_far).alias("over"))
    others = F.max(F.when(~F.col("starts"), F.col("begun"))) - F.max(F.when(F.col("starts"), F.col("over"))) - 1
    return placed.groupBy("rental_id", "bike_id").agg(others.alias("overlap_count")).where("overlap_count > 0")
