"""Reports for running the bike-share system: ride times, late loads, moved bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from odflow.functions.utc import midnight, utc_date, utc_hour
from odflow.operators.rides import END, START

SECONDS_PER_DAY = 86_400
WEEKDAY_PRIOR = 20.0  # departures for which a weekday counts as usual


def pair_durations(hires: DataFrame) -> DataFrame:
    """Quartiles of the ride time of every directed pair of stations.

    A ride time is plausible when the bike came back and took more than 0
    seconds and less than a day; ``excluded_count`` has the pair's other hires.
    Hires are first counted per pair and duration, so the quartiles of a busy
    pair are taken over at most a day's worth of different seconds.
    """
    used = F.col("end_time").isNotNull() & (F.col("duration_s") > 0) & (F.col("duration_s") < SECONDS_PER_DAY)
    counted = (
        hires.where(F.col(START).isNotNull() & F.col(END).isNotNull())
        .groupBy(START, END, F.when(used, F.col("duration_s")).alias("seconds"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    plausible = F.col("seconds").isNotNull()
    return (
        counted.groupBy(START, END)
        .agg(
            F.coalesce(F.sum(F.when(plausible, F.col("n"))), F.lit(0)).alias("hire_count"),
            F.coalesce(F.sum(F.when(~plausible, F.col("n"))), F.lit(0)).alias("excluded_count"),
            F.percentile("seconds", [0.25, 0.5, 0.75], F.col("n")).alias("q"),
        )
        .select(START, END, "hire_count", "excluded_count", *[F.get("q", F.lit(i)).alias(c) for i, c in enumerate(["p25_s", "median_s", "p75_s"])])
    )


def late_hires(hires: DataFrame) -> DataFrame:
    """Hires per load day and time between the end of the hire and its load.

    ``ride_count`` has those with both station ids, the ones that pair counts
    include. Bikes not returned have a band of their own, so the counts add up.
    """
    days = (F.unix_micros("loaded_at") - F.unix_micros("end_time")) / (SECONDS_PER_DAY * 1e6)
    band = (
        F.when(F.col("end_time").isNull(), "unreturned")
        .when(days < 2, "under_2_days")
        .when(days < 7, "2_to_7_days")
        .when(days < 30, "7_to_30_days")
        .otherwise("30_days_or_more")
    )
    both = F.col(START).isNotNull() & F.col(END).isNotNull()
    return hires.groupBy(utc_date("loaded_at").alias("load_day"), band.alias("delay_band")).agg(
        F.count(F.lit(1)).alias("hire_count"), F.count_if(both).alias("ride_count")
    )


def bike_relocations(hires: DataFrame) -> DataFrame:
    """Bikes that began a hire elsewhere than they had ended the one before.

    A hire loaded several times counts by its latest copy (ties: the greatest
    start time, bike and stations). Hires without a bike are left out.
    """
    copy = F.struct("loaded_at", "start_time", "bike_id", START, END)
    once = hires.groupBy("rental_id").agg(F.max(copy).alias("h")).select("rental_id", "h.*").where("bike_id IS NOT NULL")
    following = F.lead(START).over(Window.partitionBy("bike_id").orderBy("start_time", "rental_id"))
    moves = once.select(F.col(END).alias("from_station_id"), following.alias("to_station_id")).where("from_station_id <> to_station_id")
    return moves.groupBy("from_station_id", "to_station_id").agg(F.count(F.lit(1)).alias("move_count"))


def departure_profile(hires: DataFrame, before: str) -> DataFrame:
    """Departures before the day ``before`` per station, hour of day and weekday, with the first day of each."""
    return (
        hires.where(F.col(START).isNotNull() & (F.col("start_time") < midnight(before)))
        .groupBy(START, utc_hour("start_time").alias("hour"), F.dayofweek(utc_date("start_time")).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(utc_date("start_time")).alias("first_day"))
    )


def station_demand_forecast(profile: DataFrame, first_day: str, days: int) -> DataFrame:
    """Expected departures per station for every hour of ``days`` days from ``first_day``.

    ``profile`` is the :func:`departure_profile` before ``first_day``. A
    station's daily mean in that hour of day is scaled by how much busier the
    hour is on that weekday over all stations, since a single station has too
    few departures to show it. Weekdays with little history stay near the mean.
    """
    start, end = midnight(first_day), F.lit(first_day).cast("date")
    began, all_days = profile.agg(F.min("first_day"), F.date_diff(end, F.min("first_day"))).first()
    since = F.pmod(F.col("weekday") - F.dayofweek(F.lit(began)), F.lit(7))  # days until the history's first such weekday
    usual = F.col("in_hour") * (F.floor((F.lit(all_days) - 1 - since) / 7) + 1) / F.lit(all_days)
    in_hour = profile.groupBy("hour").agg(F.sum("n").alias("in_hour"))
    busier = (
        profile.groupBy("hour", "weekday").agg(F.sum("n").alias("seen")).join(in_hour, "hour")
        .select("hour", "weekday", ((F.col("seen") + WEEKDAY_PRIOR) / (usual + WEEKDAY_PRIOR)).alias("factor"))
    )
    by_hour = profile.groupBy(START, "hour").agg(F.sum("n").alias("n"))
    stations = by_hour.groupBy(START).agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("departures"))
    hours = F.sequence(start, start + F.expr(f"INTERVAL {24 * days - 1} HOURS"), F.expr("INTERVAL 1 HOUR"))
    daily_mean = F.coalesce(F.try_element_at("departures", F.col("hour")), F.lit(0)) / F.lit(all_days)
    return (
        stations.select(F.col(START).alias("station_id"), "departures", F.explode(hours).alias("hour_start"))
        .withColumns({"hour": utc_hour("hour_start"), "weekday": F.dayofweek(utc_date("hour_start"))})
        .join(busier, ["hour", "weekday"], "left")
        .select("station_id", "hour_start", (daily_mean * F.coalesce("factor", F.lit(1.0))).alias("expected_departures"))
    )
