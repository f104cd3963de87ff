"""Named queries over a folder of tables, each a function of (spark, data_dir).

``data_dir`` holds one Parquet table per input, named ``<table>.parquet``:
``cycle_hire``, ``cycle_stations``, ``hire_export``, ``station_feed`` and
``point_pairs``. Each function reads what it needs with an explicit schema and
returns a DataFrame without collecting it. Jobs and streams write into fresh
folders under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow import schemas, workspace
from odflow.operators import exports, rides, stations
from odflow.plans import bikes, communities, daily_counts, dated_distances, duplicates, flows, imports, jobs, neighbours, operations, quality, reports
from odflow.plans import demand_periods as periods
from odflow.sources import tables
from odflow.sources.report_file import write_single_text_file
from odflow.streaming import reports as streams

# Total-distance threshold, in km, of the distant-pairs report.
DISTANT_PAIR_KM = 100.0


def table_path(data_dir: str, table: str) -> str:
    """Path of ``table`` in ``data_dir`` (a string, URI or path object)."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def _hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_hires(spark, table_path(data_dir, "cycle_hire"))


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_stations(spark, table_path(data_dir, "cycle_stations"))


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_export_lines(spark, table_path(data_dir, "hire_export"))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_station_feed(spark, table_path(data_dir, "station_feed"))


def scan_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two station ids of every hire, as read; no predicate."""
    return _hires(spark, data_dir).select("start_station_id", "end_station_id")


def scan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, latitude and longitude of every station row, as read."""
    return _stations(spark, data_dir).select("id", "latitude", "longitude")


def text_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write another report and then the pair-count lines to one folder; read the file back.

    The second write must replace the first, leaving one ``results.txt``.
    """
    out = workspace.new_work_folder(spark, "text_sink_roundtrip")
    lines = reports.ride_count_report(_hires(spark, data_dir))
    write_single_text_file(spark.range(1).select(F.lit("an earlier report").alias("value")), out)
    path = write_single_text_file(lines, out)
    return spark.read.schema(schemas.REPORT_LINES).text(path)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarantined input row in one table: source, row_id, reason.

    Hires are identified by rental_id, export lines by line_id and feed
    snapshots by snapshot_id; hires may repeat, the others are unique.
    """
    hires = rides.rejected_rides(_hires(spark, data_dir)).select(
        F.lit("cycle_hire").alias("source"), F.col("rental_id").alias("row_id"), "reason"
    )
    lines = exports.rejected_export_lines(_export(spark, data_dir)).select(
        F.lit("hire_export").alias("source"), F.col("line_id").alias("row_id"), "reason"
    )
    feed = stations.rejected_station_snapshots(_feed(spark, data_dir)).select(
        F.lit("station_feed").alias("source"), F.col("snapshot_id").alias("row_id"), "reason"
    )
    return hires.unionByName(lines).unionByName(feed)


def valid_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires with both station ids, projected to the directed pair."""
    return rides.valid_rides(_hires(spark, data_dir))


def valid_rides_non_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires between two different stations, projected to the directed pair."""
    return rides.valid_rides_non_loop(_hires(spark, data_dir))


def valid_rides_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines whose two station ids are JSON integers, with the ids."""
    return exports.valid_export_rides(_export(spark, data_dir))


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed snapshots whose id and coordinates all convert, converted."""
    return stations.station_feed_locations(_feed(spark, data_dir))


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One location per station id from the station table."""
    return stations.station_lookup(_stations(spark, data_dir))


def rejected_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires the distance report cannot use, with the reason."""
    return rides.rejected_rides(_hires(spark, data_dir))


def rejected_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that are not rides, with the reason."""
    return exports.rejected_export_lines(_export(spark, data_dir))


def rejected_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed snapshots without a usable id or coordinates, with the reason."""
    return stations.rejected_station_snapshots(_feed(spark, data_dir))


def rejected_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted pairs the distance report drops, with the reason."""
    return reports.rejected_pairs(_hires(spark, data_dir), _stations(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row totals per cleaning stage of the distance report."""
    return quality.validation_summary(_hires(spark, data_dir), _stations(spark, data_dir))


def conflicting_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids whose rows give more than one location."""
    return stations.conflicting_station_ids(_stations(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per directed station pair, same-station rides included."""
    return reports.pair_counts(_hires(spark, data_dir))


def pair_counts_non_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per directed pair of two different stations."""
    return reports.pair_counts_non_loop(_hires(spark, data_dir))


def pair_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different stations with the chosen coordinates of both ends."""
    return reports.pair_locations(_hires(spark, data_dir), _stations(spark, data_dir))


def pair_total_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located pairs with one-way km and total km travelled."""
    return reports.pair_total_distance(_hires(spark, data_dir), _stations(spark, data_dir))


def geodesic_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """WGS-84 geodesic km for every valid pair of points."""
    return reports.point_distances(tables.read_point_pairs(spark, table_path(data_dir, "point_pairs")))


def distant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose rides together covered at least 100 km."""
    return reports.distant_pairs(_hires(spark, data_dir), _stations(spark, data_dir), DISTANT_PAIR_KM)


def approx_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair distances with the cheap approximate distance."""
    return reports.approx_pair_distances(_hires(spark, data_dir), _stations(spark, data_dir))


def ride_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair-count report lines as a table."""
    return reports.ride_count_report(_hires(spark, data_dir))


def distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair-distance report lines as a table."""
    return reports.distance_report(_hires(spark, data_dir), _stations(spark, data_dir))


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and total ellipsoidal km per pair of different located stations."""
    return reports.pair_distances(_hires(spark, data_dir), _stations(spark, data_dir))


def export_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per directed pair from raw exported JSON lines."""
    return reports.export_pair_counts(_export(spark, data_dir))


def feed_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair distances located with the raw text station feed."""
    return reports.feed_pair_distances(_hires(spark, data_dir), _feed(spark, data_dir))


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and round trips per station."""
    return flows.station_activity(_hires(spark, data_dir))


def pair_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides each way and net flow per unordered pair of different stations."""
    return flows.pair_flow_balance(_hires(spark, data_dir))


def hire_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental ids loaded more than once, with copies, versions and load times."""
    return duplicates.hire_duplicates(_hires(spark, data_dir))


def ride_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pair-count job into a fresh folder; return the written lines."""
    out = workspace.new_work_folder(spark, "ride_count_job")
    path = jobs.run_ride_count_job(spark, table_path(data_dir, "cycle_hire"), out)
    return spark.read.schema(schemas.REPORT_LINES).text(path)


def distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pair-distance job into a fresh folder; return the written lines."""
    out = workspace.new_work_folder(spark, "distance_job")
    path = jobs.run_distance_job(
        spark, table_path(data_dir, "cycle_hire"), table_path(data_dir, "cycle_stations"), out
    )
    return spark.read.schema(schemas.REPORT_LINES).text(path)


def streaming_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the hire table to its end; return the current pair counts."""
    work = workspace.new_work_folder(spark, "streaming_pair_counts")
    stream = streams.read_table_stream(spark, table_path(data_dir, "cycle_hire"), schemas.HIRES)
    streams.start_pair_counts(
        stream, f"{work}/counts", f"{work}/checkpoint", state_partitions=spark.sparkContext.defaultParallelism
    ).awaitTermination()
    return streams.latest_totals(spark, f"{work}/counts", ["ride_count"])


def streaming_distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the hire table to its end against static stations; return pair distances."""
    work = workspace.new_work_folder(spark, "streaming_distance_report")
    stream = streams.read_table_stream(spark, table_path(data_dir, "cycle_hire"), schemas.HIRES)
    streams.start_pair_distances(
        stream, _stations(spark, data_dir), f"{work}/distances", f"{work}/checkpoint",
        state_partitions=spark.sparkContext.defaultParallelism,
    ).awaitTermination()
    return streams.latest_totals(spark, f"{work}/distances", ["ride_count", "total_distance"])


def streaming_export_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export lines to their end; return the pair counts."""
    work = workspace.new_work_folder(spark, "streaming_export_pair_counts")
    stream = streams.read_table_stream(spark, table_path(data_dir, "hire_export"), schemas.EXPORT_LINES)
    streams.start_export_pair_counts(
        stream, f"{work}/counts", f"{work}/quarantine", f"{work}/checkpoint"
    ).awaitTermination()
    return streams.summed_batch_counts(spark, f"{work}/counts")


def import_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the export lines into a new hire table that holds each hire once; return it."""
    folder = workspace.new_work_folder(spark, "import_hires")
    imports.import_hires(_export(spark, data_dir), folder)
    return imports.imported_hires(spark, folder)


def pair_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartiles of plausible ride times per directed station pair."""
    return operations.pair_durations(_hires(spark, data_dir))


def late_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires per load day and delay between their end and their load."""
    return operations.late_hires(_hires(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes moved between stations without a hire, per directed pair."""
    return operations.bike_relocations(_hires(spark, data_dir))


def daily_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hires into a new table of rides per day and directed pair; return it."""
    folder = workspace.new_work_folder(spark, "daily_pair_counts")
    daily_counts.load_daily_pair_counts(_hires(spark, data_dir), folder)
    return daily_counts.daily_pair_counts(spark, folder)


def station_demand_forecast(spark: SparkSession, data_dir: str, first_day: str = "2025-12-04", days: int = 28) -> DataFrame:
    """Expected departures per station and hour of the coming weeks, from the hires before them."""
    folder = workspace.new_work_folder(spark, "departure_profile")
    profile = operations.departure_profile(_hires(spark, data_dir), first_day)
    profile.write.parquet(folder)
    return operations.station_demand_forecast(spark.read.schema(profile.schema).parquet(folder), first_day, days)


def bikes_at_hire_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bikes that the station feed last showed when each hire began."""
    return bikes.bikes_at_hire_start(_hires(spark, data_dir), _feed(spark, data_dir))


def station_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest, most and last bikes standing at each station per day, replayed from the hires."""
    return bikes.station_stock(_hires(spark, data_dir))


def overlapping_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires during which the same bike was also on other hires."""
    return bikes.overlapping_hires(_hires(spark, data_dir))


def dated_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair distances between the places where the stations stood on the day of each ride."""
    return dated_distances.dated_pair_distances(_hires(spark, data_dir), _stations(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other stations of each station."""
    return neighbours.nearest_stations(_stations(spark, data_dir), k)


def demand_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady demand per station."""
    return periods.demand_periods(_hires(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of stations that each station exchanges most of its rides with."""
    return communities.station_communities(_hires(spark, data_dir))
