"""Batch jobs: read the tables, build a report, write one text file.

``run_ride_count_job``: hires -> rides with both ids -> count per directed pair
-> ``start,end,count`` lines -> ``results.txt``.
``run_distance_job``: hires and stations -> count per pair of different
stations -> locate both ends -> geodesic km -> ``start,end,count,km`` lines ->
``results.txt``.

A bad row never fails a job: it is filtered out by the same rules the
quarantine tables report. Run from the command line with
``python -m odflow --task count|distance ...`` (see ``odflow.cli``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from odflow.operators import rides
from odflow.plans import reports
from odflow.sources import tables
from odflow.sources.report_file import write_single_text_file


def run_ride_count_job(
    spark: SparkSession, hires_path: str, output_dir: str, fmt: str = "parquet", options=None
) -> str:
    """Write the pair-count report to ``output_dir/results.txt``; return its path."""
    hires = tables.read_hires(spark, hires_path, fmt, options)
    return write_single_text_file(reports.ride_count_report(hires), output_dir)


def run_distance_job(
    spark: SparkSession,
    hires_path: str,
    stations_path: str,
    output_dir: str,
    fmt: str = "parquet",
    options=None,
    stations_fmt: str | None = None,
    stations_options=None,
    quarantine: str | None = None,
) -> str:
    """Write the pair-distance report to ``output_dir/results.txt``; return its path.

    With ``quarantine``, the hires left out for their station ids are written
    there as well, with a reason; the folder must be new.
    """
    hires = tables.read_hires(spark, hires_path, fmt, options)
    if quarantine:
        rides.rejected_rides(hires).write.parquet(quarantine)
    station_rows = tables.read_stations(
        spark, stations_path, stations_fmt or fmt, options if stations_options is None else stations_options
    )
    return write_single_text_file(reports.distance_report(hires, station_rows), output_dir)


# Input split size for the jobs when the deployer has not chosen one. Only two
# columns of the hire table are read, and the partial count per task holds at
# most one entry per station pair, so large splits are memory-safe and mean
# fewer map tasks, hence fewer partial rows in the shuffle.
JOB_MAX_PARTITION_BYTES = "512m"


def build_session(app_name: str = "odflow", ui: bool = False) -> SparkSession:
    """A session with adaptive execution on; cluster settings come from spark-submit.

    The web UI stays off unless ``ui`` is set; use Spark's event log for
    stage and task times of finished jobs.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "true" if ui else "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not spark.sparkContext.getConf().contains("spark.sql.files.maxPartitionBytes"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", JOB_MAX_PARTITION_BYTES)
    return spark
