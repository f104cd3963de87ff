"""Command line: ``python -m odflow --task TASK ...``.

Batch tasks write one ``results.txt`` into ``--output``:

* ``count``: rides per directed station pair (``start,end,count``).
* ``distance``: rides and total geodesic km per pair of different located
  stations (``start,end,count,km``).

Two tasks keep tables that take corrections in the folder ``--table``; a load
changes only what it touches, and loading the same again changes nothing:

* ``daily-counts``: rides per day and directed pair from newly loaded ``--hires``.
* ``import``: typed hires from exported JSON lines (``--lines``), each hire once.

Streaming tasks read new files from ``--landing`` and keep a result table in
``--table`` current, with progress and state in ``--checkpoint``:

* ``stream-counts``: rides per directed pair from landing hire files.
* ``stream-distances``: rides and total km per pair, against ``--stations``.
* ``stream-export``: rides per pair from landing export lines, with rejected
  lines written to ``--quarantine``.

Inputs are read with ``--format`` and any number of ``--option key=value``;
``--format table`` takes names of catalog tables. Stations may come from another
kind of source, with ``--stations-format`` and ``--stations-option``.

Without ``--every`` a streaming task processes what has landed and stops; with
``--every "1 minute"`` it keeps running on that schedule.
"""

from __future__ import annotations

import argparse

from odflow import schemas
from odflow.plans import jobs
from odflow.plans.daily_counts import load_daily_pair_counts
from odflow.plans.imports import import_hires
from odflow.sources import tables
from odflow.streaming import reports as streams

BATCH_TASKS = ["count", "distance", "daily-counts", "import"]
STREAM_TASKS = ["stream-counts", "stream-distances", "stream-export"]


def _option(text: str) -> tuple[str, str]:
    key, found, value = text.partition("=")
    if not found or not key:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="odflow", description="Origin-destination reports for bike-share hires.")
    parser.add_argument("--task", choices=BATCH_TASKS + STREAM_TASKS, required=True)
    parser.add_argument("--hires", help="hire table (batch tasks)")
    parser.add_argument("--lines", help="exported hire lines (import)")
    parser.add_argument("--stations", help="station table (distance tasks)")
    parser.add_argument("--output", help="folder that receives results.txt (batch tasks)")
    parser.add_argument("--format", default="parquet", help="Spark data source format of the inputs")
    parser.add_argument("--option", action="append", type=_option, default=[], metavar="KEY=VALUE",
                        help="reader option of the inputs, e.g. header=true (repeatable)")
    parser.add_argument("--stations-format", help="format of the station table (default: --format)")
    parser.add_argument("--stations-option", action="append", type=_option, metavar="KEY=VALUE",
                        help="reader option of the station table (default: --option)")
    parser.add_argument("--landing", help="folder where new hire or export files land (streaming tasks)")
    parser.add_argument("--file-glob", help="only stream files whose name matches this pattern")
    parser.add_argument("--table", help="result table folder (streaming tasks, daily-counts, import)")
    parser.add_argument("--quarantine", help="new folder for rejected export lines (stream-export) or hires (distance)")
    parser.add_argument("--checkpoint", help="checkpoint folder of the stream")
    parser.add_argument("--max-files-per-trigger", type=int, default=1000,
                        help="bound on files per micro-batch, so a backlog is split into batches (default 1000)")
    parser.add_argument("--every", help='run continuously with this trigger interval, e.g. "1 minute"')
    parser.add_argument("--state-partitions", type=int,
                        help="state stores of a new counting stream (fixed once the stream has started)")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the task runs")
    parser.add_argument("--snapshots", help="folder for snapshots of the result table")
    parser.add_argument("--snapshot-every", type=int, default=100,
                        help="micro-batches between snapshots (default 100)")
    return parser


def _require(parser, args, *names):
    missing = [n for n in names if not getattr(args, n.replace("-", "_"))]
    if missing:
        parser.error(f"--task {args.task} needs " + ", ".join("--" + n for n in missing))


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.task == "count":
        _require(parser, args, "hires", "output")
    elif args.task == "distance":
        _require(parser, args, "hires", "stations", "output")
    elif args.task == "daily-counts":
        _require(parser, args, "hires", "table")
    elif args.task == "import":
        _require(parser, args, "lines", "table")
    elif args.task == "stream-distances":
        _require(parser, args, "landing", "stations", "table", "checkpoint")
    elif args.task == "stream-export":
        _require(parser, args, "landing", "table", "quarantine", "checkpoint")
    else:
        _require(parser, args, "landing", "table", "checkpoint")

    spark = jobs.build_session(ui=args.ui)
    options = dict(args.option)
    stations_format = args.stations_format or args.format
    stations_options = options if args.stations_option is None else dict(args.stations_option)
    if args.task == "count":
        print(jobs.run_ride_count_job(spark, args.hires, args.output, args.format, options))
        return 0
    if args.task == "distance":
        print(jobs.run_distance_job(
            spark, args.hires, args.stations, args.output, args.format, options, stations_format, stations_options,
            args.quarantine,
        ))
        return 0
    if args.task == "daily-counts":
        load_daily_pair_counts(tables.read_hires(spark, args.hires, args.format, options), args.table)
        return 0
    if args.task == "import":
        import_hires(tables.read_export_lines(spark, args.lines, args.format, options), args.table)
        return 0

    trigger = {"processingTime": args.every} if args.every else None
    snapshots = (args.snapshots, args.snapshot_every) if args.snapshots else None
    schema = schemas.EXPORT_LINES if args.task == "stream-export" else schemas.HIRES
    stream = streams.read_file_stream(
        spark, args.landing, schema, args.file_glob, args.max_files_per_trigger, args.format, options
    )
    if args.task == "stream-counts":
        query = streams.start_pair_counts(
            stream, args.table, args.checkpoint, trigger, args.state_partitions, snapshots
        )
    elif args.task == "stream-distances":
        station_rows = tables.read_stations(spark, args.stations, stations_format, stations_options)
        query = streams.start_pair_distances(
            stream, station_rows, args.table, args.checkpoint, trigger, args.state_partitions, snapshots
        )
    else:
        query = streams.start_export_pair_counts(
            stream, args.table, args.quarantine, args.checkpoint, trigger, snapshots
        )
    query.awaitTermination()
    return 0
