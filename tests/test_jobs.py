"""The single-file text sink and the two batch jobs."""

import os

import pytest

from odflow import cli
from odflow.plans import catalog, jobs
from odflow.plans.daily_counts import daily_pair_counts
from odflow.plans.imports import imported_hires
from odflow.sources.report_file import write_single_text_file
from tests.helpers import rows

HIRES = "rental_id long, start_station_id long, end_station_id long"


def _visible_files(folder):
    return sorted(os.listdir(folder))


def test_sink_writes_one_file_and_replaces_it(spark, tmp_path):
    out = str(tmp_path / "report")
    first = spark.createDataFrame([("a",), ("b",)], "value string")
    path = write_single_text_file(first, out)
    assert path.endswith("/results.txt")
    assert _visible_files(out) == ["results.txt"]
    assert sorted(open(os.path.join(out, "results.txt")).read().split()) == ["a", "b"]
    write_single_text_file(spark.createDataFrame([("c",)], "value string"), out)
    assert _visible_files(out) == ["results.txt"]
    assert open(os.path.join(out, "results.txt")).read().split() == ["c"]


def test_sink_writes_empty_file_for_no_rows(spark, tmp_path):
    out = str(tmp_path / "empty")
    write_single_text_file(spark.createDataFrame([], "value string"), out)
    assert _visible_files(out) == ["results.txt"]
    assert open(os.path.join(out, "results.txt")).read() == ""


def test_jobs_from_parquet_and_command_line(spark, tmp_path):
    hires = str(tmp_path / "hires")
    stations = str(tmp_path / "stations")
    spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 2, 1), (4, 2, 2), (5, None, 1)], HIRES).write.parquet(hires)
    spark.createDataFrame(
        [(1, 51.4994, -0.1245), (2, 51.5033, -0.1195)], "id long, latitude double, longitude double"
    ).write.parquet(stations)
    out = str(tmp_path / "out")
    path = jobs.run_ride_count_job(spark, hires, out)
    assert sorted(open(path.replace("file:", "")).read().split()) == ["1,2,2", "2,1,1", "2,2,1"]
    assert cli.main(["--task", "distance", "--hires", hires, "--stations", stations, "--output", out]) == 0
    assert sorted(open(os.path.join(out, "results.txt")).read().split()) == ["1,2,2,1.111425", "2,1,1,0.555713"]
    assert _visible_files(out) == ["results.txt"]


def test_streaming_task_from_command_line(spark, tmp_path):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 2, 1), (4, None, 1)], HIRES).repartition(2).write.parquet(landing)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    args = ["--task", "stream-counts", "--landing", landing, "--table", table, "--checkpoint", ckpt]
    assert cli.main(args) == 0
    from odflow.streaming import reports as streams

    got = sorted(tuple(r) for r in streams.latest_totals(spark, table, ["ride_count"]).collect())
    assert got == [(1, 2, 2), (2, 1, 1)]


def test_export_stream_from_command_line(spark, tmp_path):
    from odflow import schemas
    from odflow.streaming import reports as streams

    landing = str(tmp_path / "exports")
    # Made-up export lines: two rides, a quoted id and a truncated line.
    lines = [
        (1, "a.json", 1, '{"start_station_id": 1, "end_station_id": 2}'),
        (2, "a.json", 2, '{"start_station_id": 1, "end_station_id": 2}'),
        (3, "a.json", 3, '{"start_station_id": "1", "end_station_id": 2}'),
        (4, "b.json", 1, '{"start_station_id": 1, "end_sta'),
    ]
    spark.createDataFrame(lines, schemas.EXPORT_LINES).write.parquet(landing)
    table, quarantine, ckpt = str(tmp_path / "counts"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    args = ["--task", "stream-export", "--landing", landing, "--table", table,
            "--quarantine", quarantine, "--checkpoint", ckpt]
    assert cli.main(args) == 0
    assert sorted(tuple(r) for r in streams.summed_batch_counts(spark, table).collect()) == [(1, 2, 2)]
    assert sorted(tuple(r) for r in streams.quarantined_lines(spark, quarantine).collect()) == [
        (3, "non_integer_id"), (4, "malformed_record")
    ]


def test_command_line_rejects_missing_arguments(capsys):
    for args in (
        ["--task", "distance", "--hires", "h", "--output", "o"],
        ["--task", "count", "--output", "o"],
        ["--task", "stream-export", "--landing", "l", "--table", "t", "--checkpoint", "c"],
        ["--task", "nonsense"],
    ):
        with pytest.raises(SystemExit) as exit_info:
            cli.main(args)
        assert exit_info.value.code == 2
    assert "--stations" in capsys.readouterr().err


def test_distance_stream_from_command_line(spark, tmp_path):
    from odflow.streaming import reports as streams

    landing, stations = str(tmp_path / "landing"), str(tmp_path / "stations")
    spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 2, 1), (4, 1, 1)], HIRES).repartition(2).write.parquet(landing)
    spark.createDataFrame(
        [(1, 51.4994, -0.1245), (2, 51.5033, -0.1195)], "id long, latitude double, longitude double"
    ).write.parquet(stations)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    args = ["--task", "stream-distances", "--landing", landing, "--stations", stations,
            "--table", table, "--checkpoint", ckpt, "--state-partitions", "2"]
    assert cli.main(args) == 0
    got = {(r[0], r[1]): (r[2], r[3]) for r in streams.latest_totals(spark, table, ["ride_count", "total_distance"]).collect()}
    assert got.keys() == {(1, 2), (2, 1)}
    assert got[(1, 2)][0] == 2 and got[(1, 2)][1] == pytest.approx(2 * 0.555712718, abs=1e-7)
    assert got[(2, 1)][0] == 1 and got[(2, 1)][1] == pytest.approx(0.555712718, abs=1e-7)


def test_the_report_keeps_every_line_when_files_are_limited_in_records(spark, tmp_path):
    key = "spark.sql.files.maxRecordsPerFile"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        lines = spark.range(10).selectExpr("cast(id AS string) AS value")
        path = write_single_text_file(lines, str(tmp_path / "report"))
    finally:
        spark.conf.set(key, before)
    assert sorted(open(path).read().split()) == [str(i) for i in range(10)]


def test_jobs_take_reader_options_and_catalog_tables(spark, tmp_path):
    spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 2, 2)], HIRES).createOrReplaceTempView("some_hires")
    stations = tmp_path / "stations.txt"
    stations.write_text("longitude|id|latitude\n-0.1245|1|51.4994\n-0.1195|2|51.5033\n")
    out = str(tmp_path / "out")
    arguments = ["--task", "distance", "--hires", "some_hires", "--format", "table", "--stations", str(stations)]
    cli.main(arguments + ["--stations-format", "csv", "--stations-option", "header=true", "--stations-option", "sep=|", "--output", out])
    assert open(os.path.join(out, "results.txt")).read().split() == ["1,2,2,1.111425"]


def test_tables_that_take_corrections_from_the_command_line(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    for _ in range(2):
        assert cli.main(["--task", "import", "--lines", f"{source}/hire_export.parquet", "--table", str(tmp_path / "import")]) == 0
    assert imported_hires(spark, str(tmp_path / "import")).count() == catalog.import_hires(spark, source).count() > 0
    hires = spark.read.parquet(f"{source}/cycle_hire.parquet").where("rental_id % 50 = 0")
    hires.write.parquet(str(tmp_path / "hires"))
    assert cli.main(["--task", "daily-counts", "--hires", str(tmp_path / "hires"), "--table", str(tmp_path / "daily")]) == 0
    assert daily_pair_counts(spark, str(tmp_path / "daily")).count() > 0


def test_the_distance_task_keeps_unusable_hires_apart(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    args = ["--task", "distance", "--hires", f"{source}/cycle_hire.parquet", "--stations", f"{source}/cycle_stations.parquet"]
    assert cli.main([*args, "--output", str(tmp_path / "out"), "--quarantine", str(tmp_path / "rejected")]) == 0
    assert rows(spark.read.parquet(str(tmp_path / "rejected"))) == rows(catalog.rejected_rides(spark, source))
