"""Streaming versions equal the batch reports, across batches and restarts."""

import os
import time

import pytest

from odflow import schemas
from odflow.operators import exports
from odflow.plans import catalog, reports
from odflow.streaming import reports as streams
from tests.helpers import rows

HIRES = "rental_id long, start_station_id long, end_station_id long"
STATIONS = "id long, latitude double, longitude double"


def _hire_rows(offset, n):
    out = []
    for i in range(offset, offset + n):
        s = None if i % 17 == 0 else i % 7
        e = None if i % 19 == 0 else (i * 3) % 5
        out.append((i, s, e))
    return out


def _land(spark, folder, data, files):
    spark.createDataFrame(data, HIRES).repartition(files).write.mode("append").parquet(folder)


def test_pair_counts_across_batches_and_a_restart(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    first, second = _hire_rows(0, 300), _hire_rows(300, 200) + _hire_rows(0, 50)
    _land(spark, landing, first, 3)
    stream = streams.read_file_stream(spark, landing, schemas.HIRES, max_files_per_trigger=1)
    streams.start_pair_counts(stream, table, ckpt).awaitTermination()
    so_far = rows(streams.latest_totals(spark, table, ["ride_count"]))
    assert so_far == rows(reports.pair_counts(spark.createDataFrame(first, HIRES)))

    _land(spark, landing, second, 2)
    stream = streams.read_file_stream(spark, landing, schemas.HIRES, max_files_per_trigger=1)
    streams.start_pair_counts(stream, table, ckpt).awaitTermination()
    total = rows(streams.latest_totals(spark, table, ["ride_count"]))
    assert total == rows(reports.pair_counts(spark.createDataFrame(first + second, HIRES)))


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    data = _hire_rows(0, 120)
    _land(spark, landing, data, 2)
    stream = streams.read_file_stream(spark, landing, schemas.HIRES)
    streams.start_pair_counts(stream, table, ckpt).awaitTermination()
    # Append the same totals again under the same batch id, as a crashed and
    # re-run micro-batch would.
    again = spark.read.parquet(table)
    again.write.mode("append").parquet(table)
    assert rows(streams.latest_totals(spark, table, ["ride_count"])) == rows(
        reports.pair_counts(spark.createDataFrame(data, HIRES))
    )


def test_distance_stream_equals_batch(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    data = _hire_rows(0, 400)
    st = spark.createDataFrame(
        [(0, 51.50, -0.12), (1, 51.51, -0.10), (2, 51.52, -0.09), (3, 51.49, -0.13), (4, 91.0, 0.0), (5, 51.5, -0.2)],
        STATIONS,
    )
    _land(spark, landing, data, 4)
    stream = streams.read_file_stream(spark, landing, schemas.HIRES, max_files_per_trigger=1)
    streams.start_pair_distances(stream, st, table, ckpt).awaitTermination()
    got = {(r[0], r[1]): (r[2], r[3]) for r in streams.latest_totals(spark, table, ["ride_count", "total_distance"]).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in reports.pair_distances(spark.createDataFrame(data, HIRES), st).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1], abs=1e-9)


def test_export_stream_counts_and_quarantine(spark, tmp_path):
    landing = str(tmp_path / "landing")
    counts, quarantine, ckpt = str(tmp_path / "counts"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    # Made-up export lines: rides, a quoted id, a truncated line and an empty one.
    lines = []
    for i in range(200):
        kind = i % 10
        if kind == 7:
            rec = '{"start_station_id": "%d", "end_station_id": 1}' % i
        elif kind == 8:
            rec = '{"start_station_id": %d, "end_sta' % i
        elif kind == 9:
            rec = ""
        else:
            rec = '{"start_station_id": %d, "end_station_id": %d}' % (i % 4, i % 3)
        lines.append((i, f"f{i % 3}.json", i, rec))
    spark.createDataFrame(lines, schemas.EXPORT_LINES).repartition(3).write.parquet(landing)
    stream = streams.read_file_stream(spark, landing, schemas.EXPORT_LINES, max_files_per_trigger=1)
    streams.start_export_pair_counts(stream, counts, quarantine, ckpt).awaitTermination()
    batch = spark.createDataFrame(lines, schemas.EXPORT_LINES)
    assert rows(streams.summed_batch_counts(spark, counts)) == rows(reports.export_pair_counts(batch))
    assert rows(streams.quarantined_lines(spark, quarantine)) == rows(exports.rejected_export_lines(batch))


def test_snapshots_bound_the_read_and_keep_the_result(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    snaps = str(tmp_path / "snapshots")
    first, second, third = _hire_rows(0, 150), _hire_rows(150, 150), _hire_rows(0, 40)
    for part, files in ((first, 2), (second, 2), (third, 1)):
        _land(spark, landing, part, files)
        stream = streams.read_file_stream(spark, landing, schemas.HIRES, max_files_per_trigger=1)
        streams.start_pair_counts(stream, table, ckpt).awaitTermination()
        assert streams.snapshot_totals(spark, table, ["ride_count"], snaps) is not None
    want = rows(reports.pair_counts(spark.createDataFrame(first + second + third, HIRES)))
    assert rows(streams.latest_totals(spark, table, ["ride_count"], snaps)) == want
    assert rows(streams.latest_totals(spark, table, ["ride_count"])) == want
    # A later batch on top of the newest snapshot.
    _land(spark, landing, _hire_rows(400, 30), 1)
    stream = streams.read_file_stream(spark, landing, schemas.HIRES)
    streams.start_pair_counts(stream, table, ckpt).awaitTermination()
    want = rows(reports.pair_counts(spark.createDataFrame(first + second + third + _hire_rows(400, 30), HIRES)))
    assert rows(streams.latest_totals(spark, table, ["ride_count"], snaps)) == want


def test_state_partitions_are_fixed_at_start_and_the_session_is_restored(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    _land(spark, landing, _hire_rows(0, 60), 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = streams.read_file_stream(spark, landing, schemas.HIRES)
    streams.start_pair_counts(stream, table, ckpt, state_partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    import os

    partitions = [p for p in os.listdir(os.path.join(ckpt, "state", "0")) if not p.startswith("_")]
    assert sorted(partitions) == ["0", "1", "2"]


def test_nothing_landed_gives_empty_results(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    stream = streams.read_file_stream(spark, str(landing), schemas.HIRES)
    streams.start_pair_counts(stream, table, ckpt).awaitTermination()
    counts = streams.latest_totals(spark, table, ["ride_count"])
    assert counts.columns == ["start_station_id", "end_station_id", "ride_count"] and counts.count() == 0
    assert streams.snapshot_totals(spark, table, ["ride_count"], str(tmp_path / "snaps")) is None
    assert streams.summed_batch_counts(spark, str(tmp_path / "none")).count() == 0
    assert streams.quarantined_lines(spark, str(tmp_path / "none")).columns == ["line_id", "reason"]


def test_streams_write_snapshots_every_n_batches(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    snaps = str(tmp_path / "snapshots")
    data = []
    for i in range(4):
        part = _hire_rows(100 * i, 100)
        data += part
        _land(spark, landing, part, 1)
    stream = streams.read_file_stream(spark, landing, schemas.HIRES, max_files_per_trigger=1)
    streams.start_pair_counts(stream, table, ckpt, snapshots=(snaps, 2)).awaitTermination()
    import os

    assert sorted(name.split(".")[0] for name in os.listdir(snaps)) == ["upto=1", "upto=3"]
    want = rows(reports.pair_counts(spark.createDataFrame(data, HIRES)))
    assert rows(streams.latest_totals(spark, table, ["ride_count"], snaps)) == want


def test_export_stream_snapshots(spark, tmp_path):
    landing = str(tmp_path / "landing")
    counts, quarantine, ckpt = str(tmp_path / "counts"), str(tmp_path / "q"), str(tmp_path / "ckpt")
    snaps = str(tmp_path / "snapshots")
    # Made-up export lines, one file per micro-batch.
    lines = [(i, f"f{i % 3}.json", i, '{"start_station_id": %d, "end_station_id": %d}' % (i % 4, i % 3))
             for i in range(90)]
    spark.createDataFrame(lines, schemas.EXPORT_LINES).repartition(3).write.parquet(landing)
    stream = streams.read_file_stream(spark, landing, schemas.EXPORT_LINES, max_files_per_trigger=1)
    streams.start_export_pair_counts(stream, counts, quarantine, ckpt, snapshots=(snaps, 2)).awaitTermination()
    batch = spark.createDataFrame(lines, schemas.EXPORT_LINES)
    want = rows(reports.export_pair_counts(batch))
    assert rows(streams.summed_batch_counts(spark, counts, snaps)) == want
    assert rows(streams.summed_batch_counts(spark, counts)) == want
    assert streams.snapshot_batch_counts(spark, counts, snaps) is not None
    assert rows(streams.summed_batch_counts(spark, counts, snaps)) == want


def test_files_older_than_those_already_read_still_count(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    first, late = _hire_rows(0, 50), _hire_rows(50, 40)
    for data, age in ((first, 0), (late, 30 * 86_400)):
        known = set(os.listdir(landing)) if os.path.isdir(landing) else set()
        _land(spark, landing, data, 1)
        for name in set(os.listdir(landing)) - known:
            os.utime(os.path.join(landing, name), (time.time() - age,) * 2)
        streams.start_pair_counts(streams.read_file_stream(spark, landing, schemas.HIRES), table, ckpt).awaitTermination()
    assert rows(streams.latest_totals(spark, table, ["ride_count"])) == rows(
        reports.pair_counts(spark.createDataFrame(first + late, HIRES))
    )


def test_results_of_another_checkpoint_are_refused(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    _land(spark, landing, _hire_rows(0, 20), 1)
    stream = streams.read_file_stream(spark, landing, schemas.HIRES)
    streams.start_pair_counts(stream, table, str(tmp_path / "one")).awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        streams.start_pair_counts(stream, table, str(tmp_path / "two"))


@pytest.mark.parametrize("name", ["pair_counts", "export_pair_counts", "pair_distances"])
def test_stream_queries_read_tables_stored_as_folders(spark, tmp_path, data_root, name):
    for table, files in (("cycle_hire", 3), ("hire_export", 3), ("cycle_stations", 1)):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(files).write.parquet(str(tmp_path / f"{table}.parquet"))
    stream = {"pair_distances": "streaming_distance_report"}.get(name, f"streaming_{name}")
    got, want = (rows(getattr(catalog, n)(spark, str(tmp_path))) for n in (stream, name))
    assert got and got == want
