"""Tables that later loads correct: loads in any split and order, with repeats, give the same rows."""

import random
from datetime import date, datetime

import pytest

from odflow import schemas
from odflow.plans.daily_counts import daily_pair_counts, load_daily_pair_counts
from odflow.plans.imports import import_hires, imported_hires, quarantined_lines
from odflow.plans.oracles import reference_sql
from odflow.sources import keyed_tables
from tests.conftest import duck_connection
from tests.helpers import assert_same_rows, rows


def _hire(rental_id, day, start, end, loaded):
    at = datetime(2025, 1, day, 23, 30)
    return (rental_id, 1, start, end, at, at, 60, None, None, datetime(2025, 2, loaded))


def _runs(spark, folder, table):
    return {tuple(r) for r in spark.read.parquet(f"{folder}/{table}").selectExpr("run", "CAST(ride_day AS STRING)").distinct().collect()}


def test_a_later_copy_moves_a_hire_to_another_day(spark, tmp_path):
    folder = str(tmp_path / "counts")
    load = lambda *hires: load_daily_pair_counts(spark.createDataFrame(hires, schemas.HIRES), folder)
    first = [_hire(1, 5, 7, 8, 1), _hire(2, 5, 7, 8, 1), _hire(3, 6, 7, 7, 1), _hire(None, 6, 7, 7, 1)]
    load(*first)
    assert rows(daily_pair_counts(spark, folder)) == [(date(2025, 1, 5), 7, 8, 2), (date(2025, 1, 6), 7, 7, 1)]
    load(*first)  # again: nothing is written
    assert {run for run, _ in _runs(spark, folder, "counts")} == {1}
    load(_hire(3, 9, 7, None, 3), _hire(2, 5, 1, 1, 0 + 1), _hire(1, 5, 8, 8, 2))  # no longer a ride; an older copy; another pair
    assert rows(daily_pair_counts(spark, folder)) == [(date(2025, 1, 5), 7, 8, 1), (date(2025, 1, 5), 8, 8, 1)]
    assert {day for run, day in _runs(spark, folder, "counts") if run == 2} == {"2025-01-05", "2025-01-06", "2025-01-09"}


@pytest.mark.parametrize("parts", [1, 2, 5])
def test_daily_counts_do_not_depend_on_the_loads(spark, data_root, tmp_path, monkeypatch, parts):
    monkeypatch.setattr(keyed_tables, "IDS_PER_PART", 500)
    tables, folder = f"{data_root}/sf0.001", str(tmp_path / "counts")
    hires = spark.read.schema(schemas.HIRES).parquet(f"{tables}/cycle_hire.parquet").where("start_time < '2024-01-12'")
    loads = [hires.where(f"pmod(xxhash64(*), {parts}) = {i}") for i in range(parts)]
    random.Random(parts).shuffle(loads)
    for load in [*loads, loads[0]]:
        load_daily_pair_counts(load, folder)
    assert _runs(spark, folder, "counts")
    whole = str(tmp_path / "whole")
    load_daily_pair_counts(hires, whole)
    assert rows(daily_pair_counts(spark, folder)) == rows(daily_pair_counts(spark, whole))


def test_a_large_part_is_written_by_several_tasks(spark, tmp_path):
    folder, size = str(tmp_path / "counts"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    hires = spark.range(20_000).selectExpr(
        "id AS rental_id", "id AS bike_id", "id % 7 AS start_station_id", "id % 5 AS end_station_id", "timestamp'2025-01-05 12:00:00' AS start_time",
        "timestamp'2025-01-05 13:00:00' AS end_time", "3600L AS duration_s", "'' AS start_station_name", "'' AS end_station_name", "timestamp'2025-02-01 00:00:00' AS loaded_at",
    )
    before = spark.conf.get(size)
    spark.conf.set(size, "20k")
    try:
        load_daily_pair_counts(hires, folder)
    finally:
        spark.conf.set(size, before)
    table = spark.read.parquet(f"{folder}/hires")
    assert table.select("part").distinct().count() == 1
    assert len(table.inputFiles()) > 1
    counts = rows(daily_pair_counts(spark, folder))
    assert len(counts) == 35 and sum(r[-1] for r in counts) == 20_000


def test_a_run_that_ends_before_its_last_table_is_repeated(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "counts")
    hires = spark.createDataFrame([_hire(1, 5, 7, 8, 1)], schemas.HIRES)

    def stop(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(keyed_tables.Changes, "written", stop)
        load_daily_pair_counts(hires, folder)
    load_daily_pair_counts(hires, folder)
    assert rows(daily_pair_counts(spark, folder)) == [(date(2025, 1, 5), 7, 8, 1)]


@pytest.mark.parametrize("parts", [1, 3])
def test_imports_do_not_depend_on_the_deliveries(spark, data_root, tmp_path, monkeypatch, parts):
    monkeypatch.setattr(keyed_tables, "IDS_PER_PART", 2000)
    tables, folder = f"{data_root}/odd", str(tmp_path / "import")
    lines = spark.read.parquet(f"{tables}/hire_export.parquet")
    for i in [*reversed(range(parts)), 0]:
        import_hires(lines.where(f"pmod(line_id, {parts}) = {i}"), folder)
    result = duck_connection(tables).execute(reference_sql("import_hires"))
    want = [tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r) for r in result.fetchall()]
    assert_same_rows(imported_hires(spark, folder), want, [d[0] for d in result.description])
    rejected = quarantined_lines(spark, folder)
    assert rejected.count() == rejected.select("line_id").distinct().count() > 0
