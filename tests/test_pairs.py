"""Counting, locating and measuring directed station pairs."""

import pytest
from pyspark.sql import functions as F

from odflow.operators import pairs, stations
from odflow.plans import reports
from tests.helpers import rows

HIRES = "rental_id long, start_station_id long, end_station_id long"
STATIONS = "id long, latitude double, longitude double"
A = (51.4994, -0.1245)
B = (51.5033, -0.1195)
A_TO_B_KM = 0.555712718


def _hires(spark, pairs_list):
    return spark.createDataFrame([(i, s, e) for i, (s, e) in enumerate(pairs_list)], HIRES)


def test_counts_per_directed_pair(spark):
    df = _hires(spark, [(1, 2)] * 3)
    assert rows(reports.pair_counts(df)) == [(1, 2, 3)]
    df = _hires(spark, [(1, 2)] * 3 + [(2, 1)] * 2 + [(1, 1)])
    assert rows(reports.pair_counts(df)) == [(1, 1, 1), (1, 2, 3), (2, 1, 2)]
    assert rows(reports.pair_counts_non_loop(df)) == [(1, 2, 3), (2, 1, 2)]


def test_ride_count_report_lines(spark):
    df = _hires(spark, [(1, 2), (1, 2), (2, 1), (1, 3), (None, 2), (1, 1)])
    assert sorted(r.value for r in reports.ride_count_report(df).collect()) == ["1,1,1", "1,2,2", "1,3,1", "2,1,1"]


def test_no_rides_give_no_lines(spark):
    empty = spark.createDataFrame([], HIRES)
    assert reports.ride_count_report(empty).count() == 0
    st = spark.createDataFrame([(1, *A)], STATIONS)
    assert reports.distance_report(empty, st).count() == 0


def test_distance_for_counted_pair(spark):
    counts = spark.createDataFrame([(1, 2, 3)], "start_station_id long, end_station_id long, ride_count long")
    lookup = spark.createDataFrame([(1, *A), (2, *B)], STATIONS)
    got = reports.pair_distances_from_lookup(counts, lookup).collect()
    assert len(got) == 1 and got[0].ride_count == 3
    assert got[0].total_distance == pytest.approx(3 * A_TO_B_KM, abs=1e-7)


def test_distance_report_lines(spark):
    df = _hires(spark, [(1, 2), (1, 2), (2, 1)])
    st = spark.createDataFrame([(1, *A), (2, *B)], STATIONS)
    assert sorted(r.value for r in reports.distance_report(df, st).collect()) == ["1,2,2,1.111425", "2,1,1,0.555713"]


def test_unknown_duplicate_and_colocated_stations(spark):
    df = _hires(spark, [(1, 2), (1, 9), (9, 1), (1, 3), (3, 1), (1, 4)])
    st = spark.createDataFrame(
        [(1, *A), (2, *B), (2, B[0] + 0.001, B[1]), (3, *A), (4, 91.0, 0.0)], STATIONS
    )
    got = {(r.start_station_id, r.end_station_id): r for r in reports.pair_distances(df, st).collect()}
    assert set(got) == {(1, 2), (1, 3), (3, 1)}
    assert got[(1, 2)].ride_count == 1
    assert got[(1, 2)].total_distance == pytest.approx(A_TO_B_KM, abs=1e-7)
    assert got[(1, 3)].total_distance == 0.0 and got[(3, 1)].total_distance == 0.0
    rejected = {(r.start_station_id, r.end_station_id): r.reason for r in reports.rejected_pairs(df, st).collect()}
    assert rejected == {
        (1, 9): "missing_end_location",
        (9, 1): "missing_start_location",
        (1, 4): "invalid_coordinates",
    }
    lines = sorted(r.value for r in reports.distance_report(df, st).collect())
    assert "1,3,1,0.000000" in lines and "3,1,1,0.000000" in lines


def test_pair_locations_copy_coordinates_and_never_multiply(spark):
    df = _hires(spark, [(1, 2)] * 4 + [(2, 5)])
    st = spark.createDataFrame([(1, *A), (1, *A), (1, 51.6, 0.0), (2, 95.0, 0.0), (5, None, 0.0)], STATIONS)
    located = reports.pair_locations(df, st).collect()
    assert [tuple(r) for r in located] == [(1, 2, 4, A[0], A[1], 95.0, 0.0)]


def test_classify_pairs_reasons_in_order(spark):
    counts = spark.createDataFrame(
        [(8, 9, 1), (1, 9, 1), (9, 1, 1), (1, 2, 1)], "start_station_id long, end_station_id long, ride_count long"
    )
    lookup = stations.station_lookup(spark.createDataFrame([(1, *A), (2, float("nan"), 0.0)], STATIONS))
    got = {(r.start_station_id, r.end_station_id): r.reason for r in pairs.classify_pairs(counts, lookup).collect()}
    assert got == {
        (8, 9): "missing_start_location",
        (1, 9): "missing_end_location",
        (9, 1): "missing_start_location",
        (1, 2): "invalid_coordinates",
    }


def test_distant_pairs_threshold(spark):
    df = _hires(spark, [(1, 2)] * 100 + [(2, 1)] * 500)
    st = spark.createDataFrame([(1, *A), (2, *B)], STATIONS)
    got = rows(reports.distant_pairs(df, st, 100.0).select("start_station_id", "end_station_id", "ride_count"))
    assert got == [(2, 1, 500)]
    assert reports.distant_pairs(df, st, 1.0).where(F.col("ride_count") == 100).count() == 1
