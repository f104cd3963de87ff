"""Which hires count as rides, and the quarantine of the others."""

from odflow.operators import rides
from tests.helpers import rows

SCHEMA = "rental_id long, start_station_id long, end_station_id long"


def test_both_ids_required_extra_columns_ignored(spark):
    df = spark.createDataFrame([(123, 1, 2), (123, 1, None), (123, None, 2)], SCHEMA)
    assert rows(rides.valid_rides(df)) == [(1, 2)]


def test_same_station_zero_and_negative_ids_kept_for_counts(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 0, -1), (3, -5, 0)], SCHEMA)
    assert rows(rides.valid_rides(df)) == [(-5, 0), (0, -1), (1, 1)]


def test_non_loop_drops_same_station(spark):
    df = spark.createDataFrame([(1, 1, 2), (2, 2, 1), (3, 1, 1), (4, None, 2)], SCHEMA)
    assert rows(rides.valid_rides_non_loop(df)) == [(1, 2), (2, 1)]


def test_repeated_hires_are_kept_as_a_multiset(spark):
    df = spark.createDataFrame([(1, 1, 2)] * 3 + [(1, 1, 1)] * 2, SCHEMA)
    assert rows(rides.valid_rides(df)) == [(1, 1)] * 2 + [(1, 2)] * 3
    assert rows(rides.valid_rides_non_loop(df)) == [(1, 2)] * 3


def test_rejected_rides_first_reason_wins(spark):
    df = spark.createDataFrame(
        [(1, None, None), (2, 7, None), (3, None, 7), (4, 7, 7), (4, 7, 7), (5, 7, 8)], SCHEMA
    )
    assert rows(rides.rejected_rides(df)) == [
        (1, None, None, "missing_id"),
        (2, 7, None, "missing_id"),
        (3, None, 7, "missing_id"),
        (4, 7, 7, "same_station"),
        (4, 7, 7, "same_station"),
    ]


def test_kept_plus_rejected_equals_input(spark):
    data = [(i, (i % 5) or None, i % 3) for i in range(200)]
    df = spark.createDataFrame(data, SCHEMA)
    assert rides.valid_rides_non_loop(df).count() + rides.rejected_rides(df).count() == len(data)


def test_only_integers_are_station_ids(spark):
    text = spark.createDataFrame([(1, "1", "2"), (2, "invalid", "2")], "rental_id long, start_station_id string, end_station_id string")
    assert rides.valid_rides(text).count() == 0
    assert {r.reason for r in rides.rejected_rides(text).collect()} == {"non_integer_id"}
    small = spark.createDataFrame([(1, 2), (None, 2)], "start_station_id int, end_station_id smallint")
    assert rides.valid_rides(small).dtypes == [("start_station_id", "bigint"), ("end_station_id", "bigint")]
    assert [tuple(r) for r in rides.valid_rides(small).collect()] == [(1, 2)]
