"""Station activity and pair flow balance on hand-built hires."""

from odflow.plans import flows
from tests.helpers import rows

HIRES = "rental_id long, start_station_id long, end_station_id long"


def test_station_activity_counts_both_ends_and_round_trips(spark):
    data = [(1, 1, 2), (2, 1, 2), (3, 2, 1), (4, 3, 3), (4, 3, 3), (5, None, 1), (6, 1, None), (7, 0, -1)]
    got = rows(flows.station_activity(spark.createDataFrame(data, HIRES)))
    # station, departures, arrivals, round trips
    assert got == [(-1, 0, 1, 0), (0, 1, 0, 0), (1, 2, 1, 0), (2, 1, 2, 0), (3, 2, 2, 2)]


def test_pair_flow_balance_per_unordered_pair(spark):
    data = [(1, 1, 2), (2, 1, 2), (3, 2, 1), (4, 5, 3), (5, 3, 3), (6, None, 2), (7, 9, 8)]
    got = rows(flows.pair_flow_balance(spark.createDataFrame(data, HIRES)))
    assert got == [(1, 2, 2, 1, 1), (3, 5, 0, 1, -1), (8, 9, 0, 1, -1)]


def test_no_rides_give_no_rows(spark):
    empty = spark.createDataFrame([], HIRES)
    assert flows.station_activity(empty).count() == 0
    assert flows.pair_flow_balance(empty).count() == 0


def test_hire_duplicates_tell_repeats_from_reloads(spark):
    from datetime import datetime

    from odflow import schemas
    from odflow.plans.duplicates import hire_duplicates

    t1, t2 = datetime(2025, 1, 1), datetime(2025, 2, 1)

    def hire(rid, start, end, loaded):
        return (rid, 9, start, end, t1, None, 60, "a", "b", loaded)

    data = [
        hire(1, 1, 2, t1), hire(1, 1, 2, t1),              # an exact repeat
        hire(2, 1, 2, t1), hire(2, 1, 2, t2),              # re-loaded later
        hire(3, 5, None, t1), hire(3, None, 5, t1),        # NULL in different places
        hire(4, 1, 2, t1),                                 # seen once
    ]
    got = rows(hire_duplicates(spark.createDataFrame(data, schemas.HIRES)))
    assert got == [(1, 2, 1, 1), (2, 2, 2, 2), (3, 2, 2, 1)]
