"""The demand forecast against the plain average and what really happened."""

import datetime

import pytest
from pyspark.sql import functions as F

from odflow.operators.rides import START
from odflow.plans import catalog, operations
from tests.conftest import duck_connection

COMPARED = """
WITH past AS (
    SELECT start_station_id AS s, hour(start_time) AS h, count(*) AS n FROM cycle_hire
    WHERE start_station_id IS NOT NULL AND start_time < TIMESTAMP '2025-12-04' GROUP BY ALL
), days AS (
    SELECT date_diff('day', min(start_time)::DATE, DATE '2025-12-04') AS n FROM cycle_hire WHERE start_station_id IS NOT NULL
), real AS (
    SELECT start_station_id AS s, date_trunc('hour', start_time) AS t, count(*) AS n FROM cycle_hire GROUP BY ALL
)
SELECT avg((expected_departures - coalesce(real.n, 0)) ** 2), avg((coalesce(past.n, 0) / days.n - coalesce(real.n, 0)) ** 2),
    count(*), count(DISTINCT station_id), min(expected_departures)
FROM forecast CROSS JOIN days
LEFT JOIN past ON past.s = station_id AND past.h = hour(hour_start)
LEFT JOIN real ON real.s = station_id AND real.t = hour_start
"""


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_forecast_is_as_good_as_the_plain_average(spark, data_root, size):
    tables = f"{data_root}/{size}"
    forecast = catalog.station_demand_forecast(spark, tables).withColumn("hour_start", F.col("hour_start").cast("timestamp_ntz")).toArrow()
    con = duck_connection(tables)
    con.register("forecast", forecast)
    error, plain, rows, stations, least = con.execute(COMPARED).fetchone()
    assert error <= 1.01 * plain
    assert rows == stations * 28 * 24 == forecast.num_rows and least >= 0


def test_forecast_learns_only_from_the_past(spark):
    # Made-up hires: one a day at 8, and later ones that must not count.
    at = lambda day, hour: datetime.datetime(2025, 3, day, hour)
    rows = [(1, at(d, 8)) for d in range(1, 15)] + [(1, at(15, 9)), (2, at(16, 8)), (None, at(2, 8)), (3, None)]
    hires = spark.createDataFrame(rows, f"{START} long, start_time timestamp")
    forecast = lambda h: operations.station_demand_forecast(operations.departure_profile(h, "2025-03-15"), "2025-03-15", 2)
    got = {(r.station_id, r.hour): r.expected_departures for r in forecast(hires).withColumn("hour", F.hour("hour_start")).collect()}
    assert got == {(1, h): float(h == 8) for h in range(24)}
    assert forecast(hires.limit(0)).count() == 0
