"""Report line formats."""

import random

from pyspark.sql import functions as F

from odflow.functions import formatting
from odflow.plans import reports


def test_count_line(spark):
    df = spark.createDataFrame([(1, 2, 5), (-3, 0, 1)], "start_station_id long, end_station_id long, ride_count long")
    assert sorted(r.value for r in reports.ride_count_lines(df).collect()) == ["-3,0,1", "1,2,5"]


def test_distance_line(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 1.234567)], "start_station_id long, end_station_id long, ride_count long, total_distance double"
    )
    assert [r.value for r in reports.distance_lines(df).collect()] == ["1,2,3,1.234567"]


def test_six_decimals_rounding_and_no_grouping(spark):
    values = [0.0078125, 1234567.125, 1e-7, 0.0, 2.5e-6, 12345678901234.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(formatting.six_decimals(F.col("x")).alias("s")).collect()]
    assert got == ["0.007812", "1234567.125000", "0.000000", "0.000000", "0.000003", "12345678901234.500000"]


def test_six_decimals_matches_correct_rounding_on_ties(spark):
    rng = random.Random(7)
    # Values whose decimal expansion sits near a seventh-decimal 5, and random ones.
    values = [rng.randint(0, 10**9) / 10**6 + 5e-7 for _ in range(2000)]
    values += [rng.uniform(0, 5000) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select("x", formatting.six_decimals(F.col("x")).alias("s")).orderBy("x").collect()]
    want = ["%.6f" % v for v in sorted(values)]
    assert got == want
