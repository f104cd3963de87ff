"""Station feed parsing, the one-location-per-id lookup and conflicting ids."""

import math

from odflow.operators import stations
from tests.helpers import rows

FEED = "snapshot_id long, id string, latitude string, longitude string"
STATIONS = "id long, latitude double, longitude double"


def _parse(spark, data):
    out = stations.parse_station_feed(spark.createDataFrame(data, FEED))
    return {r.snapshot_id: r for r in out.collect()}


def test_id_conversion(spark):
    # Made-up feed snapshots with the id spellings a feed delivers.
    got = _parse(spark, [
        (1, "7", "51.5", "-0.1"), (2, " 14 ", "51.5", "-0.1"), (3, "+14", "51.5", "-0.1"),
        (4, "14.0", "51.5", "-0.1"), (5, "", "51.5", "-0.1"), (6, "invalid", "51.5", "-0.1"),
        (7, "-3", "51.5", "-0.1"), (8, "9223372036854775808", "51.5", "-0.1"),
        (9, "\t42\n", "51.5", "-0.1"), (10, "1e2", "51.5", "-0.1"),
    ])
    assert [got[i].id for i in range(1, 11)] == [7, 14, 14, None, None, None, -3, None, 42, None]
    assert [got[i].reason for i in (1, 2, 3, 7, 9)] == [None] * 5
    assert {got[i].reason for i in (4, 5, 6, 8, 10)} == {"unparseable_field"}


def test_coordinate_conversion(spark):
    texts = ["51.5", " 51.5 ", "nan", "NaN", "-nan", "inf", "-Infinity", "+INF", ".5", "5.", "-1E-3",
             "n/a", "", "51.5d", "0x1p3", "91.5", "1_000"]
    got = _parse(spark, [(i, "1", t, "0") for i, t in enumerate(texts)])
    lat = [got[i].latitude for i in range(len(texts))]
    assert lat[0] == 51.5 and lat[1] == 51.5
    assert math.isnan(lat[2]) and math.isnan(lat[3]) and math.isnan(lat[4])
    assert lat[5] == math.inf and lat[6] == -math.inf and lat[7] == math.inf
    assert lat[8:11] == [0.5, 5.0, -0.001]
    assert lat[11:15] == [None] * 4
    assert lat[15] == 91.5
    assert lat[16] is None


def test_missing_before_unparseable(spark):
    got = _parse(spark, [(1, None, "x", "0"), (2, "1", None, "0"), (3, "1", "51", None), (4, "x", "51", "0"),
                         (5, "1", "", "0")])
    assert [got[i].reason for i in range(1, 6)] == ["missing_field"] * 3 + ["unparseable_field"] * 2


def test_locations_and_rejections_cover_every_snapshot(spark):
    data = [(i, str(i % 7) if i % 5 else "bad", "51.5" if i % 3 else None, "-0.1") for i in range(60)]
    df = spark.createDataFrame(data, FEED)
    kept = {r.snapshot_id for r in stations.station_feed_locations(df).collect()}
    rejected = {r.snapshot_id for r in stations.rejected_station_snapshots(df).collect()}
    assert kept.isdisjoint(rejected) and kept | rejected == set(range(60))


def test_lookup_takes_smallest_location_nan_last(spark):
    nan = float("nan")
    df = spark.createDataFrame([
        (1, 51.5, -0.12), (1, 51.4, 0.5), (1, 51.4, -0.3), (1, None, -1.0),
        (2, nan, 0.0), (2, 51.6, 0.1),
        (3, nan, 1.0), (3, nan, nan),
        (4, 51.5, -0.1), (4, 51.5, -0.1),
        (5, None, 1.0), (6, 91.0, 0.0),
    ], STATIONS)
    got = {r.id: (r.latitude, r.longitude) for r in stations.station_lookup(df).collect()}
    assert set(got) == {1, 2, 3, 4, 6}
    assert got[1] == (51.4, -0.3)
    assert got[2] == (51.6, 0.1)
    assert math.isnan(got[3][0]) and got[3][1] == 1.0
    assert got[4] == (51.5, -0.1)
    assert got[6] == (91.0, 0.0)


def test_conflicting_station_ids(spark):
    nan = float("nan")
    df = spark.createDataFrame([
        (1, 51.5, -0.1), (1, 51.5, -0.1), (1, 51.6, -0.1), (1, None, None),
        (2, 51.5, -0.1), (2, 51.5, -0.1),
        (3, nan, 0.0), (3, nan, 0.0),
        (4, 0.0, 0.0), (4, -0.0, 0.0),
        (5, 1.0, 1.0), (5, 2.0, 2.0), (5, 3.0, None),
    ], STATIONS)
    assert rows(stations.conflicting_station_ids(df)) == [(1, 2, 4), (5, 2, 3)]


def test_a_text_table_gives_the_locations_that_convert(spark):
    # Made-up station rows read from a table of text columns.
    texts = [("1", "51.5074", "-0.1278"), (" 2 ", "51.5155", "-0.0922"), ("invalid", "51.5074", "-0.1278"), ("3", "n/a", "0"), ("4", None, "0"), ("14.0", "1", "1")]
    df = spark.createDataFrame(texts, "id string, latitude string, longitude string")
    assert rows(stations.station_lookup(df)) == [(1, 51.5074, -0.1278), (2, 51.5155, -0.0922)]
