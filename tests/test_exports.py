"""Rides from raw exported JSON lines, and the quarantine of the rest."""

from odflow.operators import exports

SCHEMA = "line_id long, record string"

# Made-up export lines covering each rule.
LINES = [
    (1, '{"start_station_id": 1, "end_station_id": 2}', (1, 2, None)),
    (2, '{"rental_id": 9, "end_station_id": -2,"start_station_id":0, "note": "caf\\u00e9"}', (0, -2, None)),
    (3, '  {"start_station_id": 3, "end_station_id": 3}\t\n', (3, 3, None)),
    (4, '{"start_station_id": 9223372036854775807, "end_station_id": -9223372036854775808}',
     (9223372036854775807, -9223372036854775808, None)),
    (5, '{"start_station_id": "14", "end_station_id": 2}', (None, None, "non_integer_id")),
    (6, '{"start_station_id": 14.0, "end_station_id": 2}', (None, None, "non_integer_id")),
    (7, '{"start_station_id": true, "end_station_id": 2}', (None, None, "non_integer_id")),
    (8, '{"start_station_id": 1e2, "end_station_id": 2}', (None, None, "non_integer_id")),
    (9, '{"start_station_id": 9223372036854775808, "end_station_id": 2}', (None, None, "non_integer_id")),
    (10, '{"start_station_id": null, "end_station_id": 2}', (None, None, "missing_id")),
    (11, '{"end_station_id": 2}', (None, None, "missing_id")),
    (12, '{"start_station_id": "x", "end_station_id": null}', (None, None, "missing_id")),
    (13, '', (None, None, "malformed_record")),
    (14, '   ', (None, None, "malformed_record")),
    (15, '{"start_station_id": 1, "end_sta', (None, None, "malformed_record")),
    (16, '[{"start_station_id": 1, "end_station_id": 2}]', (None, None, "malformed_record")),
    (17, '{"start_station_id": 1, "end_station_id": 2} trailing', (None, None, "malformed_record")),
    (18, '{"start_station_id": 1, "end_station_id": 2}{"a": 1}', (None, None, "malformed_record")),
    (19, 'null', (None, None, "malformed_record")),
    (20, '{"start_station_id": 01, "end_station_id": 2}', (None, None, "malformed_record")),
    (21, '{"start_station_id": {"id": 1}, "end_station_id": 2}', (None, None, "non_integer_id")),
    (22, "{'start_station_id': 1, 'end_station_id': 2}", (None, None, "malformed_record")),
    (23, '{"start_station_id": NaN, "end_station_id": 2}', (None, None, "malformed_record")),
    (24, '{"start_station_id": 1, "end_station_id": 2,}', (None, None, "malformed_record")),
    (25, '{"start_station_id": 1, "end_station_id": 2, "Start_Station_Id": "x"}', (1, 2, None)),
    (28, '{"start_station_id": 1, "end_station_id": 2}, {"record_end": 1}] }', (None, None, "malformed_record")),
    (27, '{"start_station_id": 1, "end_station_id": 2}]}', (None, None, "malformed_record")),
    (28, '{"start_station_id": 1, "end_station_id": 2}] [{"a": 1}', (None, None, "malformed_record")),
    (29, '{"start_station_id": 1, "end_station_id": 2}]{}', (None, None, "malformed_record")),
    (30, '{"start_station_id": 1, "end_station_id": 2}, {"a": 1}', (None, None, "malformed_record")),
    (31, '{"start_station_id": 1, "end_station_id": 2, "record_end": "x"}', (1, 2, None)),
    (26, '{"Start_Station_Id": 1, "end_station_id": 2}', (None, None, "missing_id")),
]


def test_each_line_is_classified(spark):
    df = spark.createDataFrame([(i, rec) for i, rec, _ in LINES], SCHEMA)
    got = {r.line_id: (r.start_station_id, r.end_station_id, r.reason) for r in exports.classify_export_lines(df).collect()}
    assert got == {i: want for i, _, want in LINES}


def test_valid_and_rejected_partition_the_lines(spark):
    df = spark.createDataFrame([(i, rec) for i, rec, _ in LINES] * 2, SCHEMA)
    valid = exports.valid_export_rides(df).count()
    rejected = exports.rejected_export_lines(df).count()
    rides = sum(1 for _, _, want in LINES if want[2] is None)
    assert valid == 2 * rides and valid + rejected == 2 * len(LINES)
