"""Import of exported hire lines; all records are made up for the test."""

from datetime import datetime

from odflow.plans.imports import import_hires, imported_hires, quarantined_lines
from tests.helpers import rows

LINES = "line_id long, record string"
GOOD = '{"rental_id": 1, "bike_id": 5, "start_station_id": 2, "end_station_id": 3, "duration": 60, "start_date": "2025-01-02 03:04:05 UTC"}'


def test_each_hire_is_imported_once_from_its_last_line(spark, tmp_path):
    data = [
        (1, GOOD),
        (2, '{"start_station_id": 7, "rental_id": 1}'),                                           # delivered again, changed
        (3, ' {"rental_id":2,"bike_id":"5","start_station_id":14.0,"end_station_id":0,"duration":-1,"start_date":"2025-02-30 00:00:00 UTC"} '),
        (4, '{"rental_id": "3"}'), (5, '{"rental_id": null}'), (6, "{}"), (7, ""), (8, GOOD + "]}"), (9, f"[{GOOD}]"),
        (10, '{"rental_id": 9223372036854775808}'),
        (11, GOOD.replace('"rental_id": 1', '"rental_id": 4')),
    ]
    folder = str(tmp_path / "import")
    import_hires(spark.createDataFrame(data, LINES), folder)
    assert rows(imported_hires(spark, folder)) == [
        (1, None, 7, None, None, None), (2, None, None, 0, None, -1), (4, 5, 2, 3, datetime(2025, 1, 2, 3, 4, 5), 60),
    ]
    assert rows(quarantined_lines(spark, folder)) == [
        (4, "non_integer_id"), (5, "missing_id"), (6, "missing_id"), (7, "malformed_record"), (8, "malformed_record"),
        (9, "malformed_record"), (10, "non_integer_id"),
    ]


def test_a_repeated_import_writes_nothing(spark, tmp_path):
    lines, folder = spark.createDataFrame([(1, GOOD), (2, "")], LINES), str(tmp_path / "import")
    for _ in range(2):
        import_hires(lines, folder)
        assert imported_hires(spark, folder).count() == 1 and quarantined_lines(spark, folder).count() == 1
    assert spark.read.parquet(f"{folder}/hires").select("run").distinct().count() == 1


def test_no_lines_give_an_empty_table(spark, tmp_path):
    import_hires(spark.createDataFrame([], LINES), str(tmp_path / "import"))
    assert imported_hires(spark, str(tmp_path / "import")).count() == 0
