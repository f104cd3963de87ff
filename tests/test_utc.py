"""Days and hours are those of UTC in every session."""

import pytest
from pyspark.sql import functions as F

from odflow.plans import catalog


@pytest.mark.parametrize("name", ["late_hires", "daily_pair_counts", "station_demand_forecast", "station_stock", "dated_pair_distances"])
def test_results_do_not_follow_the_session_time_zone(spark, data_root, name):
    found = []
    for zone in ("America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = getattr(catalog, name)(spark, f"{data_root}/sf0.001")
            columns = [F.unix_micros(f.name) if f.dataType.typeName() == "timestamp" else F.round(f.name, 9) if f.dataType.typeName() == "double" else F.col(f.name) for f in df.schema]
            found.append(sorted(map(tuple, df.select(*columns).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] and found[0]
