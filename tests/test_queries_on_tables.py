"""Named queries over the test tables: reference SQL, laws and brute force."""

import numpy as np
import pandas as pd
import pytest
from odflow.plans import catalog

WITH_SQL = [
    "scan_rides", "scan_stations", "text_sink_roundtrip", "rejected_rows", "valid_rides", "valid_rides_non_loop", "valid_rides_json", "station_locations", "station_lookup",
    "rejected_rides", "rejected_export_records", "rejected_stations", "rejected_pairs", "validation_summary",
    "conflicting_station_ids", "pair_counts", "pair_counts_non_loop", "pair_locations", "ride_count_report",
    "ride_count_job", "export_pair_counts", "station_activity", "pair_flow_balance",
    "hire_duplicates",
    "pair_durations",
    "late_hires",
    "bike_relocations",
    "daily_pair_counts",
    "import_hires",
    "overlapping_hires",
    "bikes_at_hire_start",
]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_distance_job_writes_the_report_lines(spark, tables):
    job = sorted(catalog.distance_job(spark, tables).toPandas().value)
    report = sorted(catalog.distance_report(spark, tables).toPandas().value)
    assert job == report


def test_pair_distance_laws(spark, tables):
    total = catalog.pair_total_distance(spark, tables).toPandas()
    assert (total.total_distance == total.ride_count * total.distance_km).all()
    assert (total.distance_km >= 0).all()
    one_way = total.set_index(["start_station_id", "end_station_id"]).distance_km
    back = one_way.copy()
    back.index = back.index.swaplevel()
    common = one_way.index.intersection(back.index)
    assert len(common) > 0
    assert (one_way.loc[common].to_numpy() == back.loc[common].to_numpy()).all()
    got = catalog.pair_distances(spark, tables).toPandas()
    ratio = got.assign(d=got.total_distance / got.ride_count).set_index(["start_station_id", "end_station_id"]).d
    back = ratio.copy()
    back.index = back.index.swaplevel()
    common = ratio.index.intersection(back.index)
    assert np.allclose(ratio.loc[common].to_numpy(), back.loc[common].to_numpy(), rtol=1e-12, atol=0)


def test_rejected_and_reported_pairs_partition_the_counted_pairs(spark, tables):
    counted = catalog.pair_counts_non_loop(spark, tables).toPandas()
    reported = catalog.pair_distances(spark, tables).toPandas()
    rejected = catalog.rejected_pairs(spark, tables).toPandas()
    keys = ["start_station_id", "end_station_id"]
    both = pd.concat([reported[keys], rejected[keys]])
    assert not both.duplicated().any()
    assert len(both) == len(counted)
    assert set(map(tuple, both.to_numpy())) == set(map(tuple, counted[keys].to_numpy()))


def test_validation_summary_reconciles(spark, tables):
    m = dict(catalog.validation_summary(spark, tables).toPandas().to_numpy())
    assert m["rides_read"] == m["rides_missing_id"] + m["rides_same_station"] + m["rides_kept"]
    assert m["pairs_counted"] == (
        m["pairs_missing_start_location"] + m["pairs_missing_end_location"]
        + m["pairs_invalid_coordinates"] + m["pairs_reported"]
    )


def test_distant_pairs_subset_of_pair_distances(spark, tables):
    distant = catalog.distant_pairs(spark, tables).toPandas()
    assert (distant.total_distance >= catalog.DISTANT_PAIR_KM).all()
    full = catalog.pair_distances(spark, tables).toPandas()
    want = full[full.total_distance >= catalog.DISTANT_PAIR_KM]
    assert sorted(map(tuple, distant.to_numpy())) == sorted(map(tuple, want.to_numpy()))


def test_approx_report_within_tolerance(spark, tables):
    approx = catalog.approx_distance_report(spark, tables).toPandas()
    exact = catalog.pair_distances(spark, tables).toPandas()
    merged = approx.merge(exact, on=["start_station_id", "end_station_id"], suffixes=("", "_x"))
    assert len(merged) == len(approx) == len(exact)
    assert (merged.ride_count == merged.ride_count_x).all()
    zero = merged.total_distance_x == 0
    assert (merged.total_distance[zero] == 0).all()
    rel = (merged.total_distance - merged.total_distance_x).abs() / merged.total_distance_x
    assert (rel[~zero] <= 0.005).all()


def test_counts_sum_to_rides_and_rows_reconcile(spark, tables):
    hires = spark.read.parquet(f"{tables}/cycle_hire.parquet")
    valid = catalog.valid_rides(spark, tables).count()
    assert catalog.pair_counts(spark, tables).agg({"ride_count": "sum"}).first()[0] == valid
    missing = hires.where("start_station_id IS NULL OR end_station_id IS NULL").count()
    assert valid + missing == hires.count()
    non_loop = catalog.valid_rides_non_loop(spark, tables).count()
    assert non_loop + catalog.rejected_rides(spark, tables).count() == hires.count()
    json_rides = catalog.valid_rides_json(spark, tables).count()
    assert catalog.export_pair_counts(spark, tables).agg({"ride_count": "sum"}).first()[0] == json_rides
    lines = spark.read.parquet(f"{tables}/hire_export.parquet").count()
    assert json_rides + catalog.rejected_export_records(spark, tables).count() == lines
    snapshots = spark.read.parquet(f"{tables}/station_feed.parquet").count()
    kept = catalog.station_locations(spark, tables).count()
    assert kept + catalog.rejected_stations(spark, tables).count() == snapshots


def test_results_do_not_depend_on_partitioning(spark, tables):
    want_counts = sorted(tuple(r) for r in catalog.pair_counts(spark, tables).collect())
    want_lines = sorted(r.value for r in catalog.distance_report(spark, tables).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    old_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for partitions, split in (("1", "1m"), ("13", "64k")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            assert sorted(tuple(r) for r in catalog.pair_counts(spark, tables).collect()) == want_counts
            assert sorted(r.value for r in catalog.distance_report(spark, tables).collect()) == want_lines
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_bytes)
