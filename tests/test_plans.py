"""Physical plan checks: pruning, pushdown, partial aggregation, broadcast, single parse."""

import re
import time

import pytest
from pyspark.sql import functions as F

from odflow.plans import catalog


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hire_scan_reads_two_columns_with_pushed_filters(spark, tables):
    plan = _plan(catalog.pair_counts(spark, tables))
    assert "ReadSchema: struct<start_station_id:bigint,end_station_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(start_station_id), IsNotNull(end_station_id)]" in plan


def test_counting_aggregates_partially_before_the_shuffle(spark, tables):
    plan = _plan(catalog.pair_distances(spark, tables))
    assert "partial_count(1)" in plan
    assert plan.count("Exchange hashpartitioning(start_station_id") == 1


def test_station_lookup_is_broadcast_and_distance_follows_aggregation(spark, tables):
    plan = _plan(catalog.pair_distances(spark, tables))
    assert plan.count("BroadcastHashJoin") == 2
    # The Arrow UDF sits above the joins, i.e. it only sees counted pairs.
    assert plan.index("ArrowEvalPython") < plan.index("BroadcastHashJoin")


def test_export_lines_are_parsed_once(spark, tables):
    for name in ("valid_rides_json", "rejected_export_records", "export_pair_counts"):
        plan = _plan(getattr(catalog, name)(spark, tables))
        # The parse has a projection of its own and appears exactly once.
        assert plan.count("from_json(") == 1, name
        assert "Generate inline" in plan, name


def test_filter_on_total_distance_plans_quickly(spark, tables):
    start = time.perf_counter()
    df = catalog.pair_distances(spark, tables).where(F.col("total_distance") >= 100)
    df._jdf.queryExecution().executedPlan()
    assert time.perf_counter() - start < 10


def test_same_result_without_broadcast(spark, tables):
    want = sorted(tuple(r) for r in catalog.pair_distances(spark, tables).collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = catalog.pair_distances(spark, tables)
        assert "BroadcastHashJoin" not in _plan(df)
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert got == want


def test_filter_on_distance_calls_the_solver_once(spark, tables):
    plan = _plan(catalog.distant_pairs(spark, tables))
    assert plan.count("ArrowEvalPython") == 1
    # A filter on an id still reaches the hire scan.
    plan = _plan(catalog.pair_distances(spark, tables).where(F.col("start_station_id") == 256))
    lines = plan.split("\n")
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "start_station_id" in line)
    assert re.search(r"\(start_station_id#\d+L = 256\)", lines[scan - 1])
