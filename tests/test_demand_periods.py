"""Periods of steady demand against every possible cut."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from odflow.plans import catalog
from odflow.plans.demand_periods import demand_periods, steady_periods
from tests.helpers import rows


def _every_cut(counts, price):
    def cost(edges):
        periods = [(sum(counts[a:b]), b - a) for a, b in itertools.pairwise(edges)]
        return sum(price - (2 * s * math.log(s / n) if s else 0) for s, n in periods)

    inner = range(1, len(counts))
    cuts = [(0, *some, len(counts)) for k in range(len(counts)) for some in itertools.combinations(inner, k)]
    least = min(map(cost, cuts))
    return min(c for c in cuts if cost(c) <= least + 1e-9)


@pytest.mark.parametrize("price", [0.0, 2.0, 10.0])
def test_the_cut_is_the_cheapest_of_all(price):
    random = np.random.default_rng(3)
    cases = [random.poisson(random.choice([0.3, 4, 30], n)) for n in (1, 2, 5, 9) for _ in range(15)]
    for counts in [*cases, np.zeros(6, int), np.array([5, 5, 5, 5]), np.array([9, 0, 9, 0, 9])]:
        assert tuple(steady_periods(counts, price)) == _every_cut(counts.tolist(), price)


def test_changes_are_found_and_steady_demand_stays_whole(spark):
    """Made-up hires: one station doubles its demand after 30 days, one stays steady, one has a single hire."""
    start = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    hires = [(1, start + dt.timedelta(days=d)) for d in range(60) for _ in range(10 if d < 30 else 20)]
    hires += [(-2, start + dt.timedelta(days=d)) for d in range(60) for _ in range(7 + d % 3)]
    hires += [(3, start + dt.timedelta(days=59)), (None, start - dt.timedelta(days=9))]
    day = [dt.date(2025, 3, 1) + dt.timedelta(days=d) for d in range(60)]
    got = rows(demand_periods(spark.createDataFrame(hires, "start_station_id long, start_time timestamp")))
    assert got == [(-2, day[0], day[59], 480), (1, day[0], day[29], 300), (1, day[30], day[59], 600), (3, day[0], day[59], 1)]


def test_no_hires_have_no_periods(spark):
    assert rows(demand_periods(spark.createDataFrame([], "start_station_id long, start_time timestamp"))) == []


def test_periods_cover_the_span_of_the_table_once(spark, data_root):
    got = rows(catalog.demand_periods(spark, f"{data_root}/odd"))
    hires = catalog.scan_rides(spark, f"{data_root}/odd").where("start_station_id IS NOT NULL")
    assert sum(r[3] for r in got) == hires.count()
    spans = set()
    for _, periods in itertools.groupby(got, key=lambda r: r[0]):
        periods = list(periods)
        assert all(b[1] - a[2] == dt.timedelta(days=1) for a, b in itertools.pairwise(periods))
        spans.add((periods[0][1], periods[-1][2]))
    assert len(spans) == 1
