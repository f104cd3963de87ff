"""Station communities against every single move and merger."""

import itertools
import random
from collections import Counter

import pytest

from odflow.plans import catalog
from odflow.plans.communities import station_communities

SCHEMA = "start_station_id long, end_station_id long"


def _check(hires, found):
    """No move of one station and no merger of two groups raises the quality by more than 1e-9."""
    links, ends = Counter(), Counter()
    for a, b in hires:
        if a is not None and b is not None and a != b:
            links[a, b] += 1
            links[b, a] += 1
            ends[a] += 1
            ends[b] += 1
    assert found.keys() == ends.keys()
    both, totals, near, between = sum(ends.values()), Counter(), Counter(), Counter()
    for station, group in found.items():
        totals[group] += ends[station]
        assert group == min(s for s, g in found.items() if g == group)
    for (a, b), n in links.items():
        near[a, found[b]] += n
        between[found[a], found[b]] += n
    for station, home in found.items():
        for group in [*totals, None]:
            if group != home:
                gain = 2 * (near[station, group] - near[station, home]) / both
                gain -= 2 * ends[station] * (totals[group] - totals[home] + ends[station]) / both**2
                assert gain <= 1e-9
    for a, b in itertools.combinations(totals, 2):
        assert 2 * between[a, b] / both - 2 * totals[a] * totals[b] / both**2 <= 1e-9


def test_planted_groups_are_found(spark):
    """Made-up hires: three groups of eight stations, one ride in ten leaves its group, and two stations apart from all."""
    r = random.Random(2)
    hires = []
    for _ in range(3000):
        a, group = r.randrange(24), r.randrange(3)
        hires.append((a - 5, (r.randrange(8) + 8 * (a // 8 if r.random() < 0.9 else group)) - 5))
    hires += [(100, 101), (None, 3), (3, None), (7, 7), (500, 500)]
    for rows in (hires, hires[::-1]):
        found = {g.station_id: g.community for g in station_communities(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert found == {s: (s + 5) // 8 * 8 - 5 for s in range(-5, 19)} | {100: 100, 101: 100}
    _check(hires, found)


@pytest.mark.parametrize("hires", [[], [(4, 4), (None, 1)]])
def test_no_rides_have_no_communities(spark, hires):
    assert station_communities(spark.createDataFrame(hires, SCHEMA)).collect() == []


def test_no_change_improves_the_communities_of_the_table(spark, data_root):
    hires = catalog.scan_rides(spark, f"{data_root}/odd").select("start_station_id", "end_station_id").toArrow()
    found = catalog.station_communities(spark, f"{data_root}/odd").toArrow()
    assert found.num_rows > 1
    _check(zip(*(hires[c].to_pylist() for c in hires.column_names)), dict(zip(*(found[c].to_pylist() for c in found.column_names))))
