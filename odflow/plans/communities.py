"""Groups of stations that exchange most of their rides among themselves.

A grouping is the better, the more rides stay within its groups beyond those
that would if riders chose their destinations by traffic alone (modularity).
Every station starts as a group of its own. Stations then move to the group that
raises this quality most. Many move at once as long as most of their gains
remain, then fewer; in the end only those that don't meet in any group, so that
their gains add up. When no station gains by moving, groups merge in the same way. The search
ends when no move and no merger helps. Only counted pairs of stations are
shuffled, never hires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odflow.operators.pairs import count_pairs
from odflow.operators.rides import END, START, valid_rides_non_loop
from odflow.workspace import staged

LEAST_GAIN = 1e-10  # of quality, which is at most 1
FEWEST = 2  # of so many stations that gain by moving, at most one moves at once, so that two don't just change places
KEPT = 0.3  # part of the gains promised to single stations that must remain when they move at once


def _links(hires: DataFrame) -> DataFrame:
    """``(station_id, other_id, rides)``: rides between two stations in either direction, once from each side."""
    ends = [F.struct(F.col(a).cast("long").alias("station_id"), F.col(b).cast("long").alias("other_id")) for a, b in ((START, END), (END, START))]
    pairs = count_pairs(valid_rides_non_loop(hires))
    return pairs.select("ride_count", F.inline(F.array(*ends))).groupBy("station_id", "other_id").agg(F.sum("ride_count").alias("rides"))


def _totals(groups: DataFrame) -> DataFrame:
    return groups.groupBy("community").agg(F.sum("ends").alias("total"))


def _near(links: DataFrame, groups: DataFrame) -> DataFrame:
    """``(station_id, community, rides)``: each station's rides to and from every group it has any with."""
    others = groups.select(F.col("station_id").alias("other_id"), "community")
    return links.join(others, "other_id").groupBy("station_id", "community").agg(F.sum("rides").alias("rides"))


def _quality(near: DataFrame, groups: DataFrame, all_ends: int) -> float:
    inside = near.join(groups, ["station_id", "community"]).agg(F.sum("rides")).first()[0] or 0
    total = F.col("total").cast("decimal(19,0)")
    return inside / all_ends - int(_totals(groups).agg(F.sum(total * total)).first()[0]) / all_ends**2


def _moves(near: DataFrame, groups: DataFrame, all_ends: int, new: str) -> DataFrame:
    """``(station_id, source, target, gain)``: the best move of each station that gains by one, maybe to a ``new`` group."""
    totals = _totals(groups)
    home = groups.join(totals, "community").join(near, ["station_id", "community"], "left").select(
        "station_id", "ends", F.col("community").alias("source"), F.col("total").alias("left"), F.coalesce("rides", F.lit(0)).alias("lost")
    )
    alone = groups.select("station_id", F.concat_ws(":", "station_id", F.lit(new)).alias("community"), F.lit(0).alias("rides"), F.lit(0).alias("total"))
    options = near.join(totals, "community").select(alone.columns).unionByName(alone).join(home, "station_id").where("community <> source")
    ends = F.col("ends").cast("double")
    gain = 2 * (F.col("rides") - F.col("lost")) / all_ends - 2 * (ends / all_ends) * ((F.col("total") - F.col("left") + F.col("ends")) / all_ends)
    best = F.max(F.struct(gain.alias("gain"), F.col("community").alias("target"), "source")).alias("best")
    return options.groupBy("station_id").agg(best).select("station_id", "best.*").where(F.col("gain") > LEAST_GAIN)


def _mergers(near: DataFrame, groups: DataFrame, all_ends: int) -> DataFrame:
    """``(source, target, gain)`` for every two groups that gain by merging."""
    between = near.join(groups.select("station_id", F.col("community").alias("source")), "station_id").where("source < community")
    between = between.groupBy("source", F.col("community").alias("target")).agg(F.sum("rides").alias("rides"))
    for side in ("source", "target"):
        between = between.join(_totals(groups).select(F.col("community").alias(side), F.col("total").alias(f"{side}_total")), side)
    gain = 2 * F.col("rides") / all_ends - 2 * (F.col("source_total") / all_ends) * (F.col("target_total") / all_ends)
    return between.select("source", "target", gain.alias("gain")).where(F.col("gain") > LEAST_GAIN)


def _apart(changes: DataFrame, *identity: str) -> DataFrame:
    """The changes that are the best one for both groups they touch; the best of all is always among them."""
    order = F.struct("gain", *identity)
    touched = changes.select(F.explode(F.array("source", "target")).alias("community"), order.alias("best"))
    best = touched.groupBy("community").agg(F.max("best").alias("best"))
    twice = best.groupBy("best").count().where("count = 2").select("best.*")
    return changes.join(twice.drop("gain"), list(identity), "left_semi")


def _changed(groups: DataFrame, changes: DataFrame, key: str, by: Column) -> DataFrame:
    """``groups`` with the target of each change as the community of the rows it names."""
    found = changes.select(by.alias(key), "target")
    return groups.join(found, key, "left").select("station_id", F.coalesce("target", "community").alias("community"), "ends")


def station_communities(hires: DataFrame) -> DataFrame:
    """``(station_id, community)`` for every station with a ride to or from another one.

    ``community`` is the smallest station_id of the group. Repeated hires count.
    Stations that no chain of rides links are never in one group, and the result
    doesn't depend on the order of rows.
    """
    links = staged(_links(hires), "station-links")
    all_ends = links.agg(F.sum("rides")).first()[0]
    groups = links.groupBy("station_id").agg(F.sum("rides").alias("ends"))
    groups = staged(groups.select("station_id", F.col("station_id").cast("string").alias("community"), "ends"), "station-groups")
    if all_ends is None:
        return groups.select("station_id", F.col("station_id").alias("community"))
    near = staged(_near(links, groups), "near-groups")
    quality, step, one_in, moves, merging = _quality(near, groups, all_ends), 0, FEWEST, None, False
    while True:
        step += 1
        if not merging:
            moves = moves or staged(_moves(near, groups, all_ends, str(step)), "moves")
        left, promised = 0 if merging else moves.count(), 0.0
        if not left:
            mergers = staged(_mergers(near, groups, all_ends), "mergers")
            if mergers.isEmpty():
                if not merging:
                    break
                merging = False
                continue
            merging = True
            changed, one_in = _changed(groups, _apart(mergers, "source", "target"), "community", F.col("source")), FEWEST
        elif one_in > left:
            changed, one_in = _changed(groups, _apart(moves, "station_id"), "station_id", F.col("station_id")), one_in // 2
        else:
            some = moves.where(F.pmod(F.xxhash64("station_id", F.lit(step)), F.lit(one_in)) == 0)
            promised = some.agg(F.sum("gain")).first()[0] or 1.0
            changed = _changed(groups, some, "station_id", F.col("station_id"))
        changed = staged(changed, "station-groups")
        around = staged(_near(links, changed), "near-groups")
        reached = _quality(around, changed, all_ends)
        if promised and reached < quality + promised * KEPT:
            one_in *= 4
            continue
        groups, near, quality, moves = changed, around, reached, None
        one_in = max(FEWEST, one_in // 2) if promised else one_in
    names = groups.groupBy("community").agg(F.min("station_id").alias("name"))
    return groups.join(names, "community").select("station_id", F.col("name").alias("community"))
