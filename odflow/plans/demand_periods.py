"""Periods of steady demand per station.

Departures are counted per station and day before anything is shuffled, so a
station brings at most one row a day, however many hires it has. Each station's
days are then cut where that lowers the total cost most: a period costs a price,
and less the better one daily mean explains its departures (twice the
log-likelihood of a Poisson rate). The cut is exact, found from the last day
backwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.utc import utc_date
from odflow.workspace import staged

PRICE = 10.0
_EQUAL = 1e-9  # totals this near count as equal


def steady_periods(counts: np.ndarray, price: float) -> np.ndarray:
    """Where each period of the cheapest cut of ``counts`` (one a day) begins, and at the end the number of days.

    Among equally cheap cuts it is the one whose first differing period ends earlier.
    """
    days = len(counts)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # Rates are taken relative to the station's mean. That shifts all cuts alike and keeps the totals small and exact.
    mean = max(before[-1], 1.0) / days
    cheapest, end = np.zeros(days + 1), np.zeros(days, np.int64)
    lengths = np.arange(1, days + 1)
    for first in range(days - 1, -1, -1):
        departures = before[first + 1 :] - before[first]
        rate = departures / (lengths[: days - first] * mean)
        totals = price - 2 * departures * np.log(np.where(departures > 0, rate, 1.0)) + cheapest[first + 1 :]
        cheapest[first] = totals.min()
        end[first] = first + 1 + np.argmax(totals <= cheapest[first] + _EQUAL)
    starts = [0]
    while starts[-1] < days:
        starts.append(end[starts[-1]])
    return np.array(starts)


def demand_periods(hires: DataFrame, price: float = PRICE) -> DataFrame:
    """``(station_id, first_day, last_day, departure_count)``: each station's days in periods of steady demand.

    Departures are hires with a start station, on the UTC day they began;
    repeated rows count. All stations share the span from the first to the last
    day with any departure, and quiet days count as 0. The higher ``price``, the
    fewer periods.
    """
    daily = hires.where("start_station_id IS NOT NULL AND start_time IS NOT NULL").groupBy(
        F.col("start_station_id").cast("long").alias("station_id"), F.unix_date(utc_date("start_time")).alias("day")
    ).agg(F.count("*").alias("departures"))
    daily = staged(daily, "daily-departures")
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def cut(station: pa.Table) -> pa.Table:
        counts = np.zeros(last - first + 1, np.int64)
        counts[station["day"].to_numpy() - first] = station["departures"].to_numpy()
        starts = steady_periods(counts, price)
        days = [pa.array((first + edge).astype(np.int32)).cast(pa.date32()) for edge in (starts[:-1], starts[1:] - 1)]
        station_id = station["station_id"].combine_chunks().take(pa.array(np.zeros(len(starts) - 1, np.int64)))
        return pa.table([station_id, *days, pa.array(np.add.reduceat(counts, starts[:-1]))], ["station_id", "first_day", "last_day", "departure_count"])

    # Small in bytes but dear to cut: a fixed number of partitions keeps Spark from merging them into one task.
    spread = daily.repartition(hires.sparkSession.sparkContext.defaultParallelism, "station_id")
    return spread.groupBy("station_id").applyInArrow(cut, "station_id long, first_day date, last_day date, departure_count long")
