"""Station locations: parsing the text feed, choosing one location per id.

``station_lookup`` reduces station rows to one location per id with a
partial-then-final aggregate, picking the smallest (latitude, longitude) so
the choice is deterministic however the rows are split or ordered. Spark
orders NaN above every number, which is the rule the reports need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from odflow.functions import parsing
from odflow.functions.evaluation import evaluated_once

# Quarantine reasons for feed snapshots, in the order they are tested.
MISSING_FIELD = "missing_field"
UNPARSEABLE_FIELD = "unparseable_field"


def parse_station_feed(feed: DataFrame) -> DataFrame:
    """Every snapshot with its converted id and coordinates and a reason.

    Columns: snapshot_id, id, latitude, longitude, reason (NULL when all three
    values are present and convert). Out-of-range coordinates are kept here.
    """
    texts = feed.select(
        "snapshot_id",
        (F.col("id").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()).alias("missing"),
        parsing.trimmed(F.col("id")).alias("id_text"),
        parsing.trimmed(F.col("latitude")).alias("latitude_text"),
        parsing.trimmed(F.col("longitude")).alias("longitude_text"),
    )
    converted = evaluated_once(texts.select(
        "snapshot_id",
        "missing",
        parsing.trimmed_text_to_long(F.col("id_text")).alias("id"),
        parsing.trimmed_text_to_double(F.col("latitude_text")).alias("latitude"),
        parsing.trimmed_text_to_double(F.col("longitude_text")).alias("longitude"),
    ))
    reason = (
        F.when(F.col("missing"), F.lit(MISSING_FIELD))
        .when(F.col("id").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit(UNPARSEABLE_FIELD))
    )
    return converted.select("snapshot_id", "id", "latitude", "longitude", reason.alias("reason"))


def station_feed_locations(feed: DataFrame) -> DataFrame:
    """Snapshots whose id and coordinates all convert: snapshot_id, id, latitude, longitude."""
    return (
        parse_station_feed(feed)
        .where(F.col("reason").isNull())
        .select("snapshot_id", "id", "latitude", "longitude")
    )


def rejected_station_snapshots(feed: DataFrame) -> DataFrame:
    """Snapshots that cannot give a location: snapshot_id and reason."""
    return parse_station_feed(feed).where(F.col("reason").isNotNull()).select("snapshot_id", "reason")


def station_lookup(
    stations: DataFrame, id_col: str = "id", lat_col: str = "latitude", lon_col: str = "longitude"
) -> DataFrame:
    """One location per station id: columns id, latitude, longitude.

    Only rows with id, latitude and longitude all present take part. Text
    columns are converted by the rules of the feed; what doesn't convert counts
    as missing. Among an
    id's rows the smallest (latitude, longitude) wins, latitude first; values
    are copied unchanged, impossible ones included.

    Spark computes the minimum of a struct with a sort-based aggregate (a
    radix sort on the id within each task, then one row per id and task goes
    through the shuffle), so a feed with many snapshots per station still
    shuffles only one row per (task, id).
    """
    texts = {c for c in (id_col, lat_col, lon_col) if isinstance(stations.schema[c].dataType, StringType)}
    if texts:
        convert = {id_col: parsing.text_to_long, lat_col: parsing.text_to_double, lon_col: parsing.text_to_double}
        columns = [(convert[c](F.col(c)) if c in texts else F.col(c)).alias(c) for c in (id_col, lat_col, lon_col)]
        stations = evaluated_once(stations.select(*columns))
    located = stations.where(
        F.col(id_col).isNotNull() & F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull()
    )
    return (
        located.groupBy(F.col(id_col).alias("id"))
        .agg(F.min(F.struct(F.col(lat_col).alias("latitude"), F.col(lon_col).alias("longitude"))).alias("loc"))
        .select("id", "loc.latitude", "loc.longitude")
    )


def conflicting_station_ids(stations: DataFrame) -> DataFrame:
    """Station ids whose rows give two or more distinct locations.

    Columns: id, locations (distinct non-null (latitude, longitude) pairs;
    NaN equals NaN and -0.0 equals 0.0, as in Spark grouping), station_rows
    (all rows of the id, including those without coordinates).
    """
    per_location = stations.groupBy("id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("rows"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (
        per_location.groupBy("id")
        .agg(
            F.count(F.when(located, F.lit(1))).alias("locations"),
            F.sum("rows").alias("station_rows"),
        )
        .where(F.col("locations") >= 2)
        .select("id", "locations", "station_rows")
    )
