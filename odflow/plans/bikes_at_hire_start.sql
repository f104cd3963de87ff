WITH snapshots AS (
  SELECT snapshot_id, fetched_at, nb_bikes, TRY_CAST(TRIM(id, E' \t\r\n') AS BIGINT) AS station
  FROM station_feed
  WHERE nb_bikes IS NOT NULL AND regexp_full_match(TRIM(id, E' \t\r\n'), '[+-]?[0-9]+')
), latest AS (
  SELECT station, fetched_at, MAX(snapshot_id) AS snapshot_id, ARG_MAX(nb_bikes, snapshot_id) AS nb_bikes
  FROM snapshots WHERE station IS NOT NULL GROUP BY station, fetched_at
)
SELECT h.rental_id, h.start_station_id, h.start_time AT TIME ZONE 'UTC' AS start_time, s.snapshot_id,
       s.fetched_at AT TIME ZONE 'UTC' AS fetched_at, s.nb_bikes
FROM cycle_hire h ASOF LEFT JOIN latest s ON h.start_station_id = s.station AND h.start_time >= s.fetched_at
WHERE h.start_station_id IS NOT NULL
