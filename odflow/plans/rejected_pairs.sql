-- Counted pairs the distance report drops, with the first reason that applies.
WITH lookup AS (
  SELECT id, latitude, longitude
  FROM (
    SELECT id, latitude, longitude,
           row_number() OVER (PARTITION BY id ORDER BY latitude, longitude) AS rn
    FROM cycle_stations
    WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  )
  WHERE rn = 1
), counts AS (
  SELECT start_station_id, end_station_id, count(*) AS ride_count
  FROM cycle_hire
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    AND start_station_id <> end_station_id
  GROUP BY start_station_id, end_station_id
), classified AS (
  SELECT c.start_station_id, c.end_station_id, c.ride_count,
         CASE WHEN s.id IS NULL THEN 'missing_start_location'
              WHEN e.id IS NULL THEN 'missing_end_location'
              WHEN NOT (isfinite(s.latitude) AND isfinite(s.longitude) AND abs(s.latitude) <= 90
                        AND isfinite(e.latitude) AND isfinite(e.longitude) AND abs(e.latitude) <= 90)
                THEN 'invalid_coordinates'
         END AS reason
  FROM counts c
  LEFT JOIN lookup s ON c.start_station_id = s.id
  LEFT JOIN lookup e ON c.end_station_id = e.id
)
SELECT start_station_id, end_station_id, ride_count, reason
FROM classified
WHERE reason IS NOT NULL
