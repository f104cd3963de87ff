-- Pairs of different stations whose two ends have a location, with coordinates.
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
)
SELECT c.start_station_id, c.end_station_id, c.ride_count,
       s.latitude AS start_latitude, s.longitude AS start_longitude,
       e.latitude AS end_latitude, e.longitude AS end_longitude
FROM counts c
JOIN lookup s ON c.start_station_id = s.id
JOIN lookup e ON c.end_station_id = e.id
