-- Row totals per cleaning stage of the distance report.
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
  SELECT CASE WHEN s.id IS NULL THEN 'missing_start_location'
              WHEN e.id IS NULL THEN 'missing_end_location'
              WHEN NOT (isfinite(s.latitude) AND isfinite(s.longitude) AND abs(s.latitude) <= 90
                        AND isfinite(e.latitude) AND isfinite(e.longitude) AND abs(e.latitude) <= 90)
                THEN 'invalid_coordinates'
         END AS reason
  FROM counts c
  LEFT JOIN lookup s ON c.start_station_id = s.id
  LEFT JOIN lookup e ON c.end_station_id = e.id
)
SELECT 'rides_read' AS metric, count(*)::BIGINT AS value FROM cycle_hire
UNION ALL SELECT 'rides_missing_id', count(*) FROM cycle_hire
  WHERE start_station_id IS NULL OR end_station_id IS NULL
UNION ALL SELECT 'rides_same_station', count(*) FROM cycle_hire
  WHERE start_station_id = end_station_id
UNION ALL SELECT 'rides_kept', count(*) FROM cycle_hire
  WHERE start_station_id <> end_station_id
UNION ALL SELECT 'station_rows_read', count(*) FROM cycle_stations
UNION ALL SELECT 'station_rows_missing_field', count(*) FROM cycle_stations
  WHERE id IS NULL OR latitude IS NULL OR longitude IS NULL
UNION ALL SELECT 'stations_located', count(*) FROM lookup
UNION ALL SELECT 'pairs_counted', count(*) FROM classified
UNION ALL SELECT 'pairs_missing_start_location', count(*) FROM classified
  WHERE reason = 'missing_start_location'
UNION ALL SELECT 'pairs_missing_end_location', count(*) FROM classified
  WHERE reason = 'missing_end_location'
UNION ALL SELECT 'pairs_invalid_coordinates', count(*) FROM classified
  WHERE reason = 'invalid_coordinates'
UNION ALL SELECT 'pairs_reported', count(*) FROM classified WHERE reason IS NULL
