-- One location per station id: its smallest (latitude, longitude), NaN last.
SELECT id, latitude, longitude
FROM (
  SELECT id, latitude, longitude,
         row_number() OVER (PARTITION BY id ORDER BY latitude, longitude) AS rn
  FROM cycle_stations
  WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
WHERE rn = 1
