-- Station ids whose rows give two or more distinct locations.
WITH located AS (
  SELECT DISTINCT id, latitude, longitude
  FROM cycle_stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), per_id AS (
  SELECT id, count(*) AS locations FROM located GROUP BY id
), all_rows AS (
  SELECT id, count(*) AS station_rows FROM cycle_stations GROUP BY id
)
SELECT p.id, p.locations, a.station_rows
FROM per_id p JOIN all_rows a ON p.id = a.id
WHERE p.locations >= 2
