-- Departures, arrivals and round trips per station over rides with both station ids.
WITH rides AS (
  SELECT start_station_id, end_station_id
  FROM cycle_hire
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
), sides AS (
  SELECT start_station_id AS station_id, 1 AS departures, 0 AS arrivals,
         CASE WHEN start_station_id = end_station_id THEN 1 ELSE 0 END AS round_trips
  FROM rides
  UNION ALL
  SELECT end_station_id, 0, 1, 0 FROM rides
)
SELECT station_id, sum(departures)::BIGINT AS departures, sum(arrivals)::BIGINT AS arrivals,
       sum(round_trips)::BIGINT AS round_trips
FROM sides
GROUP BY station_id
