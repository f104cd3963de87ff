-- Pair-count report lines: start,end,count.
SELECT concat(start_station_id, ',', end_station_id, ',', count(*)) AS value
FROM cycle_hire
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
