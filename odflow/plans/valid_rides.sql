-- Hires with both station ids, projected to the directed pair.
SELECT start_station_id, end_station_id
FROM cycle_hire
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
