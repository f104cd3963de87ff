-- Rides per directed station pair, same-station rides included.
SELECT start_station_id, end_station_id, count(*) AS ride_count
FROM cycle_hire
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id
