-- Rides each way and the net flow per unordered pair of different stations.
SELECT least(start_station_id, end_station_id) AS station_a,
       greatest(start_station_id, end_station_id) AS station_b,
       sum(CASE WHEN start_station_id < end_station_id THEN 1 ELSE 0 END)::BIGINT AS rides_a_to_b,
       sum(CASE WHEN start_station_id > end_station_id THEN 1 ELSE 0 END)::BIGINT AS rides_b_to_a,
       (sum(CASE WHEN start_station_id < end_station_id THEN 1 ELSE 0 END)
        - sum(CASE WHEN start_station_id > end_station_id THEN 1 ELSE 0 END))::BIGINT AS net_a_to_b
FROM cycle_hire
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
  AND start_station_id <> end_station_id
GROUP BY 1, 2
