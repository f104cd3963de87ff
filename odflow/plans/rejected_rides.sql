-- Hires the distance report cannot use, with the first reason that applies.
SELECT rental_id, start_station_id, end_station_id,
       CASE WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'missing_id'
            ELSE 'same_station' END AS reason
FROM cycle_hire
WHERE start_station_id IS NULL OR end_station_id IS NULL OR start_station_id = end_station_id
