-- Rental ids seen more than once: copies, distinct row versions and distinct load times.
SELECT rental_id,
       count(*) AS copies,
       count(DISTINCT (rental_id, bike_id, start_station_id, end_station_id, start_time, end_time,
                       duration_s, start_station_name, end_station_name, loaded_at)) AS versions,
       count(DISTINCT loaded_at) AS loads
FROM cycle_hire
GROUP BY rental_id
HAVING count(*) > 1
