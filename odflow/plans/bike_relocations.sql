WITH once AS (
    SELECT * FROM cycle_hire
    QUALIFY row_number() OVER (
        PARTITION BY rental_id
        ORDER BY loaded_at DESC, start_time DESC, bike_id DESC NULLS LAST,
                 start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST) = 1
), moves AS (
    SELECT end_station_id AS from_station_id,
           lead(start_station_id) OVER (PARTITION BY bike_id ORDER BY start_time, rental_id) AS to_station_id
    FROM once
    WHERE bike_id IS NOT NULL
)
SELECT from_station_id, to_station_id, count(*) AS move_count
FROM moves
WHERE from_station_id <> to_station_id
GROUP BY ALL
