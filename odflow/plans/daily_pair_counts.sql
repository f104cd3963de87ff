WITH once AS (
    SELECT * FROM cycle_hire
    QUALIFY row_number() OVER (
        PARTITION BY rental_id
        ORDER BY loaded_at DESC, start_time DESC, start_station_id DESC NULLS LAST, end_station_id DESC NULLS LAST) = 1
)
SELECT start_time::DATE AS ride_day, start_station_id, end_station_id, count(*) AS ride_count
FROM once
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL
