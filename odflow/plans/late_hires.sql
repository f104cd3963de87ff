SELECT loaded_at::DATE AS load_day,
       CASE WHEN end_time IS NULL THEN 'unreturned'
            WHEN loaded_at < end_time + INTERVAL 2 DAY THEN 'under_2_days'
            WHEN loaded_at < end_time + INTERVAL 7 DAY THEN '2_to_7_days'
            WHEN loaded_at < end_time + INTERVAL 30 DAY THEN '7_to_30_days'
            ELSE '30_days_or_more' END AS delay_band,
       count(*) AS hire_count,
       count(*) FILTER (start_station_id IS NOT NULL AND end_station_id IS NOT NULL) AS ride_count
FROM cycle_hire
GROUP BY ALL
