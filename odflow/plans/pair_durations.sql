SELECT start_station_id, end_station_id, count(seconds) AS hire_count, count(*) - count(seconds) AS excluded_count,
       quantile_cont(seconds::DOUBLE, 0.25) AS p25_s, quantile_cont(seconds::DOUBLE, 0.5) AS median_s,
       quantile_cont(seconds::DOUBLE, 0.75) AS p75_s
FROM (
    SELECT start_station_id, end_station_id,
           CASE WHEN end_time IS NOT NULL AND duration_s > 0 AND duration_s < 86400 THEN duration_s END AS seconds
    FROM cycle_hire
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
)
GROUP BY ALL
