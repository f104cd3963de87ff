WITH copies AS (
  SELECT rental_id, bike_id, start_time, end_time,
         ROW_NUMBER() OVER (PARTITION BY rental_id ORDER BY loaded_at DESC, start_time DESC,
                            end_time DESC NULLS LAST, bike_id DESC NULLS LAST) AS place
  FROM cycle_hire
), used AS (
  SELECT * FROM copies WHERE place = 1 AND bike_id IS NOT NULL AND end_time > start_time
)
SELECT a.rental_id, a.bike_id, COUNT(*) AS overlap_count
FROM used a JOIN used b
  ON a.bike_id = b.bike_id AND a.rental_id <> b.rental_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY a.rental_id, a.bike_id
