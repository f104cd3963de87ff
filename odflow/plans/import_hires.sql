-- One typed row per rental_id, from its hire line with the greatest line_id.
WITH lines AS (
  SELECT line_id, CASE WHEN json_valid(t) THEN t END AS r
  FROM (SELECT line_id, trim(record, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM hire_export)
), fields AS (
  SELECT line_id, json_extract_string(r, '$.start_date') AS started, f.name AS name,
         CASE WHEN json_type(r, '$.' || f.name) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(r, '$.' || f.name) AS BIGINT) END AS number
  FROM lines, (VALUES ('rental_id'), ('bike_id'), ('start_station_id'), ('end_station_id'), ('duration')) f(name)
  WHERE json_type(r) = 'OBJECT'
), hires AS (
  SELECT line_id,
         max(number) FILTER (name = 'rental_id') AS rental_id,
         max(number) FILTER (name = 'bike_id') AS bike_id,
         max(number) FILTER (name = 'start_station_id') AS start_station_id,
         max(number) FILTER (name = 'end_station_id') AS end_station_id,
         CASE WHEN regexp_full_match(any_value(started), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
              THEN TRY_CAST(left(any_value(started), 19) AS TIMESTAMP) END AS start_time,
         max(number) FILTER (name = 'duration') AS duration_s
  FROM fields
  GROUP BY line_id
)
SELECT rental_id, bike_id, start_station_id, end_station_id, start_time, duration_s
FROM hires
WHERE rental_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY line_id DESC) = 1
