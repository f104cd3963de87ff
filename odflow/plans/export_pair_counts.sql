-- Rides per directed pair from export lines whose two station ids are JSON integers.
WITH lines AS (
  SELECT line_id, CASE WHEN json_valid(t) THEN t END AS r
  FROM (SELECT line_id, trim(record, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM hire_export)
), typed AS (
  SELECT r,
         json_type(r, '$.start_station_id') AS start_type,
         json_type(r, '$.end_station_id') AS end_type
  FROM lines
  WHERE json_type(r) = 'OBJECT'
), rides AS (
  SELECT CAST(json_extract_string(r, '$.start_station_id') AS BIGINT) AS start_station_id,
         CAST(json_extract_string(r, '$.end_station_id') AS BIGINT) AS end_station_id
  FROM typed
  WHERE start_type IN ('BIGINT', 'UBIGINT') AND end_type IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract_string(r, '$.start_station_id') AS BIGINT) IS NOT NULL
    AND TRY_CAST(json_extract_string(r, '$.end_station_id') AS BIGINT) IS NOT NULL
)
SELECT start_station_id, end_station_id, count(*) AS ride_count
FROM rides
GROUP BY start_station_id, end_station_id
