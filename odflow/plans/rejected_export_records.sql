-- Export lines that are not rides, with the first reason that applies.
WITH lines AS (
  SELECT line_id, CASE WHEN json_valid(t) THEN t END AS r
  FROM (SELECT line_id, trim(record, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM hire_export)
), parsed AS (
  SELECT line_id, r, coalesce(json_type(r) = 'OBJECT', false) AS is_object
  FROM lines
), typed AS (
  SELECT line_id, is_object,
         CASE WHEN is_object THEN json_type(r, '$.start_station_id') END AS start_type,
         CASE WHEN is_object THEN json_type(r, '$.end_station_id') END AS end_type,
         CASE WHEN is_object THEN TRY_CAST(json_extract_string(r, '$.start_station_id') AS BIGINT) END AS s,
         CASE WHEN is_object THEN TRY_CAST(json_extract_string(r, '$.end_station_id') AS BIGINT) END AS e
  FROM parsed
), classified AS (
  SELECT line_id,
         CASE WHEN NOT is_object THEN 'malformed_record'
              WHEN start_type IS NULL OR start_type = 'NULL' OR end_type IS NULL OR end_type = 'NULL'
                THEN 'missing_id'
              WHEN NOT (start_type IN ('BIGINT', 'UBIGINT') AND end_type IN ('BIGINT', 'UBIGINT')
                        AND s IS NOT NULL AND e IS NOT NULL)
                THEN 'non_integer_id'
         END AS reason
  FROM typed
)
SELECT line_id, reason FROM classified WHERE reason IS NOT NULL
