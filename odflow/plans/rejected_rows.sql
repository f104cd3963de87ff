-- Every quarantined input row: hires, export lines and feed snapshots, with the reason.
SELECT 'cycle_hire' AS source, rental_id AS row_id, reason FROM (
SELECT rental_id, start_station_id, end_station_id,
       CASE WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'missing_id'
            ELSE 'same_station' END AS reason
FROM cycle_hire
WHERE start_station_id IS NULL OR end_station_id IS NULL OR start_station_id = end_station_id
)
UNION ALL
SELECT 'hire_export', line_id, reason FROM (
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
)
UNION ALL
SELECT 'station_feed', snapshot_id, reason FROM (
WITH t AS (
  SELECT snapshot_id, id AS raw_id, latitude AS raw_lat, longitude AS raw_lon,
         trim(id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tid,
         trim(latitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tlat,
         trim(longitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tlon
  FROM station_feed
), converted AS (
  SELECT snapshot_id, raw_id, raw_lat, raw_lon,
         CASE WHEN regexp_full_match(tid, '[+-]?[0-9]+') THEN TRY_CAST(tid AS BIGINT) END AS id,
         regexp_full_match(lower(tlat), '[+-]?(nan|inf|infinity)')
           OR (regexp_full_match(tlat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND TRY_CAST(tlat AS DOUBLE) IS NOT NULL) AS lat_ok,
         regexp_full_match(lower(tlon), '[+-]?(nan|inf|infinity)')
           OR (regexp_full_match(tlon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND TRY_CAST(tlon AS DOUBLE) IS NOT NULL) AS lon_ok
  FROM t
)
SELECT snapshot_id,
       CASE WHEN raw_id IS NULL OR raw_lat IS NULL OR raw_lon IS NULL THEN 'missing_field'
            ELSE 'unparseable_field' END AS reason
FROM converted
WHERE raw_id IS NULL OR raw_lat IS NULL OR raw_lon IS NULL
   OR id IS NULL OR NOT lat_ok OR NOT lon_ok
)
