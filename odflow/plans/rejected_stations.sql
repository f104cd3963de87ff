-- Feed snapshots without a usable id or coordinates, with the reason.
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
