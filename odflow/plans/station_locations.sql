-- Feed snapshots whose id and coordinates all convert from text, converted.
WITH t AS (
  SELECT snapshot_id,
         trim(id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tid,
         trim(latitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tlat,
         trim(longitude, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tlon
  FROM station_feed
), converted AS (
  SELECT snapshot_id,
         CASE WHEN regexp_full_match(tid, '[+-]?[0-9]+') THEN TRY_CAST(tid AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(lower(tlat), '[+-]?nan') THEN 'nan'::DOUBLE
              WHEN regexp_full_match(lower(tlat), '[+]?inf(inity)?') THEN 'inf'::DOUBLE
              WHEN regexp_full_match(lower(tlat), '-inf(inity)?') THEN '-inf'::DOUBLE
              WHEN regexp_full_match(tlat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(tlat AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(lower(tlon), '[+-]?nan') THEN 'nan'::DOUBLE
              WHEN regexp_full_match(lower(tlon), '[+]?inf(inity)?') THEN 'inf'::DOUBLE
              WHEN regexp_full_match(lower(tlon), '-inf(inity)?') THEN '-inf'::DOUBLE
              WHEN regexp_full_match(tlon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(tlon AS DOUBLE) END AS longitude
  FROM t
)
SELECT snapshot_id, id, latitude, longitude
FROM converted
WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
