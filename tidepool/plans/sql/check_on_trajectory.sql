-- Submitted observations outside their cruise track's time span or area
WITH r AS (
  SELECT * FROM submitted_rows
  QUALIFY row_number() OVER (PARTITION BY submission, line_no ORDER BY submission) = 1
), t AS (
  SELECT submission, line_no, cruise_name, station, comment,
         regexp_replace(time, '^\s+|\s+$', '', 'g') AS time_t,
         regexp_replace(lat, '^\s+|\s+$', '', 'g') AS lat_t,
         regexp_replace(lon, '^\s+|\s+$', '', 'g') AS lon_t,
         regexp_replace(depth, '^\s+|\s+$', '', 'g') AS depth_t,
         regexp_replace(prochlorococcus, '^\s+|\s+$', '', 'g') AS pro_t,
         regexp_replace(synechococcus, '^\s+|\s+$', '', 'g') AS syn_t,
         regexp_replace(nitrate, '^\s+|\s+$', '', 'g') AS nit_t
  FROM r
), n AS (
  SELECT submission, line_no, cruise_name, station, comment,
         coalesce(try_strptime(time_t, '%Y-%m-%dT%H:%M:%S'), try_strptime(time_t, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(time_t, '%Y-%m-%d'), try_strptime(time_t, '%Y/%m/%d'),
                  try_strptime(time_t, '%d/%m/%Y %H:%M')) AS time,
         CASE WHEN regexp_full_match(lat_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(lat_t AS DOUBLE) END AS lat0,
         CASE WHEN regexp_full_match(lon_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(lon_t AS DOUBLE) END AS lon0,
         CASE WHEN regexp_full_match(depth_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(depth_t AS DOUBLE) END AS depth0,
         CASE WHEN regexp_full_match(pro_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(pro_t AS DOUBLE) END AS pro0,
         CASE WHEN regexp_full_match(syn_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(syn_t AS DOUBLE) END AS syn0,
         CASE WHEN regexp_full_match(nit_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(nit_t AS DOUBLE) END AS nit0
  FROM t
), parsed AS (
  SELECT regexp_replace(submission, '^\s+|\s+$', '', 'g') AS dataset, submission, line_no, time,
         CASE WHEN lat0 <> -999 THEN lat0 END AS lat,
         CASE WHEN lon0 <> -999 THEN (CASE WHEN lon0 > 180 THEN lon0 - 360 ELSE lon0 END) END AS lon,
         CASE WHEN depth0 <> -999 THEN depth0 END AS depth,
         CASE WHEN pro0 <> -999 THEN pro0 END AS prochlorococcus,
         CASE WHEN syn0 <> -999 THEN syn0 END AS synechococcus,
         CASE WHEN nit0 <> -999 THEN nit0 END AS nitrate,
         cruise_name, station, comment
  FROM n
), clean AS (
  SELECT * FROM parsed
  WHERE time IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), uc AS (
  SELECT source_file, line_no,
         upper(regexp_replace(cruise, '^\s+|\s+$', '', 'g')) AS cruise,
         make_timestamp(year::BIGINT, 1, 1, 0, 0, 0)
           + to_microseconds(round((day_of_year - 1) * 86400000000.0)::BIGINT) AS time,
         lat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS lon
  FROM underway_log
  WHERE lat IS NOT NULL AND lat BETWEEN -90 AND 90
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY source_file) = 1
), b AS (
  SELECT cruise, min(time) AS t0, max(time) AS t1, min(lat) AS a0, max(lat) AS a1, min(lon) AS o0, max(lon) AS o1
  FROM uc GROUP BY 1
), j AS (
  SELECT c.dataset, c.line_no, b.*, c.time, c.lat, c.lon FROM clean c
  JOIN b ON upper(regexp_replace(c.cruise_name, '^\s+|\s+$', '', 'g')) = b.cruise
)
SELECT dataset, line_no, cruise, 'time' AS reason FROM j WHERE time NOT BETWEEN t0 AND t1
UNION ALL
SELECT dataset, line_no, cruise, 'space' FROM j WHERE lat NOT BETWEEN a0 AND a1 OR lon NOT BETWEEN o0 AND o1
