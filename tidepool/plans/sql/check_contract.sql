-- Missing keys, repeated line numbers and non-numeric cells per submission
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
), c AS (
  SELECT submission, 'null_key' AS "check", count(*) FILTER (WHERE time IS NULL OR lat IS NULL OR lon IS NULL) AS n
  FROM parsed GROUP BY 1
  UNION ALL
  SELECT submission, 'duplicate_line', count(*) FROM (
    SELECT submission, line_no FROM submitted_rows GROUP BY 1, 2 HAVING count(*) >= 2) GROUP BY 1
  UNION ALL
  SELECT submission, 'type_mismatch',
         sum(CASE WHEN lat_t IS NULL OR lat_t = '' OR lower(lat_t) = 'nan' OR lat_t = 'BD' OR regexp_full_match(lat_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 0 ELSE 1 END + CASE WHEN lon_t IS NULL OR lon_t = '' OR lower(lon_t) = 'nan' OR lon_t = 'BD' OR regexp_full_match(lon_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 0 ELSE 1 END + CASE WHEN depth_t IS NULL OR depth_t = '' OR lower(depth_t) = 'nan' OR depth_t = 'BD' OR regexp_full_match(depth_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 0 ELSE 1 END + CASE WHEN pro_t IS NULL OR pro_t = '' OR lower(pro_t) = 'nan' OR pro_t = 'BD' OR regexp_full_match(pro_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 0 ELSE 1 END + CASE WHEN syn_t IS NULL OR syn_t = '' OR lower(syn_t) = 'nan' OR syn_t = 'BD' OR regexp_full_match(syn_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 0 ELSE 1 END + CASE WHEN nit_t IS NULL OR nit_t = '' OR lower(nit_t) = 'nan' OR nit_t = 'BD' OR regexp_full_match(nit_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 0 ELSE 1 END)
  FROM t GROUP BY 1
)
SELECT submission, "check", CAST(n AS BIGINT) AS n FROM c WHERE n > 0
