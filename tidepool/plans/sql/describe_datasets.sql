-- Exact summary statistics per dataset and numeric column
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
)
SELECT dataset, 'lat' AS column_name, count(lat) AS n, avg(lat) AS mean, stddev_samp(lat) AS std, min(lat) AS min, quantile_cont(lat, 0.25) AS q25, quantile_cont(lat, 0.5) AS q50, quantile_cont(lat, 0.75) AS q75, max(lat) AS max, min(time) AS time_min, max(time) AS time_max FROM clean GROUP BY dataset
UNION ALL
SELECT dataset, 'lon' AS column_name, count(lon) AS n, avg(lon) AS mean, stddev_samp(lon) AS std, min(lon) AS min, quantile_cont(lon, 0.25) AS q25, quantile_cont(lon, 0.5) AS q50, quantile_cont(lon, 0.75) AS q75, max(lon) AS max, min(time) AS time_min, max(time) AS time_max FROM clean GROUP BY dataset
UNION ALL
SELECT dataset, 'depth' AS column_name, count(depth) AS n, avg(depth) AS mean, stddev_samp(depth) AS std, min(depth) AS min, quantile_cont(depth, 0.25) AS q25, quantile_cont(depth, 0.5) AS q50, quantile_cont(depth, 0.75) AS q75, max(depth) AS max, min(time) AS time_min, max(time) AS time_max FROM clean GROUP BY dataset
UNION ALL
SELECT dataset, 'prochlorococcus' AS column_name, count(prochlorococcus) AS n, avg(prochlorococcus) AS mean, stddev_samp(prochlorococcus) AS std, min(prochlorococcus) AS min, quantile_cont(prochlorococcus, 0.25) AS q25, quantile_cont(prochlorococcus, 0.5) AS q50, quantile_cont(prochlorococcus, 0.75) AS q75, max(prochlorococcus) AS max, min(time) AS time_min, max(time) AS time_max FROM clean GROUP BY dataset
UNION ALL
SELECT dataset, 'synechococcus' AS column_name, count(synechococcus) AS n, avg(synechococcus) AS mean, stddev_samp(synechococcus) AS std, min(synechococcus) AS min, quantile_cont(synechococcus, 0.25) AS q25, quantile_cont(synechococcus, 0.5) AS q50, quantile_cont(synechococcus, 0.75) AS q75, max(synechococcus) AS max, min(time) AS time_min, max(time) AS time_max FROM clean GROUP BY dataset
UNION ALL
SELECT dataset, 'nitrate' AS column_name, count(nitrate) AS n, avg(nitrate) AS mean, stddev_samp(nitrate) AS std, min(nitrate) AS min, quantile_cont(nitrate, 0.25) AS q25, quantile_cont(nitrate, 0.5) AS q50, quantile_cont(nitrate, 0.75) AS q75, max(nitrate) AS max, min(time) AS time_min, max(time) AS time_max FROM clean GROUP BY dataset
