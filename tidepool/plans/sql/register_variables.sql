-- Catalog variable rows: vocabulary ids, whether data exist and the dataset's coverage bounds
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
, v AS (
  SELECT *, regexp_replace(var_short_name, '^\s+|\s+$', '', 'g') AS short_name FROM variable_sheets
  QUALIFY row_number() OVER (PARTITION BY submission, regexp_replace(var_short_name, '^\s+|\s+$', '', 'g')
                             ORDER BY row_no) = 1
), voc AS (
  SELECT kind, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS k, min(term_id) AS id
  FROM catalog_terms GROUP BY 1, 2
), per AS (
  SELECT dataset, count(time) AS n_time, count(lat) AS n_lat, count(lon) AS n_lon, count(depth) AS n_depth,
         count(prochlorococcus) AS n_prochlorococcus, count(synechococcus) AS n_synechococcus,
         count(nitrate) AS n_nitrate,
         min(time) AS time_min, max(time) AS time_max, min(lat) AS lat_min, max(lat) AS lat_max,
         min(lon) AS lon_min, max(lon) AS lon_max, min(depth) AS depth_min, max(depth) AS depth_max
  FROM clean GROUP BY dataset
)
SELECT v.submission, v.short_name AS var_short_name,
       regexp_replace(v.var_long_name, '^\s+|\s+$', '', 'g') AS long_name,
       regexp_replace(v.var_unit, '^\s+|\s+$', '', 'g') AS unit,
       coalesce(s.id, 0) AS sensor_id, coalesce(sr.id, 0) AS spatial_res_id,
       coalesce(tr.id, 0) AS temporal_res_id, coalesce(sd.id, 0) AS discipline_id,
       coalesce(CASE v.short_name WHEN 'time' THEN per.n_time > 0 WHEN 'lat' THEN per.n_lat > 0
                                  WHEN 'lon' THEN per.n_lon > 0 WHEN 'depth' THEN per.n_depth > 0
                                  WHEN 'prochlorococcus' THEN per.n_prochlorococcus > 0
                                  WHEN 'synechococcus' THEN per.n_synechococcus > 0
                                  WHEN 'nitrate' THEN per.n_nitrate > 0 END, false) AS has_data,
       per.time_min, per.time_max, per.lat_min, per.lat_max, per.lon_min, per.lon_max, per.depth_min, per.depth_max
FROM v
LEFT JOIN per ON per.dataset = regexp_replace(v.submission, '^\s+|\s+$', '', 'g')
LEFT JOIN voc s ON s.kind = 'sensor' AND s.k = lower(regexp_replace(v.var_sensor, '^\s+|\s+$', '', 'g'))
LEFT JOIN voc sr ON sr.kind = 'spatial_res' AND sr.k = lower(regexp_replace(v.var_spatial_res, '^\s+|\s+$', '', 'g'))
LEFT JOIN voc tr ON tr.kind = 'temporal_res' AND tr.k = lower(regexp_replace(v.var_temporal_res, '^\s+|\s+$', '', 'g'))
LEFT JOIN voc sd ON sd.kind = 'study_domain' AND sd.k = lower(regexp_replace(v.var_discipline, '^\s+|\s+$', '', 'g'))
