-- Submissions with a keyword containing 'cyto' and an observation inside 'Equatorial Band'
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
), regions AS (
  SELECT term_id AS region_id, label AS region_name, rings FROM catalog_terms
  WHERE kind = 'region' AND rings IS NOT NULL
), ring_list AS (
  SELECT region_id, unnest(rings) AS ring FROM regions
), edges AS (
  SELECT region_id, ring[j].x AS x1, ring[j].y AS y1, ring[j % len(ring) + 1].x AS x2, ring[j % len(ring) + 1].y AS y2
  FROM (SELECT region_id, ring, generate_subscripts(ring, 1) AS j FROM ring_list)
), kw AS (
  SELECT DISTINCT submission FROM variable_sheets, unnest(string_split(var_keywords, ',')) AS u(k)
  WHERE var_keywords IS NOT NULL AND lower(regexp_replace(k, '^\s+', '', 'g')) LIKE '%cyto%'
), pts AS (
  SELECT row_number() OVER () AS rid, * FROM clean WHERE submission IN (SELECT submission FROM kw)
), inside AS (
  SELECT p.rid, e.region_id
  FROM pts p CROSS JOIN edges e
  GROUP BY p.rid, e.region_id
  HAVING sum(CASE WHEN ((e.y1 > p.lat) <> (e.y2 > p.lat))
                   AND p.lon < (e.x2 - e.x1) * (p.lat - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) % 2 = 1
     AND NOT bool_or((e.x2 - e.x1) * (p.lat - e.y1) - (e.y2 - e.y1) * (p.lon - e.x1) = 0
                     AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                     AND p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
)
SELECT DISTINCT pts.submission FROM inside JOIN pts USING (rid) JOIN regions r USING (region_id)
WHERE r.region_name = 'Equatorial Band'
