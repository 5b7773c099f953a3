-- Mean CTD temperature and salinity per ocean region and 10-dbar bin of georeferenced casts
WITH b AS (
  SELECT DISTINCT upper(trim(cruise)) AS cruise,
         TRY_CAST(regexp_extract(regexp_replace(trim(station), '^(st-|s)', '', 'i'), '^([^/-]*)', 1) AS INTEGER) AS station,
         "cast", rosette, lat, -lon_west AS lon, pressure, nitrate, phosphate, silicate, oxygen
  FROM bottle_samples WHERE lat IS NOT NULL AND lon_west IS NOT NULL
), u AS (
  SELECT DISTINCT upper(regexp_replace(cruise, '^\s+|\s+$', '', 'g')) AS cruise,
         make_timestamp(year::BIGINT, 1, 1, 0, 0, 0)
           + to_microseconds(round((day_of_year - 1) * 86400000000.0)::BIGINT) AS time,
         lat AS tlat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS tlon
  FROM underway_log WHERE lat IS NOT NULL
), pairs AS (
  SELECT b.*, u.time, sqrt((b.lat - u.tlat) ^ 2 + (b.lon - u.tlon) ^ 2) AS dist
  FROM b JOIN u ON b.cruise = u.cruise
), geo AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY cruise, station, "cast", rosette ORDER BY dist, time) = 1
), first_bottle AS (
  SELECT cruise, station, time, lat, lon FROM geo
  QUALIFY row_number() OVER (PARTITION BY cruise, station ORDER BY "cast", rosette) = 1
), s AS (
  SELECT *, regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.+)_s(\d+)_c(\d+)_([du])\.ctd$',
                           ['c', 's', 'k', 'd']) AS m
  FROM ctd_scans WHERE regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^(.+)_s(\d+)_c(\d+)_([du])\.ctd$')
), scans AS (
  SELECT upper(m.c) AS cruise, CAST(m.s AS INTEGER) AS station, CAST(m.k AS INTEGER) AS "cast",
         CASE m.d WHEN 'd' THEN 'down' ELSE 'up' END AS direction, line_no, pressure, temperature, salinity,
         CASE WHEN oxygen = -9 THEN NULL ELSE oxygen END AS oxygen, chlorophyll
  FROM s
), cast_rows AS (
  SELECT scans.cruise, scans.station, scans."cast", direction, line_no, f.time, f.lat, f.lon,
         pressure AS depth, temperature, salinity, oxygen, chlorophyll
  FROM scans JOIN first_bottle f ON scans.cruise = f.cruise AND scans.station = f.station
), regions AS (
  SELECT term_id AS region_id, rings FROM catalog_terms WHERE kind = 'region' AND rings IS NOT NULL
), ring_list AS (
  SELECT region_id, unnest(rings) AS ring FROM regions
), edges AS (
  SELECT region_id, ring[j].x AS x1, ring[j].y AS y1, ring[j % len(ring) + 1].x AS x2, ring[j % len(ring) + 1].y AS y2
  FROM (SELECT region_id, ring, generate_subscripts(ring, 1) AS j FROM ring_list)
), pts AS (
  SELECT row_number() OVER () AS rid, * FROM cast_rows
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
SELECT inside.region_id, CAST(10 * floor(depth / 10) AS INTEGER) AS depth_bin, count(*) AS n,
       avg(temperature) AS temperature_mean, avg(salinity) AS salinity_mean,
       count(DISTINCT (cruise, station, "cast")) AS n_casts
FROM inside JOIN pts USING (rid)
GROUP BY 1, 2
