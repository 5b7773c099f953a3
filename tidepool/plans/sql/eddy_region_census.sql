-- Eddy detections and tracks per ocean region, polarity and month
WITH d AS (
  SELECT * FROM eddy_obs
  QUALIFY row_number() OVER (PARTITION BY source_file, track ORDER BY source_file) = 1
), p AS (
  SELECT CASE WHEN list_contains(string_split(source_file, '/'), 'cyclonic') THEN -1
              WHEN list_contains(string_split(source_file, '/'), 'anticyclonic') THEN 1 END AS polarity,
         track, obs_time AS time, latitude AS lat,
         CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS lon,
         amplitude, speed_radius, speed_average, contour_lat[1] AS contour_lat0,
         CASE WHEN contour_lon[1] > 180 THEN contour_lon[1] - 360 ELSE contour_lon[1] END AS contour_lon0
  FROM d
), regions AS (
  SELECT term_id AS region_id, label AS region_name, rings FROM catalog_terms
  WHERE kind = 'region' AND rings IS NOT NULL
), ring_list AS (
  SELECT region_id, unnest(rings) AS ring FROM regions
), edges AS (
  SELECT region_id, ring[j].x AS x1, ring[j].y AS y1, ring[j % len(ring) + 1].x AS x2, ring[j % len(ring) + 1].y AS y2
  FROM (SELECT region_id, ring, generate_subscripts(ring, 1) AS j FROM ring_list)
), pts AS (
  SELECT row_number() OVER () AS rid, * FROM p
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
SELECT inside.region_id, polarity, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       count(*) AS n_obs, count(DISTINCT (polarity, track)) AS n_tracks
FROM inside JOIN pts USING (rid)
GROUP BY 1, 2, 3, 4
