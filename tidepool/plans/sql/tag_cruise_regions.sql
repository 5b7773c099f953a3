-- Registered cruises linked to the ocean regions their underway track crosses
WITH uc AS (
  SELECT source_file, line_no,
         upper(regexp_replace(cruise, '^\s+|\s+$', '', 'g')) AS cruise,
         make_timestamp(year::BIGINT, 1, 1, 0, 0, 0)
           + to_microseconds(round((day_of_year - 1) * 86400000000.0)::BIGINT) AS time,
         lat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS lon,
         CASE WHEN temperature = -9 OR lower(CAST(temperature AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE temperature END AS temperature,
         CASE WHEN salinity = -999 THEN NULL ELSE salinity END AS salinity,
         TRY_CAST(substr(flag_word, 1, 1) AS INTEGER) AS temperature_flag,
         TRY_CAST(substr(flag_word, 2, 1) AS INTEGER) AS salinity_flag
  FROM underway_log
  WHERE lat IS NOT NULL AND lat BETWEEN -90 AND 90
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY source_file) = 1
), regions AS (
  SELECT term_id AS region_id, label AS region_name, rings FROM catalog_terms
  WHERE kind = 'region' AND rings IS NOT NULL
), ring_list AS (
  SELECT region_id, unnest(rings) AS ring FROM regions
), edges AS (
  SELECT region_id, ring[j].x AS x1, ring[j].y AS y1, ring[j % len(ring) + 1].x AS x2, ring[j % len(ring) + 1].y AS y2
  FROM (SELECT region_id, ring, generate_subscripts(ring, 1) AS j FROM ring_list)
), pts AS (
  SELECT row_number() OVER () AS rid, c.cruise_id, uc.lat, uc.lon FROM uc JOIN cruises c ON uc.cruise = upper(c.name)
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
SELECT DISTINCT pts.cruise_id, inside.region_id FROM inside JOIN pts USING (rid)
