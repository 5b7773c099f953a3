-- Trajectories stored from records before 2020, replaced cruise by cruise for cruises with records from 2020 on
WITH d AS (
  SELECT * FROM underway_log WHERE lat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY source_file) = 1
), p AS (
  SELECT upper(regexp_replace(cruise, '^\s+|\s+$', '', 'g')) AS cruise, year,
         make_timestamp(year::BIGINT, 1, 1, 0, 0, 0)
           + to_microseconds(round((day_of_year - 1) * 86400000000.0)::BIGINT) AS time,
         lat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS lon
  FROM d
), stored AS (
  SELECT cruise, date_trunc('minute', time) AS time, avg(lat) AS lat, avg(lon) AS lon, count(*) AS n_points
  FROM p WHERE year <= 2019 GROUP BY 1, 2
), touched AS (
  SELECT DISTINCT upper(regexp_replace(cruise, '^\s+|\s+$', '', 'g')) AS cruise FROM underway_log WHERE year >= 2020
), fresh AS (
  SELECT cruise, date_trunc('minute', time) AS time, avg(lat) AS lat, avg(lon) AS lon, count(*) AS n_points
  FROM p WHERE cruise IN (SELECT cruise FROM touched) GROUP BY 1, 2
)
SELECT * FROM stored WHERE cruise NOT IN (SELECT cruise FROM fresh)
UNION ALL
SELECT * FROM fresh
