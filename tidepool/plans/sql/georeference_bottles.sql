-- Bottles timed by the nearest underway track point of their cruise (planar degrees, ties to the earliest time)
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
)
SELECT cruise, station, "cast", rosette, time, lat, lon, pressure, nitrate, phosphate, silicate, oxygen, dist
FROM pairs
QUALIFY row_number() OVER (PARTITION BY cruise, station, "cast", rosette ORDER BY dist, time) = 1
