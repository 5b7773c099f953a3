-- Georeferenced bottles matched to the same-day reprocessed chlorophyll cell within 0.125 degrees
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
, geo AS (
  SELECT cruise, station, "cast", rosette, time, lat, lon, pressure, nitrate FROM pairs
  QUALIFY row_number() OVER (PARTITION BY cruise, station, "cast", rosette ORDER BY dist, time) = 1
), g AS (
  SELECT * FROM grid_slices QUALIFY issued = max(issued) OVER (PARTITION BY source_file)
), gd AS (
  SELECT *, make_date(CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})(\d{3})_', 1) AS INTEGER), 1, 1)
            + CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})(\d{3})_', 2) AS INTEGER) - 1 AS date,
            CAST(regexp_extract(source_file, '_t(\d+)', 1) AS INTEGER) AS tile
  FROM g
), cells AS (
  SELECT source_file, product, level, tile, CAST(date AS TIMESTAMP) AS time, date,
         lat[(i - 1) // len(lon) + 1] AS lat,
         CASE WHEN lon[(i - 1) % len(lon) + 1] > 180 THEN lon[(i - 1) % len(lon) + 1] - 360
              ELSE lon[(i - 1) % len(lon) + 1] END AS lon,
         cell_values[i] AS value
  FROM gd, range(1, len(cell_values) + 1) AS r(i)
  WHERE cell_values[i] IS NOT NULL
)
SELECT geo.*, c.lat AS cell_lat, c.lon AS cell_lon, c.value AS chl
FROM geo JOIN cells c
  ON c.product = 'chl' AND c.level = 'rep' AND c.date = CAST(geo.time AS DATE)
 AND abs(geo.lat - c.lat) <= 0.125 AND abs(geo.lon - c.lon) <= 0.125
QUALIFY row_number() OVER (PARTITION BY geo.cruise, geo.station, geo."cast", geo.rosette ORDER BY c.lat, c.lon, c.value) = 1
