-- Underway records matched to the same-day reprocessed SST cell within 0.125 degrees
WITH g AS (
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
), uc AS (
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
)
SELECT uc.source_file, uc.line_no, uc.time, uc.lat, uc.lon, uc.temperature,
       c.lat AS cell_lat, c.lon AS cell_lon, c.value AS sst
FROM uc JOIN cells c
  ON c.product = 'sst' AND c.level = 'rep' AND c.date = CAST(uc.time AS DATE)
 AND abs(uc.lat - c.lat) <= 0.125 AND abs(uc.lon - c.lon) <= 0.125
QUALIFY row_number() OVER (PARTITION BY uc.source_file, uc.line_no ORDER BY c.lat, c.lon, c.value) = 1
