-- Whole-table statistics of the clean underway table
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
), t AS (SELECT count(*) AS n_rows, min(time) AS time_min, max(time) AS time_max FROM uc)
SELECT c.column_name, c.n, c.min, c.max, t.n_rows, t.time_min, t.time_max, t.n_rows > 0 AS has_rows
FROM (
  SELECT 'lat' AS column_name, count(lat) AS n, min(lat) AS min, max(lat) AS max FROM uc
  UNION ALL SELECT 'lon', count(lon), min(lon), max(lon) FROM uc
  UNION ALL SELECT 'temperature', count(temperature), min(temperature), max(temperature) FROM uc
  UNION ALL SELECT 'salinity', count(salinity), min(salinity), max(salinity) FROM uc
) c, t
