-- Registered cruises with underway data, by start year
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
)
SELECT year(c.start_time) AS year, c.cruise_id, c.name, count(*) AS n_points
FROM uc JOIN cruises c ON uc.cruise = upper(c.name)
GROUP BY 1, 2, 3
