-- One zero-padded station code per distinct (cruise, station label)
WITH d AS (
  SELECT DISTINCT cruise, station FROM bottle_samples
), n AS (
  SELECT cruise, station,
         TRY_CAST(regexp_extract(regexp_replace(trim(station), '^(st-|s)', '', 'i'), '^([^/-]*)', 1) AS INTEGER) AS station_no
  FROM d
)
SELECT cruise, station, lower(trim(cruise)) AS cruise_key, station_no,
       CASE WHEN station_no IS NOT NULL THEN 'S' || lpad(CAST(station_no AS VARCHAR),
            CAST(greatest(3, length(CAST(station_no AS VARCHAR))) AS INTEGER), '0') END AS station_code
FROM n
