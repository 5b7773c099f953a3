-- Mean position per cruise and one-minute bin (no latitude range check)
WITH d AS (
  SELECT * FROM underway_log WHERE lat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY source_file) = 1
), p AS (
  SELECT upper(regexp_replace(cruise, '^\s+|\s+$', '', 'g')) AS cruise,
         make_timestamp(year::BIGINT, 1, 1, 0, 0, 0)
           + to_microseconds(round((day_of_year - 1) * 86400000000.0)::BIGINT) AS time,
         lat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS lon
  FROM d
)
SELECT cruise, date_trunc('minute', time) AS time, avg(lat) AS lat, avg(lon) AS lon, count(*) AS n_points
FROM p GROUP BY 1, 2
