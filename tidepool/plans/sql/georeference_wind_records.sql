-- Wind records with the ship positions of the same cruise and minute
WITH w AS (
  SELECT DISTINCT * FROM wind_log
  WHERE hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59 AND second BETWEEN 0 AND 59 AND msec BETWEEN 0 AND 999
    AND jday BETWEEN 1 AND dayofyear(make_date(CAST(year AS INTEGER), 12, 31))
), t AS (
  SELECT *, upper(regexp_replace(cruise, '^\s+|\s+$', '', 'g')) AS code,
         make_timestamp(CAST(year AS BIGINT), 1, 1, hour, minute, 0) + to_days(jday - 1) AS at
  FROM w
)
SELECT t.source_file, t.line_no, u.source_file AS track_file, u.line_no AS track_line, u.cruise, t.at AS time,
       u.lat, u.lon, t.wind_true_speed, t.wind_true_heading
FROM t JOIN {underway_clean} u ON t.code = u.cruise AND t.at = date_trunc('minute', u.time)
