-- Per eddy track: span, detections, great-circle path length and means
WITH d AS (
  SELECT * FROM eddy_obs
  QUALIFY row_number() OVER (PARTITION BY source_file, track ORDER BY source_file) = 1
), p AS (
  SELECT CASE WHEN list_contains(string_split(source_file, '/'), 'cyclonic') THEN -1
              WHEN list_contains(string_split(source_file, '/'), 'anticyclonic') THEN 1 END AS polarity,
         track, obs_time AS time, latitude AS lat,
         CASE WHEN longitude > 180 THEN longitude - 360 ELSE longitude END AS lon,
         amplitude, speed_radius, speed_average, contour_lat[1] AS contour_lat0,
         CASE WHEN contour_lon[1] > 180 THEN contour_lon[1] - 360 ELSE contour_lon[1] END AS contour_lon0
  FROM d
)
, steps AS (
  SELECT *, 2 * 6371.0088 * asin(least(1.0, sqrt(
              pow(sin(radians(lat - lag(lat) OVER w) / 2), 2)
              + cos(radians(lag(lat) OVER w)) * cos(radians(lat)) * pow(sin(radians(lon - lag(lon) OVER w) / 2), 2)))) AS step_km
  FROM p WINDOW w AS (PARTITION BY polarity, track ORDER BY time, lat, lon)
)
SELECT polarity, track, min(time) AS first_time, max(time) AS last_time, count(*) AS n_obs,
       CAST(floor(epoch(max(time) - min(time)) / 86400) AS INTEGER) AS age_days,
       coalesce(sum(step_km), 0.0) AS path_km, avg(amplitude) AS amplitude_mean, avg(speed_radius) AS speed_radius_mean
FROM steps GROUP BY polarity, track
