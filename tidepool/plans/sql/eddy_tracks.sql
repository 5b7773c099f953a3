-- Both polarities with track age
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
SELECT *, CAST(floor(epoch(max(time) OVER w - min(time) OVER w) / 86400) AS INTEGER) AS age_days,
       year(time) AS year, month(time) AS month, weekofyear(time) AS week, dayofyear(time) AS dayofyear
FROM p WINDOW w AS (PARTITION BY polarity, track)
