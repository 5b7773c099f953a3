-- Nearest eddy centre of the day for every float profile
WITH p AS (
  SELECT DISTINCT platform, cycle, time, lat, lon FROM {float_profile_levels}
), e AS (
  SELECT polarity, track, speed_radius, time AS seen, lat AS elat, lon AS elon FROM {eddy_tracks}
  WHERE isfinite(lat) AND isfinite(lon)
), d AS (
  SELECT *, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(elat - lat) / 2), 2)
              + cos(radians(lat)) * cos(radians(elat)) * pow(sin(radians(elon - lon) / 2), 2)))) AS distance_km
  FROM p JOIN e ON CAST(time AS DATE) = CAST(seen AS DATE)
)
SELECT platform, cycle, time, lat, lon, polarity, track, speed_radius, distance_km, distance_km <= speed_radius AS inside
FROM d
QUALIFY row_number() OVER (PARTITION BY platform, cycle ORDER BY distance_km, polarity, track, seen) = 1
