-- Float climatology per calendar month, 10-degree latitude band and 100-dbar bin
WITH f AS (
  SELECT * FROM float_profiles
  WHERE juld IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
  QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY source_file) = 1
), d AS (
  SELECT *, TRY_CAST(trim(decode(platform_number)) AS BIGINT) AS platform FROM f
), p AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY platform, cycle_number ORDER BY source_file) = 1
), e AS (
  SELECT p.*, generate_subscripts(pres, 1) AS i FROM p
), lv AS (
  SELECT platform, cycle_number AS cycle, CAST(i - 1 AS INTEGER) AS level,
         TIMESTAMP '1950-01-01 00:00:00' + to_seconds(CAST(floor(juld * 86400) AS BIGINT)) AS time,
         latitude AS lat, longitude AS lon, pres[i] AS depth,
         CASE WHEN isfinite(temp[i]) AND temp[i] < 99999 THEN temp[i] END AS temp,
         CASE WHEN isfinite(psal[i]) AND psal[i] < 99999 THEN psal[i] END AS psal,
         CASE WHEN doxy IS NOT NULL AND isfinite(doxy[i]) AND doxy[i] < 99999 THEN doxy[i] END AS doxy,
         substr(temp_qc, i, 1) AS temp_qc, substr(psal_qc, i, 1) AS psal_qc, data_mode
  FROM e
), levels AS (
  SELECT *, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
         CAST(weekofyear(time) AS INTEGER) AS week, CAST(dayofyear(time) AS INTEGER) AS dayofyear
  FROM lv
)
SELECT month, CAST(10 * floor(lat / 10) AS INTEGER) AS lat_band, CAST(100 * floor(depth / 100) AS INTEGER) AS depth_bin,
       count(*) AS n, avg(temp) AS temp_mean, avg(psal) AS psal_mean,
       count(DISTINCT (platform, cycle)) AS n_profiles
FROM levels GROUP BY 1, 2, 3
