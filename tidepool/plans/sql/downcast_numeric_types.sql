-- Smallest signed type of each numeric column of the float level table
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
SELECT 'platform' AS column_name,
       CASE WHEN count(platform) = 0 THEN 'bigint'
            WHEN count(*) FILTER (WHERE CAST(platform AS DOUBLE) <> floor(CAST(platform AS DOUBLE))) > 0 THEN 'double'
            WHEN min(CAST(platform AS DOUBLE)) >= -128 AND max(CAST(platform AS DOUBLE)) <= 127 THEN 'tinyint'
            WHEN min(CAST(platform AS DOUBLE)) >= -32768 AND max(CAST(platform AS DOUBLE)) <= 32767 THEN 'smallint'
            WHEN min(CAST(platform AS DOUBLE)) >= -2147483648 AND max(CAST(platform AS DOUBLE)) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM levels UNION ALL
SELECT 'cycle' AS column_name,
       CASE WHEN count(cycle) = 0 THEN 'int'
            WHEN count(*) FILTER (WHERE CAST(cycle AS DOUBLE) <> floor(CAST(cycle AS DOUBLE))) > 0 THEN 'double'
            WHEN min(CAST(cycle AS DOUBLE)) >= -128 AND max(CAST(cycle AS DOUBLE)) <= 127 THEN 'tinyint'
            WHEN min(CAST(cycle AS DOUBLE)) >= -32768 AND max(CAST(cycle AS DOUBLE)) <= 32767 THEN 'smallint'
            WHEN min(CAST(cycle AS DOUBLE)) >= -2147483648 AND max(CAST(cycle AS DOUBLE)) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM levels UNION ALL
SELECT 'level' AS column_name,
       CASE WHEN count(level) = 0 THEN 'int'
            WHEN count(*) FILTER (WHERE CAST(level AS DOUBLE) <> floor(CAST(level AS DOUBLE))) > 0 THEN 'double'
            WHEN min(CAST(level AS DOUBLE)) >= -128 AND max(CAST(level AS DOUBLE)) <= 127 THEN 'tinyint'
            WHEN min(CAST(level AS DOUBLE)) >= -32768 AND max(CAST(level AS DOUBLE)) <= 32767 THEN 'smallint'
            WHEN min(CAST(level AS DOUBLE)) >= -2147483648 AND max(CAST(level AS DOUBLE)) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM levels UNION ALL
SELECT 'depth' AS column_name,
       CASE WHEN count(depth) = 0 THEN 'double'
            WHEN count(*) FILTER (WHERE CAST(depth AS DOUBLE) <> floor(CAST(depth AS DOUBLE))) > 0 THEN 'double'
            WHEN min(CAST(depth AS DOUBLE)) >= -128 AND max(CAST(depth AS DOUBLE)) <= 127 THEN 'tinyint'
            WHEN min(CAST(depth AS DOUBLE)) >= -32768 AND max(CAST(depth AS DOUBLE)) <= 32767 THEN 'smallint'
            WHEN min(CAST(depth AS DOUBLE)) >= -2147483648 AND max(CAST(depth AS DOUBLE)) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM levels UNION ALL
SELECT 'temp' AS column_name,
       CASE WHEN count(temp) = 0 THEN 'double'
            WHEN count(*) FILTER (WHERE CAST(temp AS DOUBLE) <> floor(CAST(temp AS DOUBLE))) > 0 THEN 'double'
            WHEN min(CAST(temp AS DOUBLE)) >= -128 AND max(CAST(temp AS DOUBLE)) <= 127 THEN 'tinyint'
            WHEN min(CAST(temp AS DOUBLE)) >= -32768 AND max(CAST(temp AS DOUBLE)) <= 32767 THEN 'smallint'
            WHEN min(CAST(temp AS DOUBLE)) >= -2147483648 AND max(CAST(temp AS DOUBLE)) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM levels UNION ALL
SELECT 'psal' AS column_name,
       CASE WHEN count(psal) = 0 THEN 'double'
            WHEN count(*) FILTER (WHERE CAST(psal AS DOUBLE) <> floor(CAST(psal AS DOUBLE))) > 0 THEN 'double'
            WHEN min(CAST(psal AS DOUBLE)) >= -128 AND max(CAST(psal AS DOUBLE)) <= 127 THEN 'tinyint'
            WHEN min(CAST(psal AS DOUBLE)) >= -32768 AND max(CAST(psal AS DOUBLE)) <= 32767 THEN 'smallint'
            WHEN min(CAST(psal AS DOUBLE)) >= -2147483648 AND max(CAST(psal AS DOUBLE)) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM levels UNION ALL
SELECT 'doxy' AS column_name,
       CASE WHEN count(doxy) = 0 THEN 'double'
            WHEN count(*) FILTER (WHERE CAST(doxy AS DOUBLE) <> floor(CAST(doxy AS DOUBLE))) > 0 THEN 'double'
            WHEN min(CAST(doxy AS DOUBLE)) >= -128 AND max(CAST(doxy AS DOUBLE)) <= 127 THEN 'tinyint'
            WHEN min(CAST(doxy AS DOUBLE)) >= -32768 AND max(CAST(doxy AS DOUBLE)) <= 32767 THEN 'smallint'
            WHEN min(CAST(doxy AS DOUBLE)) >= -2147483648 AND max(CAST(doxy AS DOUBLE)) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM levels UNION ALL
SELECT 'year' AS column_name,
       CASE WHEN count(year) = 0 THEN 'int'
            WHEN count(*) FILTER (WHERE CAST(year AS DOUBLE) <> floor(CAST(year AS DOUBLE))) > 0 THEN 'double'
            WHEN min(CAST(year AS DOUBLE)) >= -128 AND max(CAST(year AS DOUBLE)) <= 127 THEN 'tinyint'
            WHEN min(CAST(year AS DOUBLE)) >= -32768 AND max(CAST(year AS DOUBLE)) <= 32767 THEN 'smallint'
            WHEN min(CAST(year AS DOUBLE)) >= -2147483648 AND max(CAST(year AS DOUBLE)) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM levels UNION ALL
SELECT 'month' AS column_name,
       CASE WHEN count(month) = 0 THEN 'int'
            WHEN count(*) FILTER (WHERE CAST(month AS DOUBLE) <> floor(CAST(month AS DOUBLE))) > 0 THEN 'double'
            WHEN min(CAST(month AS DOUBLE)) >= -128 AND max(CAST(month AS DOUBLE)) <= 127 THEN 'tinyint'
            WHEN min(CAST(month AS DOUBLE)) >= -32768 AND max(CAST(month AS DOUBLE)) <= 32767 THEN 'smallint'
            WHEN min(CAST(month AS DOUBLE)) >= -2147483648 AND max(CAST(month AS DOUBLE)) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM levels UNION ALL
SELECT 'week' AS column_name,
       CASE WHEN count(week) = 0 THEN 'int'
            WHEN count(*) FILTER (WHERE CAST(week AS DOUBLE) <> floor(CAST(week AS DOUBLE))) > 0 THEN 'double'
            WHEN min(CAST(week AS DOUBLE)) >= -128 AND max(CAST(week AS DOUBLE)) <= 127 THEN 'tinyint'
            WHEN min(CAST(week AS DOUBLE)) >= -32768 AND max(CAST(week AS DOUBLE)) <= 32767 THEN 'smallint'
            WHEN min(CAST(week AS DOUBLE)) >= -2147483648 AND max(CAST(week AS DOUBLE)) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM levels UNION ALL
SELECT 'dayofyear' AS column_name,
       CASE WHEN count(dayofyear) = 0 THEN 'int'
            WHEN count(*) FILTER (WHERE CAST(dayofyear AS DOUBLE) <> floor(CAST(dayofyear AS DOUBLE))) > 0 THEN 'double'
            WHEN min(CAST(dayofyear AS DOUBLE)) >= -128 AND max(CAST(dayofyear AS DOUBLE)) <= 127 THEN 'tinyint'
            WHEN min(CAST(dayofyear AS DOUBLE)) >= -32768 AND max(CAST(dayofyear AS DOUBLE)) <= 32767 THEN 'smallint'
            WHEN min(CAST(dayofyear AS DOUBLE)) >= -2147483648 AND max(CAST(dayofyear AS DOUBLE)) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM levels
