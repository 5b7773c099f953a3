-- Columns holding a single raw value on every row of a submission
WITH r AS (SELECT * FROM submitted_rows QUALIFY row_number() OVER (PARTITION BY submission, line_no ORDER BY submission) = 1), m AS (
SELECT submission, 'time' AS column_name, count(time) AS n, count(*) AS n_all, min(time) AS lo, max(time) AS hi FROM r GROUP BY 1
UNION ALL
SELECT submission, 'lat' AS column_name, count(lat) AS n, count(*) AS n_all, min(lat) AS lo, max(lat) AS hi FROM r GROUP BY 1
UNION ALL
SELECT submission, 'lon' AS column_name, count(lon) AS n, count(*) AS n_all, min(lon) AS lo, max(lon) AS hi FROM r GROUP BY 1
UNION ALL
SELECT submission, 'depth' AS column_name, count(depth) AS n, count(*) AS n_all, min(depth) AS lo, max(depth) AS hi FROM r GROUP BY 1
UNION ALL
SELECT submission, 'cruise_name' AS column_name, count(cruise_name) AS n, count(*) AS n_all, min(cruise_name) AS lo, max(cruise_name) AS hi FROM r GROUP BY 1
UNION ALL
SELECT submission, 'station' AS column_name, count(station) AS n, count(*) AS n_all, min(station) AS lo, max(station) AS hi FROM r GROUP BY 1
UNION ALL
SELECT submission, 'prochlorococcus' AS column_name, count(prochlorococcus) AS n, count(*) AS n_all, min(prochlorococcus) AS lo, max(prochlorococcus) AS hi FROM r GROUP BY 1
UNION ALL
SELECT submission, 'synechococcus' AS column_name, count(synechococcus) AS n, count(*) AS n_all, min(synechococcus) AS lo, max(synechococcus) AS hi FROM r GROUP BY 1
UNION ALL
SELECT submission, 'nitrate' AS column_name, count(nitrate) AS n, count(*) AS n_all, min(nitrate) AS lo, max(nitrate) AS hi FROM r GROUP BY 1
UNION ALL
SELECT submission, 'comment' AS column_name, count(comment) AS n, count(*) AS n_all, min(comment) AS lo, max(comment) AS hi FROM r GROUP BY 1
) SELECT submission, column_name, lo AS value FROM m WHERE n = 0 OR (n = n_all AND lo = hi)
