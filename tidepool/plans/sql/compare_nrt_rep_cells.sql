-- nrt and rep cells of the same days compared with a relative tolerance
WITH g AS (
  SELECT * FROM grid_slices QUALIFY issued = max(issued) OVER (PARTITION BY source_file)
), gd AS (
  SELECT *, make_date(CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})(\d{3})_', 1) AS INTEGER), 1, 1)
            + CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})(\d{3})_', 2) AS INTEGER) - 1 AS date,
            CAST(regexp_extract(source_file, '_t(\d+)', 1) AS INTEGER) AS tile
  FROM g
), cells AS (
  SELECT source_file, product, level, tile, CAST(date AS TIMESTAMP) AS time, date,
         lat[(i - 1) // len(lon) + 1] AS lat,
         CASE WHEN lon[(i - 1) % len(lon) + 1] > 180 THEN lon[(i - 1) % len(lon) + 1] - 360
              ELSE lon[(i - 1) % len(lon) + 1] END AS lon,
         cell_values[i] AS value
  FROM gd, range(1, len(cell_values) + 1) AS r(i)
  WHERE cell_values[i] IS NOT NULL
), days AS (
  SELECT product, tile, time FROM (SELECT DISTINCT product, tile, time, level FROM cells)
  GROUP BY 1, 2, 3 HAVING count(DISTINCT level) = 2
), b AS (SELECT c.* FROM cells c JOIN days USING (product, tile, time)),
rep AS (SELECT product, time, lat, lon, value AS value_rep FROM b WHERE level = 'rep'),
nrt AS (SELECT product, time, lat, lon, value AS value_nrt FROM b WHERE level = 'nrt'),
j AS (SELECT * FROM rep FULL OUTER JOIN nrt USING (product, time, lat, lon))
SELECT product, time, lat, lon, value_rep, value_nrt,
       CASE WHEN value_nrt IS NULL THEN 'only_rep' WHEN value_rep IS NULL THEN 'only_nrt'
            WHEN abs(value_rep - value_nrt) > 1e-6 * greatest(abs(value_rep), abs(value_nrt)) THEN 'differs' END AS status
FROM j WHERE status IS NOT NULL
