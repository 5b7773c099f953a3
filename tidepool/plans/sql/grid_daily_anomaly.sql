-- Reprocessed cell values against the monthly one-degree climatology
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
)
, rep AS (
  SELECT product, time, lat, lon, value, month(date) AS month,
         CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon
  FROM cells WHERE level = 'rep'
), clim AS (
  SELECT product, month, cell_lat, cell_lon, avg(value) AS climatology FROM rep GROUP BY 1, 2, 3, 4
)
SELECT product, time, lat, lon, value, climatology, value - climatology AS anomaly
FROM rep JOIN clim USING (product, month, cell_lat, cell_lon)
