-- Mean of every cell per seven-day period counted from 6 January 1993
WITH c AS (
  SELECT *, CAST(time AS DATE) AS date,
         DATE '1993-01-06' + 7 * CAST(floor((CAST(time AS DATE) - DATE '1993-01-06') / 7.0) AS INTEGER) AS period_start
  FROM {gridded_product_cells}
)
SELECT product, level, period_start, lat, lon, avg(value) AS value_mean, count(DISTINCT date) AS n_days
FROM c GROUP BY ALL
