-- Day number and 8-day composite period of every file date
WITH fi AS (
  SELECT source_file, product, level, issued,
         CAST(regexp_extract(source_file, '_t(\d+)', 1) AS INTEGER) AS tile,
         make_date(CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})(\d{3})_', 1) AS INTEGER), 1, 1)
            + CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})(\d{3})_', 2) AS INTEGER) - 1 AS date
  FROM grid_slices
), d AS (SELECT DISTINCT date FROM fi)
SELECT date, CAST(year(date) * 1000 + dayofyear(date) AS INTEGER) AS day_number, make_date(year(date), 1, 1) + CAST(8 * floor((dayofyear(date) - 1) / 8) AS INTEGER) AS period_start, least(make_date(year(date), 1, 1) + CAST(8 * floor((dayofyear(date) - 1) / 8) AS INTEGER) + 7, make_date(year(date), 12, 31)) AS period_end FROM d
