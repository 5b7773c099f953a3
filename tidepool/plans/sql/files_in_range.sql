-- PAR files dated 2020-02-25 to 2020-03-05
WITH fi AS (
  SELECT source_file, product, level, issued,
         CAST(regexp_extract(source_file, '_t(\d+)', 1) AS INTEGER) AS tile,
         make_date(CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})(\d{3})_', 1) AS INTEGER), 1, 1)
            + CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})(\d{3})_', 2) AS INTEGER) - 1 AS date
  FROM grid_slices
)
SELECT DISTINCT source_file, date FROM fi WHERE product = 'par' AND date BETWEEN DATE '2020-02-25' AND DATE '2020-03-05'
