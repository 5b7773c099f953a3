-- Latest issue of every file with its number of issues
WITH fi AS (
  SELECT source_file, product, level, issued,
         CAST(regexp_extract(source_file, '_t(\d+)', 1) AS INTEGER) AS tile,
         make_date(CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})(\d{3})_', 1) AS INTEGER), 1, 1)
            + CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})(\d{3})_', 2) AS INTEGER) - 1 AS date
  FROM grid_slices
)
SELECT source_file, arg_max(product, issued) AS product, arg_max(level, issued) AS level, arg_max(tile, issued) AS tile, arg_max(date, issued) AS date, max(issued) AS issued, count(*) AS n_issues FROM fi GROUP BY source_file
