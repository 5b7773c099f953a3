-- Days without a file between each stream's first and last file date
WITH fi AS (
  SELECT source_file, product, level, issued,
         CAST(regexp_extract(source_file, '_t(\d+)', 1) AS INTEGER) AS tile,
         make_date(CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})(\d{3})_', 1) AS INTEGER), 1, 1)
            + CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '_(\d{4})(\d{3})_', 2) AS INTEGER) - 1 AS date
  FROM grid_slices
), f AS (SELECT DISTINCT product, level, tile, date FROM fi), s AS (SELECT product, level, tile, min(date) AS d0, max(date) AS d1 FROM f GROUP BY 1, 2, 3), e AS (SELECT product, level, tile, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM s)
SELECT * FROM e ANTI JOIN f USING (product, level, tile, date)
