-- Hourly files done per tile and day of the hourly table
WITH st AS (
  SELECT table_name, original_name,
         CASE WHEN arg_max_null(error_str, ledger_id) IS NOT NULL THEN 'retry'
              WHEN arg_max_null(path, ledger_id) IS NULL THEN 'pending' ELSE 'done' END AS status
  FROM file_ledger GROUP BY 1, 2
), f AS (
  SELECT table_name, status,
         CAST(regexp_extract(original_name, '_t(\d+)', 1) AS INTEGER) AS tile,
         make_date(CAST(regexp_extract(original_name, '_(\d{4})(\d{2})(\d{2})(\d{2})', 1) AS INTEGER),
                   CAST(regexp_extract(original_name, '_(\d{4})(\d{2})(\d{2})(\d{2})', 2) AS INTEGER),
                   CAST(regexp_extract(original_name, '_(\d{4})(\d{2})(\d{2})(\d{2})', 3) AS INTEGER)) AS day,
         CAST(regexp_extract(original_name, '_(\d{4})(\d{2})(\d{2})(\d{2})', 4) AS INTEGER) AS hour
  FROM st WHERE table_name = 'wind_nrt_hourly'
)
SELECT table_name, tile, day, count(DISTINCT CASE WHEN status = 'done' THEN hour END) AS n_done,
       count(DISTINCT CASE WHEN status = 'done' THEN hour END) = 24 AS complete
FROM f GROUP BY 1, 2, 3
