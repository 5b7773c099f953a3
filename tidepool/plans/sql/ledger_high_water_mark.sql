-- Resume date per table
WITH d AS (
  SELECT *, make_date(CAST(regexp_extract(original_name, '_(\d{4})(\d{2})(\d{2})', 1) AS INTEGER),
                      CAST(regexp_extract(original_name, '_(\d{4})(\d{2})(\d{2})', 2) AS INTEGER),
                      CAST(regexp_extract(original_name, '_(\d{4})(\d{2})(\d{2})', 3) AS INTEGER)) AS data_date
  FROM file_ledger
), a AS (
  SELECT table_name,
         max(CASE WHEN staged IS NOT NULL AND ingested IS NULL THEN data_date END) AS staged,
         max(CASE WHEN ingested IS NOT NULL THEN data_date END) AS ingested,
         max(CASE WHEN error_str IS NOT NULL THEN data_date END) AS failed
  FROM d GROUP BY 1
)
SELECT table_name,
       CASE WHEN staged IS NOT NULL THEN staged
            ELSE greatest(ingested, coalesce(failed, DATE '1900-01-01')) END AS resume_date,
       CASE WHEN staged IS NOT NULL THEN 'staged' ELSE 'ingested' END AS reason
FROM a
