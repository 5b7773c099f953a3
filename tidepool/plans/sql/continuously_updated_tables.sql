-- Latest ingestion, latest ingested data date and files done per table
WITH st AS (
  SELECT table_name, original_name,
         CASE WHEN arg_max_null(error_str, ledger_id) IS NOT NULL THEN 'retry'
              WHEN arg_max_null(path, ledger_id) IS NULL THEN 'pending' ELSE 'done' END AS status
  FROM file_ledger GROUP BY 1, 2
), d AS (
  SELECT *, make_date(CAST(regexp_extract(original_name, '_(\d{4})(\d{2})(\d{2})', 1) AS INTEGER),
                      CAST(regexp_extract(original_name, '_(\d{4})(\d{2})(\d{2})', 2) AS INTEGER),
                      CAST(regexp_extract(original_name, '_(\d{4})(\d{2})(\d{2})', 3) AS INTEGER)) AS data_date
  FROM file_ledger
)
SELECT d.table_name, max(ingested) AS last_ingested,
       max(CASE WHEN ingested IS NOT NULL THEN data_date END) AS last_data_date,
       (SELECT count(DISTINCT original_name) FROM st WHERE st.table_name = d.table_name AND status = 'done')
         AS n_files_done
FROM d GROUP BY d.table_name
