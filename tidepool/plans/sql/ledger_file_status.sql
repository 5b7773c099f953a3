-- Status of every ledgered file from its row with the greatest ledger_id
SELECT table_name, original_name,
       CASE WHEN arg_max_null(error_str, ledger_id) IS NOT NULL THEN 'retry'
            WHEN arg_max_null(path, ledger_id) IS NULL THEN 'pending' ELSE 'done' END AS status,
       count(*) AS attempts, max(ledger_id) AS ledger_id
FROM file_ledger GROUP BY 1, 2
