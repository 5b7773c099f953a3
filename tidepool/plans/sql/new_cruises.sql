-- Underway cruise tokens absent from the cruise catalog
WITH t AS (
  SELECT DISTINCT upper(regexp_replace(cruise, '^\s+|\s+$', '', 'g')) AS cruise, source_file, line_no
  FROM underway_log
)
SELECT cruise, count(*) AS n_rows FROM t
WHERE cruise NOT IN (SELECT upper(name) FROM cruises)
GROUP BY cruise
