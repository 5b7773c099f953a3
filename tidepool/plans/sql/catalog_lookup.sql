-- Dataset and variable ids of every variable sheet row
WITH d AS (
  SELECT submission, row_number() OVER (ORDER BY CASE WHEN regexp_replace(dataset_short_name, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE regexp_replace(dataset_short_name, '^\s+|\s+$', '', 'g') END, submission) AS dataset_id
  FROM dataset_sheets WHERE row_no = 1
), r AS (
  SELECT v.submission, v.row_no, d.dataset_id, regexp_replace(v.var_short_name, '^\s+|\s+$', '', 'g') AS name
  FROM variable_sheets v LEFT JOIN d USING (submission)
), p AS (
  SELECT dataset_id, name, row_number() OVER (ORDER BY dataset_id, name) AS variable_id
  FROM (SELECT DISTINCT dataset_id, name FROM r WHERE dataset_id IS NOT NULL)
)
SELECT r.submission, r.row_no, CAST(r.dataset_id AS BIGINT) AS dataset_id, CAST(p.variable_id AS BIGINT) AS variable_id
FROM r LEFT JOIN p USING (dataset_id, name)
