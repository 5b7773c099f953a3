-- Sensor vocabulary id per variable sheet row
WITH v AS (SELECT lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS k, min(term_id) AS id FROM catalog_terms WHERE kind = 'sensor' GROUP BY 1)
SELECT s.submission, s.row_no, s.var_sensor, coalesce(v.id, 0) AS sensor_id
FROM variable_sheets s LEFT JOIN v ON lower(regexp_replace(s.var_sensor, '^\s+|\s+$', '', 'g')) = v.k
