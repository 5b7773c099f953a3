-- Variables with data that the variable sheet describes, per submission and cruise
WITH r AS (SELECT *, upper(regexp_replace(cruise_name, '^\s+|\s+$', '', 'g')) AS cruise FROM submitted_rows WHERE cruise_name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY submission, line_no ORDER BY submission) = 1), m AS (
SELECT submission, cruise, 'prochlorococcus' AS var_short_name, count(*) FILTER (WHERE prochlorococcus IS NOT NULL AND regexp_replace(prochlorococcus, '^\s+|\s+$', '', 'g') <> '') AS n FROM r GROUP BY 1, 2
UNION ALL
SELECT submission, cruise, 'synechococcus' AS var_short_name, count(*) FILTER (WHERE synechococcus IS NOT NULL AND regexp_replace(synechococcus, '^\s+|\s+$', '', 'g') <> '') AS n FROM r GROUP BY 1, 2
UNION ALL
SELECT submission, cruise, 'nitrate' AS var_short_name, count(*) FILTER (WHERE nitrate IS NOT NULL AND regexp_replace(nitrate, '^\s+|\s+$', '', 'g') <> '') AS n FROM r GROUP BY 1, 2
), v AS (SELECT submission, regexp_replace(var_short_name, '^\s+|\s+$', '', 'g') AS var_short_name, regexp_replace(var_long_name, '^\s+|\s+$', '', 'g') AS long_name, regexp_replace(var_unit, '^\s+|\s+$', '', 'g') AS unit FROM variable_sheets QUALIFY row_number() OVER (PARTITION BY submission, regexp_replace(var_short_name, '^\s+|\s+$', '', 'g') ORDER BY row_no) = 1)
SELECT m.submission, m.var_short_name, m.cruise, v.long_name, v.unit FROM m JOIN v ON m.submission = v.submission AND m.var_short_name = v.var_short_name WHERE m.n > 0
