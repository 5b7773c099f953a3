-- Distinct keywords of every variable
WITH kw AS (
  SELECT DISTINCT submission, regexp_replace(var_short_name, '^\s+|\s+$', '', 'g') AS var_short_name,
         regexp_replace(k, '^\s+', '', 'g') AS keyword
  FROM variable_sheets, unnest(string_split(var_keywords, ',')) AS u(k)
  WHERE var_keywords IS NOT NULL AND regexp_replace(k, '^\s+', '', 'g') <> ''
)
SELECT * FROM kw
