-- Keywords of every variable with those of its dataset's cruises and regions
WITH v AS (
  SELECT submission, regexp_replace(var_short_name, '^\s+|\s+$', '', 'g') AS var_short_name, var_keywords
  FROM variable_sheets
), shared AS (
  SELECT submission, cruise_names AS keyword FROM dataset_sheets
  UNION ALL SELECT l.submission, unnest([c.name, c.nickname]) FROM {link_dataset_cruises} l JOIN cruises c USING (cruise_id)
  UNION ALL SELECT dataset, region_name FROM {tag_dataset_regions}
), k AS (
  SELECT submission, var_short_name, unnest(string_split(var_keywords, ',')) AS keyword FROM v
  UNION ALL SELECT v.submission, v.var_short_name, s.keyword FROM v JOIN shared s USING (submission)
)
SELECT DISTINCT submission, var_short_name, lower(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) AS keyword
FROM k WHERE regexp_replace(keyword, '^\s+|\s+$', '', 'g') <> ''
