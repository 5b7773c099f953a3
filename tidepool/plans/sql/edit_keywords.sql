-- Keywords after adding two to the nutrients datasets and removing two everywhere
WITH kw AS (
  SELECT DISTINCT submission, regexp_replace(var_short_name, '^\s+|\s+$', '', 'g') AS var_short_name,
         regexp_replace(k, '^\s+', '', 'g') AS keyword
  FROM variable_sheets, unnest(string_split(var_keywords, ',')) AS u(k)
  WHERE var_keywords IS NOT NULL AND regexp_replace(k, '^\s+', '', 'g') <> ''
), added AS (
  SELECT DISTINCT submission, regexp_replace(var_short_name, '^\s+|\s+$', '', 'g') AS var_short_name, a.keyword
  FROM variable_sheets, (VALUES ('cruise survey'), ('in-situ')) a(keyword)
  WHERE starts_with(submission, 'nutrients_')
), u AS (SELECT * FROM kw UNION SELECT * FROM added)
SELECT DISTINCT * FROM u WHERE lower(keyword) NOT IN ('picoplankton', 'bottle')
