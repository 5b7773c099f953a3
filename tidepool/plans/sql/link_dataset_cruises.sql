-- Dataset-cruise links by name or nickname
WITH al AS (
  SELECT cruise_id, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS alias FROM cruises
  UNION SELECT cruise_id, lower(regexp_replace(nickname, '^\s+|\s+$', '', 'g')) FROM cruises WHERE nickname IS NOT NULL
), nm AS (
  SELECT submission, regexp_replace(cruise_names, '^\s+|\s+$', '', 'g') AS cruise_name FROM dataset_sheets
  WHERE cruise_names IS NOT NULL AND regexp_replace(cruise_names, '^\s+|\s+$', '', 'g') <> ''
)
SELECT DISTINCT nm.submission, al.cruise_id FROM nm JOIN al ON lower(nm.cruise_name) = al.alias
