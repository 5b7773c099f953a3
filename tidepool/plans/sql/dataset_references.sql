-- Non-blank references per dataset short name
WITH n AS (SELECT submission, regexp_replace(dataset_short_name, '^\s+|\s+$', '', 'g') AS short_name FROM dataset_sheets WHERE row_no = 1)
SELECT DISTINCT n.short_name, regexp_replace(s.dataset_references, '^\s+|\s+$', '', 'g') AS reference
FROM dataset_sheets s JOIN n USING (submission)
WHERE s.dataset_references IS NOT NULL AND regexp_replace(s.dataset_references, '^\s+|\s+$', '', 'g') <> ''
