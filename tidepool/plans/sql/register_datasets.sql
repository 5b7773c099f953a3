-- One catalog dataset row per submission, numbered by short name
WITH f AS (SELECT * FROM dataset_sheets WHERE row_no = 1),
d AS (
  SELECT submission, CASE WHEN regexp_replace(dataset_short_name, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE regexp_replace(dataset_short_name, '^\s+|\s+$', '', 'g') END AS short_name, CASE WHEN regexp_replace(dataset_long_name, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE regexp_replace(dataset_long_name, '^\s+|\s+$', '', 'g') END AS long_name,
         CASE WHEN regexp_replace(dataset_version, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE regexp_replace(dataset_version, '^\s+|\s+$', '', 'g') END AS version, CASE WHEN regexp_replace(dataset_release_date, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE regexp_replace(dataset_release_date, '^\s+|\s+$', '', 'g') END AS release_date, CASE WHEN regexp_replace(dataset_make, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE regexp_replace(dataset_make, '^\s+|\s+$', '', 'g') END AS make,
         CASE WHEN regexp_replace(dataset_source, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE regexp_replace(dataset_source, '^\s+|\s+$', '', 'g') END AS source, CASE WHEN regexp_replace(dataset_distributor, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE regexp_replace(dataset_distributor, '^\s+|\s+$', '', 'g') END AS distributor,
         CASE WHEN regexp_replace(dataset_acknowledgement, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE regexp_replace(dataset_acknowledgement, '^\s+|\s+$', '', 'g') END AS acknowledgement, CASE WHEN regexp_replace(dataset_history, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE regexp_replace(dataset_history, '^\s+|\s+$', '', 'g') END AS history,
         CASE WHEN regexp_replace(dataset_description, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE regexp_replace(dataset_description, '^\s+|\s+$', '', 'g') END AS description,
         CAST(CASE regexp_replace(climatology, '^\s+|\s+$', '', 'g') WHEN '1' THEN 1 WHEN '0' THEN 0 END AS INTEGER) AS climatology
  FROM f
)
SELECT CAST(row_number() OVER (ORDER BY short_name, submission) AS BIGINT) AS dataset_id, short_name, long_name,
       version, release_date, make, source, distributor, acknowledgement, history, description, climatology
FROM d
