-- Comments safe for comma-delimited export
WITH r AS (
  SELECT * FROM submitted_rows
  QUALIFY row_number() OVER (PARTITION BY submission, line_no ORDER BY submission) = 1
)
SELECT submission, line_no,
       replace(regexp_replace(coalesce(comment, ''), '["\r\n\x{00A0}]', '', 'g'), ',', ';') AS comment
FROM r
