-- Last known station carried down each sheet
WITH r AS (
  SELECT * FROM submitted_rows
  QUALIFY row_number() OVER (PARTITION BY submission, line_no ORDER BY submission) = 1
)
SELECT submission, line_no,
       last_value(station IGNORE NULLS) OVER (PARTITION BY submission ORDER BY line_no
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS station
FROM r
