-- Mostly empty submitted columns packed into one map of the non-null cells
WITH r AS (
  SELECT * FROM submitted_rows
  QUALIFY row_number() OVER (PARTITION BY submission, line_no ORDER BY submission) = 1
)
SELECT submission, line_no, time, lat, lon, depth,
       map_from_entries(list_filter([
         {'k': 'cruise_name', 'v': cruise_name}, {'k': 'station', 'v': station},
         {'k': 'prochlorococcus', 'v': prochlorococcus}, {'k': 'synechococcus', 'v': synechococcus},
         {'k': 'nitrate', 'v': nitrate}, {'k': 'comment', 'v': comment}], lambda e: e.v IS NOT NULL)) AS sparse
FROM r
