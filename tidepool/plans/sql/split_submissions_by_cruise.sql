-- Columns holding data per submission and cruise
WITH r AS (SELECT *, upper(regexp_replace(cruise_name, '^\s+|\s+$', '', 'g')) AS cruise FROM submitted_rows WHERE cruise_name IS NOT NULL QUALIFY row_number() OVER (PARTITION BY submission, line_no ORDER BY submission) = 1), m AS (
SELECT submission, cruise, 'time' AS column_name, count(*) FILTER (WHERE time IS NOT NULL AND regexp_replace(time, '^\s+|\s+$', '', 'g') <> '') AS n_values FROM r GROUP BY 1, 2
UNION ALL
SELECT submission, cruise, 'lat' AS column_name, count(*) FILTER (WHERE lat IS NOT NULL AND regexp_replace(lat, '^\s+|\s+$', '', 'g') <> '') AS n_values FROM r GROUP BY 1, 2
UNION ALL
SELECT submission, cruise, 'lon' AS column_name, count(*) FILTER (WHERE lon IS NOT NULL AND regexp_replace(lon, '^\s+|\s+$', '', 'g') <> '') AS n_values FROM r GROUP BY 1, 2
UNION ALL
SELECT submission, cruise, 'depth' AS column_name, count(*) FILTER (WHERE depth IS NOT NULL AND regexp_replace(depth, '^\s+|\s+$', '', 'g') <> '') AS n_values FROM r GROUP BY 1, 2
UNION ALL
SELECT submission, cruise, 'station' AS column_name, count(*) FILTER (WHERE station IS NOT NULL AND regexp_replace(station, '^\s+|\s+$', '', 'g') <> '') AS n_values FROM r GROUP BY 1, 2
UNION ALL
SELECT submission, cruise, 'prochlorococcus' AS column_name, count(*) FILTER (WHERE prochlorococcus IS NOT NULL AND regexp_replace(prochlorococcus, '^\s+|\s+$', '', 'g') <> '') AS n_values FROM r GROUP BY 1, 2
UNION ALL
SELECT submission, cruise, 'synechococcus' AS column_name, count(*) FILTER (WHERE synechococcus IS NOT NULL AND regexp_replace(synechococcus, '^\s+|\s+$', '', 'g') <> '') AS n_values FROM r GROUP BY 1, 2
UNION ALL
SELECT submission, cruise, 'nitrate' AS column_name, count(*) FILTER (WHERE nitrate IS NOT NULL AND regexp_replace(nitrate, '^\s+|\s+$', '', 'g') <> '') AS n_values FROM r GROUP BY 1, 2
UNION ALL
SELECT submission, cruise, 'comment' AS column_name, count(*) FILTER (WHERE comment IS NOT NULL AND regexp_replace(comment, '^\s+|\s+$', '', 'g') <> '') AS n_values FROM r GROUP BY 1, 2
) SELECT * FROM m WHERE n_values > 0
