-- Inferred column types and nullability per submission
WITH r AS (SELECT * FROM submitted_rows QUALIFY row_number() OVER (PARTITION BY submission, line_no ORDER BY submission) = 1), t AS (SELECT submission
, regexp_replace(time, '^\s+|\s+$', '', 'g') AS t_time, coalesce(regexp_replace(time, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(time, '^\s+|\s+$', '', 'g')) <> 'nan', false) AS v_time
, regexp_replace(lat, '^\s+|\s+$', '', 'g') AS t_lat, coalesce(regexp_replace(lat, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(lat, '^\s+|\s+$', '', 'g')) <> 'nan', false) AS v_lat
, regexp_replace(lon, '^\s+|\s+$', '', 'g') AS t_lon, coalesce(regexp_replace(lon, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(lon, '^\s+|\s+$', '', 'g')) <> 'nan', false) AS v_lon
, regexp_replace(depth, '^\s+|\s+$', '', 'g') AS t_depth, coalesce(regexp_replace(depth, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(depth, '^\s+|\s+$', '', 'g')) <> 'nan', false) AS v_depth
, regexp_replace(cruise_name, '^\s+|\s+$', '', 'g') AS t_cruise_name, coalesce(regexp_replace(cruise_name, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(cruise_name, '^\s+|\s+$', '', 'g')) <> 'nan', false) AS v_cruise_name
, regexp_replace(station, '^\s+|\s+$', '', 'g') AS t_station, coalesce(regexp_replace(station, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(station, '^\s+|\s+$', '', 'g')) <> 'nan', false) AS v_station
, regexp_replace(prochlorococcus, '^\s+|\s+$', '', 'g') AS t_prochlorococcus, coalesce(regexp_replace(prochlorococcus, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(prochlorococcus, '^\s+|\s+$', '', 'g')) <> 'nan', false) AS v_prochlorococcus
, regexp_replace(synechococcus, '^\s+|\s+$', '', 'g') AS t_synechococcus, coalesce(regexp_replace(synechococcus, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(synechococcus, '^\s+|\s+$', '', 'g')) <> 'nan', false) AS v_synechococcus
, regexp_replace(nitrate, '^\s+|\s+$', '', 'g') AS t_nitrate, coalesce(regexp_replace(nitrate, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(nitrate, '^\s+|\s+$', '', 'g')) <> 'nan', false) AS v_nitrate
, regexp_replace(comment, '^\s+|\s+$', '', 'g') AS t_comment, coalesce(regexp_replace(comment, '^\s+|\s+$', '', 'g') <> '' AND lower(regexp_replace(comment, '^\s+|\s+$', '', 'g')) <> 'nan', false) AS v_comment
FROM r)
SELECT submission, 'time' AS column_name, 'timestamp' AS inferred_type, false AS nullable FROM t GROUP BY submission
UNION ALL
SELECT submission, 'lat' AS column_name, CASE WHEN count(*) FILTER (WHERE v_lat) = 0 THEN 'string' WHEN count(*) FILTER (WHERE v_lat AND NOT regexp_full_match(t_lat, '[+-]?\d+')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE v_lat AND NOT regexp_full_match(t_lat, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) = 0 THEN 'double' ELSE 'string' END AS inferred_type, false AS nullable FROM t GROUP BY submission
UNION ALL
SELECT submission, 'lon' AS column_name, CASE WHEN count(*) FILTER (WHERE v_lon) = 0 THEN 'string' WHEN count(*) FILTER (WHERE v_lon AND NOT regexp_full_match(t_lon, '[+-]?\d+')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE v_lon AND NOT regexp_full_match(t_lon, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) = 0 THEN 'double' ELSE 'string' END AS inferred_type, false AS nullable FROM t GROUP BY submission
UNION ALL
SELECT submission, 'depth' AS column_name, CASE WHEN count(*) FILTER (WHERE v_depth) = 0 THEN 'string' WHEN count(*) FILTER (WHERE v_depth AND NOT regexp_full_match(t_depth, '[+-]?\d+')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE v_depth AND NOT regexp_full_match(t_depth, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) = 0 THEN 'double' ELSE 'string' END AS inferred_type, count(*) FILTER (WHERE v_depth) = 0 AS nullable FROM t GROUP BY submission
UNION ALL
SELECT submission, 'cruise_name' AS column_name, CASE WHEN count(*) FILTER (WHERE v_cruise_name) = 0 THEN 'string' WHEN count(*) FILTER (WHERE v_cruise_name AND NOT regexp_full_match(t_cruise_name, '[+-]?\d+')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE v_cruise_name AND NOT regexp_full_match(t_cruise_name, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) = 0 THEN 'double' ELSE 'string' END AS inferred_type, true AS nullable FROM t GROUP BY submission
UNION ALL
SELECT submission, 'station' AS column_name, CASE WHEN count(*) FILTER (WHERE v_station) = 0 THEN 'string' WHEN count(*) FILTER (WHERE v_station AND NOT regexp_full_match(t_station, '[+-]?\d+')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE v_station AND NOT regexp_full_match(t_station, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) = 0 THEN 'double' ELSE 'string' END AS inferred_type, true AS nullable FROM t GROUP BY submission
UNION ALL
SELECT submission, 'prochlorococcus' AS column_name, CASE WHEN count(*) FILTER (WHERE v_prochlorococcus) = 0 THEN 'string' WHEN count(*) FILTER (WHERE v_prochlorococcus AND NOT regexp_full_match(t_prochlorococcus, '[+-]?\d+')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE v_prochlorococcus AND NOT regexp_full_match(t_prochlorococcus, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) = 0 THEN 'double' ELSE 'string' END AS inferred_type, true AS nullable FROM t GROUP BY submission
UNION ALL
SELECT submission, 'synechococcus' AS column_name, CASE WHEN count(*) FILTER (WHERE v_synechococcus) = 0 THEN 'string' WHEN count(*) FILTER (WHERE v_synechococcus AND NOT regexp_full_match(t_synechococcus, '[+-]?\d+')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE v_synechococcus AND NOT regexp_full_match(t_synechococcus, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) = 0 THEN 'double' ELSE 'string' END AS inferred_type, true AS nullable FROM t GROUP BY submission
UNION ALL
SELECT submission, 'nitrate' AS column_name, CASE WHEN count(*) FILTER (WHERE v_nitrate) = 0 THEN 'string' WHEN count(*) FILTER (WHERE v_nitrate AND NOT regexp_full_match(t_nitrate, '[+-]?\d+')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE v_nitrate AND NOT regexp_full_match(t_nitrate, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) = 0 THEN 'double' ELSE 'string' END AS inferred_type, true AS nullable FROM t GROUP BY submission
UNION ALL
SELECT submission, 'comment' AS column_name, CASE WHEN count(*) FILTER (WHERE v_comment) = 0 THEN 'string' WHEN count(*) FILTER (WHERE v_comment AND NOT regexp_full_match(t_comment, '[+-]?\d+')) = 0 THEN 'bigint' WHEN count(*) FILTER (WHERE v_comment AND NOT regexp_full_match(t_comment, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) = 0 THEN 'double' ELSE 'string' END AS inferred_type, true AS nullable FROM t GROUP BY submission
