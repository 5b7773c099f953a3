-- Scans of section cast files with time, position and station of the preamble
WITH l AS (
  SELECT source_file, string_split_regex(content, '\r?\n') AS lines FROM cast_files
), h AS (
  SELECT *, coalesce(list_position(list_transform(lines, lambda x: starts_with(trim(x), 'CTDPRS')), true), 0) AS names_at,
         coalesce(nullif(list_position(list_transform(lines, lambda x: trim(x)), 'END_DATA'), 0), len(lines) + 1) AS last
  FROM l
), p AS (
  SELECT *, array_to_string(lines[1:names_at - 1], chr(10)) AS pre FROM h WHERE names_at > 1
), k AS (
  SELECT source_file, lines, names_at, last,
         try_strptime(regexp_extract(pre, '(?m)^DATE *= *(\d{8}) *$', 1)
                      || lpad(nullif(regexp_extract(pre, '(?m)^TIME *= *(\d{1,4}) *$', 1), ''), 4, '0'), '%Y%m%d%H%M') AS time,
         TRY_CAST(regexp_extract(pre, '(?m)^LATITUDE *= *([^\n]*)$', 1) AS DOUBLE) AS lat,
         TRY_CAST(regexp_extract(pre, '(?m)^LONGITUDE *= *([^\n]*)$', 1) AS DOUBLE) AS lon,
         nullif(trim(regexp_extract(pre, '(?m)^STNNBR *= *([^\n]*)$', 1)), '') AS station
  FROM p
), d AS (
  SELECT k.*, CAST(i AS INTEGER) AS line_no,
         list_transform(string_split(lines[i], ','), lambda x: nullif(TRY_CAST(trim(x) AS DOUBLE), -999)) AS v
  FROM k, range(1, len(lines) + 1) AS r(i)
  WHERE i > names_at + 1 AND i < last AND trim(lines[i]) <> ''
)
SELECT source_file, line_no, time, lat, CASE WHEN lon > 180 THEN lon - 360 ELSE lon END AS lon, station,
       v[1] AS pressure, v[2] AS temperature, v[3] AS salinity, CASE WHEN v[4] >= 0 THEN v[4] END AS oxygen
FROM d WHERE time IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 360
