-- CTD scans with cruise, station, cast and direction from <cruise>_s<station>_c<cast>_<d|u>.ctd
WITH s AS (
  SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS fname FROM ctd_scans
), p AS (
  SELECT *, regexp_extract(fname, '^(.+)_s(\d+)_c(\d+)_([du])\.ctd$', ['c', 's', 'k', 'd']) AS m
  FROM s WHERE regexp_matches(fname, '^(.+)_s(\d+)_c(\d+)_([du])\.ctd$')
)
SELECT upper(m.c) AS cruise, CAST(m.s AS INTEGER) AS station, CAST(m.k AS INTEGER) AS "cast",
       CASE m.d WHEN 'd' THEN 'down' ELSE 'up' END AS direction,
       line_no, pressure, temperature, salinity,
       CASE WHEN oxygen = -9 THEN NULL ELSE oxygen END AS oxygen, chlorophyll,
       TRY_CAST(substr(flag_word, 1, 1) AS INTEGER) AS flag_1, TRY_CAST(substr(flag_word, 2, 1) AS INTEGER) AS flag_2,
       TRY_CAST(substr(flag_word, 3, 1) AS INTEGER) AS flag_3, TRY_CAST(substr(flag_word, 4, 1) AS INTEGER) AS flag_4,
       TRY_CAST(substr(flag_word, 5, 1) AS INTEGER) AS flag_5, TRY_CAST(substr(flag_word, 6, 1) AS INTEGER) AS flag_6,
       TRY_CAST(substr(flag_word, 7, 1) AS INTEGER) AS flag_7, TRY_CAST(substr(flag_word, 8, 1) AS INTEGER) AS flag_8
FROM p
