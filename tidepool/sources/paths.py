"""Attributes carried by raw file paths: dates, tiles, stations, polarity.

All are native string expressions applied to the path column, so they run in
the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# yyyyDDD stamp between separators, as in ``sst_rep_2018263_t0000.nc``
_YDOY = r"(?:^|[_/])(\d{4})(\d{3})(?=[_.])"
# yyyyMMdd (optionally followed by HH) after the table name
_YMD = r"_(\d{4})(\d{2})(\d{2})(\d{2})?(?=[_.])"
_TILE = r"_t(\d+)"
# CTD cast file names: <cruise>_s<station>_c<cast>_<d|u>.ctd
CTD_NAME = r"([^/]+)_s(\d+)_c(\d+)_([du])\.ctd$"


def _int(c: Column) -> Column:
    return F.when(c != "", c).try_cast("int")


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def ydoy_date(path: Column) -> Column:
    """The date of a ``yyyyDDD`` stamp in a file name; null if absent or invalid."""
    name = base_name(path)
    year = _int(F.regexp_extract(name, _YDOY, 1))
    doy = _int(F.regexp_extract(name, _YDOY, 2))
    start = F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    last = F.try_make_timestamp_ntz(year, F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    d = F.date_add(start, doy - 1)
    return F.when((doy >= 1) & (d <= last), d)


def ymd_date(path: Column) -> Column:
    """The date of a ``yyyyMMdd`` stamp that follows an underscore."""
    name = base_name(path)
    parts = [_int(F.regexp_extract(name, _YMD, i)) for i in (1, 2, 3)]
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def ymd_hour(path: Column) -> Column:
    """The hour of a ``yyyyMMddHH`` stamp; null when the stamp has no hour."""
    return _int(F.regexp_extract(base_name(path), _YMD, 4))


def tile(path: Column) -> Column:
    """The integer after ``_t`` in a file name."""
    return _int(F.regexp_extract(base_name(path), _TILE, 1))


def polarity(path: Column) -> Column:
    """-1 for a ``cyclonic`` path segment, +1 for ``anticyclonic``, else null."""
    segs = F.split(path, "/")
    return (F.when(F.array_contains(segs, "cyclonic"), F.lit(-1))
            .when(F.array_contains(segs, "anticyclonic"), F.lit(1)))


def ctd_parts(path: Column) -> dict[str, Column]:
    """Cruise, station, cast and direction from a CTD cast file name."""
    name = base_name(path)
    ok = name.rlike(CTD_NAME)
    return {
        "cruise": F.when(ok, F.upper(F.regexp_extract(name, CTD_NAME, 1))),
        "station": F.when(ok, F.regexp_extract(name, CTD_NAME, 2).try_cast("int")),
        "cast": F.when(ok, F.regexp_extract(name, CTD_NAME, 3).try_cast("int")),
        "direction": F.when(ok, F.when(F.regexp_extract(name, CTD_NAME, 4) == "d", "down").otherwise("up")),
    }
