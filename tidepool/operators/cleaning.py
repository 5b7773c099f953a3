"""Turning raw records into typed observation tables.

Every function takes raw DataFrames and returns a lazily planned clean
DataFrame.  Filters are applied before de-duplication (the duplicates are
exact copies, so the order does not change the result) and only the needed
columns are selected first, so the de-duplicating shuffle carries as little
as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.geo import wrap_lon
from ..functions.numbers import finite, parse_decimal
from ..functions.text import decode_bytes, norm_token, trim_ws
from ..functions.time import calendar_columns, from_decimal_day, from_julian_days, parse_time, trunc_ntz
from ..sources import paths

SUBMITTED_NUMERIC = ("lat", "lon", "depth", "prochlorococcus", "synechococcus", "nitrate")
SUBMITTED_VARIABLES = ("prochlorococcus", "synechococcus", "nitrate")
SUBMITTED_TEXT = ("time", "lat", "lon", "depth", "cruise_name", "station",
                  "prochlorococcus", "synechococcus", "nitrate", "comment")



def drop_copies(df: DataFrame, by: tuple = ()) -> DataFrame:
    """One row per group of exact copies.

    The raw tables guarantee that rows agreeing on their key are exact
    copies, so a whole-row distinct over the selected columns gives one row
    per key.  It runs as a hash aggregation with map-side combining, where
    ``dropDuplicates(key)`` keeps the first value of every other column with
    a sort-based aggregate.  Select only the needed columns first: long text
    left out is never hashed.

    With ``by``, columns on which the rows are joined next, rows are dealt and
    sorted by these first, and copies are dropped as neighbours.  The join then
    needs no further shuffle or sort, and no task holds a table of its rows.
    Rows that share ``by`` stay in one task, so they should be few."""
    if not by:
        return df.distinct()
    # as in distinct(), -0.0 becomes 0.0
    plain = df.withColumns({c: F.col(c) + F.lit(0.0) for c, kind in df.dtypes if kind == "double"})
    same = Window.partitionBy(*by, *[c for c in df.columns if c not in by]).orderBy(*by)
    return plain.repartition(*by).withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")


# ---------------------------------------------------------------- underway

UNDERWAY_READINGS = ("temperature", "salinity", "flag_word")


def underway_positions(log: DataFrame, readings: tuple = UNDERWAY_READINGS, minutes: bool = False) -> DataFrame:
    """Distinct underway records with a latitude, carrying cruise token,
    time and -180..180 longitude; no range check on latitude.  ``readings``
    are the sensor columns carried along; jobs that need positions only pass
    none, so the scan and the de-duplication skip them.

    Records are dealt by their key before copies are dropped.  Copies are few,
    so a task that read a large file would otherwise hold all its records.
    With ``minutes`` a column ``minute`` is added, and records are dealt by
    cruise and minute, which copies share too, ready for a join on both.  A task
    then holds what a ship records in a minute, however long the cruise."""
    readings, key = tuple(readings), ("source_file", "line_no")
    if minutes:
        typed = _typed_positions(log.where(F.col("lat").isNotNull()), key, readings)
        return drop_copies(typed.withColumn("minute", trunc_ntz(F.col("time"))), by=("cruise", "minute"))
    kept = log.select("source_file", "line_no", "cruise", "year", "day_of_year", "lat", "lon", *readings).where(
        F.col("lat").isNotNull())
    return _typed_positions(drop_copies(kept.repartition(*key)), key, readings)


def _typed_positions(log: DataFrame, key: tuple = (), readings: tuple = ()) -> DataFrame:
    return log.select(*key, norm_token(F.col("cruise")).alias("cruise"),
                      from_decimal_day(F.col("year").cast("int"), F.col("day_of_year")).alias("time"),
                      F.col("lat"), wrap_lon(F.col("lon")).alias("lon"), *readings)


def track_points(log: DataFrame) -> DataFrame:
    """Distinct ship positions per cruise with the earliest time at each, so a
    ship holding station adds one candidate, not thousands.  Copies of a record
    share its position and time, so they need not be dropped first."""
    return _typed_positions(log.where(F.col("lat").isNotNull())).groupBy("cruise", "lat", "lon").agg(F.min("time").alias("time"))


def clean_underway(log: DataFrame, readings: bool = True, minutes: bool = False) -> DataFrame:
    """Typed underway observations: one row per (source_file, line_no), latitude
    in range, decimal-day time, -180..180 longitude, sentinels nulled and the
    two-digit flag word split into per-variable flags.  Without ``readings``
    only the key, cruise, time and position columns are read and returned; these
    can be dealt by ``minutes`` (see :func:`underway_positions`)."""
    if not readings:
        return underway_positions(log.where(F.col("lat").between(-90, 90)), readings=(), minutes=minutes)
    pos = underway_positions(log.where(F.col("lat").between(-90, 90)))
    t = F.col("temperature")
    return pos.select(
        "source_file", "line_no", "cruise", "time", "lat", "lon",
        F.when(~((t == -9) | F.isnan(t)), t).alias("temperature"),
        F.when(F.col("salinity") != -999, F.col("salinity")).alias("salinity"),
        F.substring("flag_word", 1, 1).try_cast("int").alias("temperature_flag"),
        F.substring("flag_word", 2, 1).try_cast("int").alias("salinity_flag"),
    )


# ------------------------------------------------------------- submissions

def parse_submitted(rows: DataFrame, extra: tuple = ("cruise_name", "station", "comment")) -> DataFrame:
    """Submitted sheet rows with text read as typed values, before any row is
    dropped.  One row per (submission, line_no); ``extra`` text columns are
    carried along (name only those needed: each is part of the de-duplication)."""
    extra = tuple(extra)
    # Values are parsed before copies are dropped: the de-duplication then
    # compares typed values, and filters placed later (which the optimizer
    # moves below it) read the parsed columns instead of parsing again.
    typed = drop_copies(rows.select(
        "submission", "line_no", *extra, parse_time(F.col("time")).alias("time"),
        *[parse_decimal(F.col(c), sentinels=(-999.0,)).alias(c) for c in SUBMITTED_NUMERIC]))
    return typed.select(
        trim_ws(F.col("submission")).alias("dataset"), "submission", "line_no", "time",
        *[(wrap_lon(F.col(c)) if c == "lon" else F.col(c)).alias(c) for c in SUBMITTED_NUMERIC], *extra)


def valid_position(df: DataFrame) -> DataFrame:
    return df.where(F.col("time").isNotNull() & F.col("lat").between(-90, 90)
                    & F.col("lon").between(-180, 180))


def clean_submitted(rows: DataFrame, keep_extra: bool = False) -> DataFrame:
    """The clean observation table of every submitted dataset: rows whose time
    parses and whose position is valid.  Negative depths are kept."""
    cols = ["dataset", "line_no", "time", *SUBMITTED_NUMERIC]
    extra = ("cruise_name", "station") if keep_extra else ()
    if keep_extra:
        cols += ["submission", *extra]
    return valid_position(parse_submitted(rows, extra)).select(*cols)


def submitted_cruise(c: str = "cruise_name"):
    return norm_token(F.col(c))


# ------------------------------------------------------------------ floats

def _level_value(arr: str, i):
    v = F.try_element_at(F.col(arr), i + 1)
    return F.when(finite(v) & (v < 99999), v)


def float_profiles_clean(profiles: DataFrame) -> DataFrame:
    """Float files that can be loaded, once each, with decoded platform; when
    two files carry the same platform and cycle the first by name wins."""
    # copies of a file share its name, so the first-by-name pick below also
    # keeps one row of each repeated file
    p = (profiles.where(F.col("juld").isNotNull() & finite(F.col("latitude")) & finite(F.col("longitude")))
         .withColumn("platform", trim_ws(decode_bytes(F.col("platform_number"))).try_cast("bigint")))
    first = Window.partitionBy("platform", "cycle_number").orderBy("source_file")
    return p.withColumn("_r", F.row_number().over(first)).where("_r = 1").drop("_r")


def float_levels(profiles: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """One row per profile level: time, position, depth and cleaned values,
    with per-level QC characters and calendar columns.  Core and
    biogeochemical floats share the table; doxy is null for core floats.
    ``more`` adds columns made from the profile and its ``level`` (from 0)."""
    p = float_profiles_clean(profiles)
    lv = p.select("*", F.posexplode("pres").alias("level", "depth"))
    i = F.col("level")
    time = from_julian_days(F.col("juld"))
    out = lv.select(
        F.col("platform"),
        F.col("cycle_number").alias("cycle"),
        F.col("level"),
        time.alias("time"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        F.col("depth"),
        _level_value("temp", i).alias("temp"),
        _level_value("psal", i).alias("psal"),
        _level_value("doxy", i).alias("doxy"),
        F.substring(F.col("temp_qc"), i + 1, 1).alias("temp_qc"),
        F.substring(F.col("psal_qc"), i + 1, 1).alias("psal_qc"),
        F.col("data_mode"),
        *[c.alias(name) for name, c in (more or {}).items()],
    )
    return out.withColumns(calendar_columns(F.col("time")))


def float_file_problems(profiles: DataFrame) -> DataFrame:
    """The first reason each float file cannot be loaded, or none."""
    n = F.size("pres")
    ragged = ((F.size("temp") != n) | (F.size("psal") != n)
              | (F.length("pres_qc") != n) | (F.length("temp_qc") != n) | (F.length("psal_qc") != n))
    reason = (F.when(F.col("juld").isNull(), "no_time")
              .when(~(finite(F.col("latitude")) & finite(F.col("longitude"))), "no_position")
              .when(F.coalesce(ragged, F.lit(True)), "ragged_levels"))
    return (profiles.select("source_file", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


# ------------------------------------------------------------------- grids

def latest_issue(slices: DataFrame) -> DataFrame:
    """For each gridded file, its latest issued row.  Only the (file, issued)
    keys are aggregated; the wide rows are then kept by a semi join, which
    adaptive execution broadcasts when the key table is small."""
    latest = slices.groupBy("source_file").agg(F.max("issued").alias("issued"))
    return slices.join(latest, ["source_file", "issued"], "left_semi")


def flatten_grid(files: DataFrame, axes: tuple[str, ...], variables: dict[str, tuple[str, ...]]) -> DataFrame:
    """One row per point of the grid that the array columns ``axes`` span.

    ``variables`` names array columns and the axes each one runs over, the
    slowest first; a variable over some of the axes repeats along the others.
    In the result every axis and variable holds the point's own value, null
    where an array is too short; other columns are kept.  Variables that are
    not named are not read.  A file with an empty or null axis gives no row.
    """
    size = {a: F.size(a).cast("long") for a in axes}
    total, stride = F.lit(1).cast("long"), {}
    for axis in reversed(axes):
        stride[axis] = total
        total = total * size[axis]
    kept = [c for c in files.columns if c not in axes and c not in variables]
    # the size of a null array is null here, or -1, depending on the session
    whole = files.where(F.forall(F.array(*[F.coalesce(n, F.lit(0)) for n in size.values()]), lambda n: n > 0))
    points = whole.select(*kept, *axes, *variables, F.explode(F.sequence(F.lit(0).cast("long"), total - 1)).alias("_point"))
    place = {a: F.floor(F.col("_point") / stride[a]) % size[a] for a in axes}

    def value(name: str, over: tuple[str, ...]) -> Column:
        at = F.lit(0).cast("long")
        for axis in over:
            at = at * size[axis] + place[axis]
        return F.get(name, at.cast("int")).alias(name)

    return points.select(*kept, *[value(a, (a,)) for a in axes], *[value(v, over) for v, over in variables.items()])


def grid_cells(slices: DataFrame, keep_file: bool = False) -> DataFrame:
    """One row per unmasked cell of the latest issue of each gridded file,
    dated from the file-name stamp, with -180..180 longitude."""
    files = latest_issue(slices).select("source_file", "product", "level", paths.ydoy_date(F.col("source_file")).alias("date"),
                                        "lat", "lon", F.col("cell_values").alias("value"))
    cells = flatten_grid(files, ("lat", "lon"), {"value": ("lat", "lon")}).where(F.col("value").isNotNull())
    return cells.select(*(["source_file"] if keep_file else []), "product", "level", F.col("date").cast("timestamp_ntz").alias("time"),
                        "lat", wrap_lon(F.col("lon")).alias("lon"), "value",
                        *[v.alias(k) for k, v in calendar_columns(F.col("date")).items()])


# ------------------------------------------------------------------ eddies

EDDY_MEASURES = ("amplitude", "speed_radius", "speed_average", "contour_lat0", "contour_lon0")


def eddy_detections(obs: DataFrame, measures: tuple = EDDY_MEASURES) -> DataFrame:
    """Distinct eddy detections of both polarities in one table, with
    normalized longitudes; ``measures`` selects the carried eddy measures
    (fewer measures, fewer columns scanned and compared)."""
    every = {
        "amplitude": F.col("amplitude"), "speed_radius": F.col("speed_radius"),
        "speed_average": F.col("speed_average"), "contour_lat0": F.col("contour_lat")[0],
        "contour_lon0": wrap_lon(F.col("contour_lon")[0]),
    }
    d = drop_copies(obs.select(
        "source_file", paths.polarity(F.col("source_file")).alias("polarity"),
        "track", F.col("obs_time").alias("time"),
        F.col("latitude").alias("lat"), wrap_lon(F.col("longitude")).alias("lon"),
        *[every[m].alias(m) for m in measures]))
    return d.drop("source_file")


def with_track_age(d: DataFrame) -> DataFrame:
    w = Window.partitionBy("polarity", "track")
    age = F.timestamp_diff("DAY", F.min("time").over(w), F.max("time").over(w)).cast("int")
    return d.withColumn("age_days", age)


def eddy_tracks(obs: DataFrame, measures: tuple = EDDY_MEASURES) -> DataFrame:
    t = with_track_age(eddy_detections(obs, measures))
    return t.withColumns(calendar_columns(F.col("time")))


# --------------------------------------------------------------- CTD casts

def ctd_casts(scans: DataFrame) -> DataFrame:
    """CTD scans with cruise, station, cast and direction from the file name;
    files whose name does not follow the pattern are left out."""
    parts = paths.ctd_parts(F.col("source_file"))
    return (scans.select("*", *[v.alias(k) for k, v in parts.items()])
            .where(F.col("cruise").isNotNull() & F.col("station").isNotNull() & F.col("cast").isNotNull())
            .withColumn("oxygen", F.when(F.col("oxygen") != -9, F.col("oxygen"))))


def ctd_name_problems(scans: DataFrame) -> DataFrame:
    """CTD files whose name cannot be parsed, with the reason."""
    name = paths.base_name(F.col("source_file"))
    return (scans.select("source_file").distinct()
            .where(~name.rlike(paths.CTD_NAME))
            .withColumn("reason", F.lit("unparsed_file_name")))


# ----------------------------------------------------------------- bottles

def station_number(label):
    """A station label such as '7', 'S007', 'st-7' or '7/1' as the integer 7."""
    t = F.regexp_replace(trim_ws(label), r"(?i)^(st-|s)", "")
    return F.regexp_extract(t, r"^([^/-]*)", 1).try_cast("int")


def bottles_positioned(bottles: DataFrame) -> DataFrame:
    """Distinct bottle samples with a position, longitude east-positive."""
    raw = bottles.select("cruise", "station", "cast", "rosette", "lat", "lon_west", "pressure", "nitrate",
                         "phosphate", "silicate", "oxygen")
    return (drop_copies(raw.where(F.col("lat").isNotNull() & F.col("lon_west").isNotNull()))
            .select(F.upper(trim_ws(F.col("cruise"))).alias("cruise"),
                    station_number(F.col("station")).alias("station"),
                    "cast", "rosette", "lat", (-F.col("lon_west")).alias("lon"),
                    "pressure", "nitrate", "phosphate", "silicate", "oxygen"))
