"""Time expressions: mixed-format parsing, decimal days, calendars, periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .text import trim_ws

# Formats accepted for submitted times, tried in this order
SUBMITTED_TIME_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "d/M/yyyy H:mm",
)


# The text shape that selects each submitted format: a string of one shape can
# only be parsed by its own format, never by an earlier one
SUBMITTED_TIME_SHAPES = (
    r"^\d{4}-\d{1,2}-\d{1,2}T",
    r"^\d{4}-\d{1,2}-\d{1,2} ",
    r"^\d{4}-\d{1,2}-\d{1,2}$",
    r"^\d{4}/",
    r"^\d{1,2}/\d{1,2}/\d{4} ",
)


def parse_time(c: Column, formats=SUBMITTED_TIME_FORMATS, shapes=None) -> Column:
    """The first format that parses the trimmed text, as TIMESTAMP_NTZ; else null.

    With ``shapes`` (one pattern per format, of which a string matches at
    most one), a string is parsed only by the format of its shape, so a row
    costs one parse instead of one failed attempt per earlier format; text
    of no known shape still tries every format in order."""
    t = trim_ws(c)
    every = F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in formats])
    if shapes is None and tuple(formats) == SUBMITTED_TIME_FORMATS:
        shapes = SUBMITTED_TIME_SHAPES
    if not shapes:
        return every.cast("timestamp_ntz")
    routed = None
    for shape, f in zip(shapes, formats):
        one = F.try_to_timestamp(t, F.lit(f))
        routed = F.when(t.rlike(shape), one) if routed is None else routed.when(t.rlike(shape), one)
    return routed.otherwise(every).cast("timestamp_ntz")


def year_start(year: Column) -> Column:
    return F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def add_micros(ts: Column, micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, ts)


def from_decimal_day(year: Column, day: Column, origin: int = 1) -> Column:
    """1 January of ``year`` plus ``day - origin`` days, to the microsecond."""
    micros = F.round((day - F.lit(origin)) * F.lit(86_400_000_000.0)).cast("long")
    return add_micros(year_start(year), micros)


def from_julian_days(days: Column, epoch: str = "1950-01-01") -> Column:
    """Days since an epoch, truncated to whole seconds."""
    secs = F.floor(days * F.lit(86_400.0)).cast("long")
    return F.timestamp_add("SECOND", secs, F.lit(epoch).cast("timestamp_ntz"))


_EPOCH = "1970-01-01 00:00:00"


def trunc_ntz(ts: Column, seconds: int = 60) -> Column:
    """Floor a TIMESTAMP_NTZ to a multiple of ``seconds`` since the epoch,
    independent of the session time zone (60 gives the minute)."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    step = seconds * 1_000_000
    micros = F.timestamp_diff("MICROSECOND", epoch, ts)
    return F.timestamp_add("MICROSECOND", F.floor(micros / step).cast("long") * step, epoch)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Calendar year, month, ISO week and day of year of a timestamp or date."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "week": F.weekofyear(ts),
        "dayofyear": F.dayofyear(ts),
    }


def with_calendar(df: DataFrame, ts_col: str = "time") -> DataFrame:
    return df.withColumns(calendar_columns(F.col(ts_col)))


def day_number(d: Column) -> Column:
    """year * 1000 + day of year."""
    return F.year(d) * 1000 + F.dayofyear(d)


def from_day_number(n: Column) -> Column:
    year = F.floor(n / 1000).cast("int")
    return F.date_add(year_start(year).cast("date"), (n % 1000).cast("int") - 1)


def composite_period(d: Column, days: int = 8) -> tuple[Column, Column]:
    """Start and end of the ``days``-long composite period holding a date.
    Periods restart each 1 January; the last one ends on 31 December."""
    doy = F.dayofyear(d)
    start = F.date_add(year_start(F.year(d)).cast("date"), F.floor((doy - 1) / days).cast("int") * days)
    dec31 = F.try_make_timestamp_ntz(F.year(d), F.lit(12), F.lit(31), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    end = F.least(F.date_add(start, days - 1), dec31)
    return start, end


def anchored_period(d: Column, days: int = 7, anchor: str = "1993-01-06") -> Column:
    """First day of the ``days``-long period holding a date, for periods that
    run on from ``anchor`` across year ends."""
    first = F.lit(anchor).cast("date")
    return F.date_add(first, (F.floor(F.date_diff(d, first) / days) * days).cast("int"))


def from_day_and_clock(year: Column, day: Column, hour: Column, minute: Column, second: Column,
                       msec: Column) -> Column:
    """Time from a day of the year (1 = 1 January) and UTC clock parts; null
    when the parts form no valid time."""
    date = F.date_add(year_start(year).cast("date"), day - 1)
    clock = (((hour * 60 + minute) * 60 + second) * 1000 + msec).cast("long") * 1000
    valid = ((F.year(date) == year) & hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
             & msec.between(0, 999))
    return F.when(valid, add_micros(date.cast("timestamp_ntz"), clock))
