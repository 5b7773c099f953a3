"""Position expressions: longitude convention and depth from pressure."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def wrap_lon(lon: Column) -> Column:
    """0-360 longitudes to -180..180: values above 180 lose 360; 180 stays."""
    return F.when(lon > 180, lon - 360).otherwise(lon)


def west_positive_to_east(lon_west: Column) -> Column:
    return -lon_west


def depth_from_pressure(p: Column, lat: Column) -> Column:
    """Depth in metres from pressure in decibars and latitude in degrees
    (Fofonoff and Millard, UNESCO technical paper 44, 1983)."""
    x = F.pow(F.sin(F.radians(lat)), 2)
    num = (((F.lit(-1.82e-15) * p + F.lit(2.279e-10)) * p - F.lit(2.2512e-5)) * p + F.lit(9.72659)) * p
    g = F.lit(9.780318) * (F.lit(1.0) + (F.lit(5.2788e-3) + F.lit(2.36e-5) * x) * x) + F.lit(1.092e-6) * p
    return num / g


def cell_index(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


# Mean Earth radius in km (IUGG)
EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def space_time_curve(time: Column, lat: Column, lon: Column, bits: int = 14) -> Column:
    """The place of a point on a curve that fills time, latitude and longitude:
    the bits of the three, each cut in 2^bits steps, taken in turn.  Steps are
    two days (from 1950 to 2050; other times count as the nearest end), 0.01
    and 0.02 degrees.  Points without a time or position come first."""
    days = F.timestamp_diff("SECOND", F.lit("1950-01-01").cast("timestamp_ntz"), time) / 86400
    shares = days / 36525, (lat + 90) / 180, (lon + 180) / 360
    steps = [F.greatest(F.lit(0), F.least(F.lit(2 ** bits - 1), F.floor(s * 2 ** bits))).cast("long") for s in shares]
    # seven bits at a time are spread by a table, so each step stands in few places of the expression
    spread = F.array(*[F.lit(sum((v >> k & 1) << 3 * k for k in range(7))).cast("long") for v in range(128)])
    picked = [F.shiftleft(F.get(spread, F.shiftright(s, k).bitwiseAND(127).cast("int")), 3 * k + i)
              for k in range(0, bits, 7) for i, s in enumerate(steps)]
    known = time.isNotNull() & lat.isNotNull() & lon.isNotNull()
    return F.when(known, sum(picked[1:], picked[0]))
