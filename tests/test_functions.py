"""Column functions on small hand-built rows with odd values."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tidepool.functions import geo, text, time as tfun
from tidepool.operators import cleaning


def one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_decode_bytes_utf8_then_cp1252(spark):
    # made-up byte strings: valid UTF-8, Windows-1252 text that is not UTF-8,
    # plain ASCII with padding, and a byte cp1252 leaves undefined
    samples = [b"2901234 ", "Océan été".encode("utf-8"), "Café €5 – ok".encode("cp1252"),
               b"  ARGO  ", b"\x81x", b"", None]
    got = [r.d for r in one_col(spark, samples, "binary")
           .select(text.trim_ws(text.decode_bytes(F.col("v"))).alias("d")).collect()]
    for raw, out in zip(samples, got):
        if raw is None:
            assert out is None
            continue
        try:
            want = raw.decode("utf-8")
        except UnicodeDecodeError:
            want = "".join(bytes([b]).decode("cp1252") if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D) else chr(b)
                           for b in raw)
        assert out == want.strip()
        assert "�" not in out


def test_sanitize_export_is_delimiter_safe(spark):
    # made-up comments with commas, quotes, line breaks and a no-break space
    vals = ['a, "b"\nc', "plain", None, "x\r\ny z", "été, ñ"]
    got = [r.s for r in one_col(spark, vals, "string").select(text.sanitize_export(F.col("v")).alias("s")).collect()]
    assert got == ["a; bc", "plain", "", "xyz", "été; ñ"]
    for s in got:
        assert not any(ch in s for ch in ',"\r\n ')


def test_depth_from_pressure_check_value(spark):
    df = spark.createDataFrame([(10000.0, 30.0), (0.0, 45.0), (None, 10.0), (100.0, None)], "p double, lat double")
    got = [r.d for r in df.select(geo.depth_from_pressure(F.col("p"), F.col("lat")).alias("d")).collect()]
    assert math.isclose(got[0], 9712.653, abs_tol=5e-4)
    assert got[1] == 0.0 and got[2] is None and got[3] is None


def test_wrap_lon_and_decimal_day(spark):
    df = spark.createDataFrame([(2019, 1.0, 359.5), (2020, 366.75, 180.0), (2021, 32.5, 0.0)],
                               "year int, doy double, lon double")
    got = df.select(tfun.from_decimal_day(F.col("year"), F.col("doy")).alias("t"),
                    geo.wrap_lon(F.col("lon")).alias("lon")).collect()
    assert [r.t for r in got] == [dt.datetime(2019, 1, 1), dt.datetime(2020, 12, 31, 18), dt.datetime(2021, 2, 1, 12)]
    assert [r.lon for r in got] == [-0.5, 180.0, 0.0]


def test_day_number_and_composite_period_round_trip(spark):
    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 8), dt.date(2020, 1, 9), dt.date(2020, 12, 31), dt.date(2021, 1, 1)]
    df = one_col(spark, days, "date")
    start, end = tfun.composite_period(F.col("v"), 8)
    rows = df.select("v", tfun.day_number(F.col("v")).alias("n"), start.alias("s"), end.alias("e")).collect()
    back = df.select(tfun.from_day_number(tfun.day_number(F.col("v"))).alias("b")).collect()
    assert [r.b for r in back] == days
    for r in rows:
        assert r.s <= r.v <= r.e and (r.e - r.s).days <= 7 and r.s.year == r.v.year


def test_station_number_forms(spark):
    labels = ["7", "S007", "st-7", "7/1", " St-12 ", "s3-2", "x9", None]
    got = [r.n for r in one_col(spark, labels, "string")
           .select(cleaning.station_number(F.col("v")).alias("n")).collect()]
    assert got == [7, 7, 7, 7, 12, 3, None, None]


def test_space_time_curve_takes_the_bits_in_turn(spark):
    rows = [(i, -90 + i * 1.79, -180 + i * 3.57, i * 361) for i in range(101)]
    at = F.expr("cast(timestamp_ntz'1950-01-01' + make_interval(0, 0, 0, days) as timestamp_ntz)")
    curve = geo.space_time_curve(at, F.col("lat"), F.col("lon"))
    placed = spark.createDataFrame(rows, "id int, lat double, lon double, days int").select("*", curve.alias("place"))
    for r in placed.collect():
        steps = [min(2 ** 14 - 1, int(share * 2 ** 14)) for share in (r.days / 36525, (r.lat + 90) / 180, (r.lon + 180) / 360)]
        assert r.place == sum((s >> k & 1) << 3 * k + i for k in range(14) for i, s in enumerate(steps))
    # every mention is computed for each record, unless the engine finds that they are equal
    assert str(curve).lower().count("second") <= 3
