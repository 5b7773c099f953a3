"""Transect exports with differing columns."""

from __future__ import annotations

from tidepool.plans import transects

from .helpers import scratch_dir

HEAD = "cruise\tstation\ttype\ttime\tlon \tlat\tagency_code\t"
# made-up exports: depth given, depth below the surface, and only negative ones
FILES = [
    ("a", "// note\n" + HEAD + "depth\tno3\tno3_flag\tsal\n"
          "ab1\tS1\tB\t7/2/2020 5:06\t200\t10\t9\t1.5\t2.5\t1\t    \n\t\t\t\t\t\t\t3\tx\t9\t35\n\t\t\t\t\t\t\t \t4\t1\t35\n"
          "ab1\tS2\tB\t\t200\t10\t9\t1\t2\t1\t3\n\t\t\t\t\t\t\t2\t2\t1\t3\n"),
    ("b", HEAD + "depth_below_surf \tno3\r\nCD2\tS1\tB\t2020-02-07T05:06:07\t20\t10\t9\t-1\t5\r\n\t\t\t\t\t\t\t0\t6\r\n"),
    ("c", HEAD + "depth_below_surf\tno3\nCD2\tS1\tB\t2020-02-07T05:06:07\t20\t10\t9\t-1\t5\n\t\t\t\t\t\t\t-2\t6\n"),
    ("d", "// nothing else\n"), ("e", None),
]


def test_exports_become_measurements_and_cruise_data_sets(spark):
    files = spark.createDataFrame(FILES, "source_file string, content string")
    paths = transects.prepare_exports(spark, files, scratch_dir() + "/out")
    read = lambda name: spark.read.parquet(paths[name])
    rows = read("measurements").select("source_file", "line_no", "variable", "cruise", "station", "lon", "depth", "value", "flag")
    assert sorted(map(tuple, rows.collect()), key=str) == [
        ("a", 3, "no3", "AB1", "S1", -160.0, 1.5, 2.5, "1"),
        ("a", 4, "sal", "AB1", "S1", -160.0, 3.0, 35.0, None),
        ("b", 3, "no3", "CD2", "S1", 20.0, 0.0, 6.0, None),
        ("c", 2, "no3", "CD2", "S1", 20.0, None, 5.0, None),
        ("c", 3, "no3", "CD2", "S1", 20.0, None, 6.0, None),
    ]
    cruise = lambda name: spark.read.json(f"{paths['cruises']}/cruise={name}")
    place = {"source_file", "line_no", "station", "time", "lat", "lon"}
    assert set(cruise("AB1").columns) == place | {"depth", "no3", "no3_flag", "sal"}
    assert set(cruise("CD2").columns) == place | {"depth", "no3"}
    assert [(r.line_no, float(r.no3), r.depth) for r in cruise("CD2").orderBy("source_file", "line_no").collect()] == [(3, 6.0, 0.0), (2, 5.0, None), (3, 6.0, None)]
    legends = {(r.cruise, r.short_name) for r in read("variables").where("legend is not null").collect()}
    assert legends == {("AB1", "no3_flag")}
    assert {(r.cruise, r.type, r.agency_code) for r in read("datasets").collect()} == {("AB1", "B", "9"), ("CD2", "B", "9")}
