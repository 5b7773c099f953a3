"""Grid jobs on built files: fully masked files, empty axes and re-issues."""

from __future__ import annotations

import datetime as dt
import itertools

from tidepool.operators import cleaning
from tidepool.plans import grids

from .helpers import scratch_dir, write_table

SCHEMA = ("source_file string, product string, level string, issued timestamp_ntz, lat array<double>, "
          "lon array<double>, cell_values array<double>")


def grid_file(level: str, values, day: int = 10, issued: int = 1, lat=(1.0, 2.0)):
    name = f"raw/grid/chl/{level}/2021/chl_{level}_2021{day:03d}_t0000.nc"
    return name, "chl", level, dt.datetime(2021, 2, issued), list(lat), [5.0], values


def test_a_fully_masked_file_still_counts_as_a_copy_of_its_day(spark):
    root = scratch_dir()
    write_table(spark, root, "grid_slices", [grid_file("rep", [None, None]), grid_file("nrt", [3.0, None])], SCHEMA)
    got = grids.compare_nrt_rep_cells(spark, root).collect()
    assert [(r.lat, r.value_nrt, r.status) for r in got] == [(1.0, 3.0, "only_nrt")]


def test_a_file_with_an_empty_axis_lacks_every_cell(spark):
    root = scratch_dir()
    write_table(spark, root, "grid_slices", [grid_file("rep", [1.0, 2.0]), grid_file("rep", [], 11, lat=())], SCHEMA)
    got = grids.check_grid_complete(spark, root).collect()
    assert [(r.source_file[-16:], r.n_missing) for r in got] == [("_2021011_t0000.nc"[1:], 2)]


def test_any_number_of_axes_flattens_point_by_point(spark):
    axes = {"t": [1.0, 2.0], "z": [0.0, 5.0, 9.0], "y": [10.0, 11.0], "x": [20.0, 21.0, 22.0]}
    points = list(itertools.product(*axes.values()))
    whole = [sum(p) for p in points]
    some = [t * y * x for t in axes["t"] for y in axes["y"] for x in axes["x"]]
    rows = [("a", *axes.values(), whole, some, [0.0]), ("empty", [1.0], [], [1.0], [1.0], [], [], None), ("null", [1.0], None, [1.0], [1.0], [], [], None)]
    df = spark.createDataFrame(rows, "file string, t array<double>, z array<double>, y array<double>, x array<double>, "
                                     "whole array<double>, some array<double>, other array<double>").drop("other")
    got = cleaning.flatten_grid(df, ("t", "z", "y", "x"), {"whole": ("t", "z", "y", "x"), "some": ("t", "y", "x")}).collect()
    assert [tuple(r) for r in got] == [("a", *p, sum(p), p[0] * p[2] * p[3]) for p in points]


def test_a_newer_model_file_replaces_its_own_days(spark):
    schema = ("product string, level string, tile int, time array<timestamp_ntz>, depth array<double>, lat array<double>, lon array<double>, "
              "surface array<double>, field array<double>")
    day = lambda d: dt.datetime(2020, 1, d)
    make = lambda tile, days, v: spark.createDataFrame([("p", "rep", tile, [day(d) for d in days], [0.0, 50.0], [1.0], [190.0],
                                                         [v] * len(days), [v, None] * len(days))], schema)
    table = scratch_dir() + "/points"
    grids.load_model_files(make(0, [1, 2], 1.0).unionByName(make(1, [1, 2], 5.0)), table)
    grids.load_model_files(make(0, [2, 3], 2.0), table)
    got = spark.read.parquet(table).select(grids.MODEL_COLUMNS)
    assert {(r.tile, r.time.day, r.depth, r.lon, r.surface, r.field) for r in got.collect()} == {
        (t, d, z, -170.0, v, v if z == 0 else None) for t, d, v in ((0, 1, 1.0), (0, 2, 2.0), (0, 3, 2.0), (1, 1, 5.0), (1, 2, 5.0)) for z in (0.0, 50.0)}
