"""Mergeable quartiles, float releases and order-free comparison of copies."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tidepool.operators import stats
from tidepool.plans import releases
from tidepool.sources import buckets
from tidepool.sources.tables import read_table

from .helpers import scratch_dir


def test_merged_quartiles_lie_near_their_rank(spark):
    rng = random.Random(5)
    rows = [(g, k % 37, None if k % 9 == 0 else rng.gauss(g, 10)) for g in (0, 1) for k in range(20000)] + [(2, 0, None)]
    df = spark.createDataFrame(rows, "g int, slice int, x double").withColumn("time", F.lit("2020-01-01").cast("timestamp_ntz"))
    merged = stats.merge_slice_sketches(stats.slice_sketches(df, ["g", "slice"], ["x"]), ["g"])
    got = {r.g: r for r in merged.collect()}
    assert got[2].n == 0 and got[2].q50 is None and got[2].time_min is not None
    for g in (0, 1):
        values = sorted(x for h, _, x in rows if h == g and x is not None)
        assert got[g].n == len(values) and math.isclose(got[g].mean, sum(values) / len(values)) and got[g].max == values[-1]
        for q, p in (("q25", .25), ("q50", .5), ("q75", .75)):
            assert abs(values.index(getattr(got[g], q)) + 1 - math.ceil(p * len(values))) <= 0.01 * len(values)


def test_float_releases_keep_the_three_latest(spark, odd):
    profiles = read_table(spark, odd, "float_profiles")
    store = scratch_dir() + "/floats"
    for month in range(1, 5):
        releases.release_floats(spark, profiles.where(F.col("cycle_number") <= month * 20), store, f"2020-0{month}")
    kept = buckets.read(spark, f"{store}/catalog", "releases", releases.RELEASES).collect()
    assert {r.release for r in kept} == {"2020-02", "2020-03", "2020-04"}
    levels = spark.read.parquet(f"{store}/releases/2020-04").where("pres_qc is distinct from '4'")
    direct = {(r.dataset, r.column_name): r for r in stats.column_stats(levels, ["dataset"], releases.FLOAT_VARIABLES, time_col="time").collect()}
    got = buckets.read(spark, f"{store}/catalog", "stats", releases.RELEASE_STATS).collect()
    assert {(r.dataset, r.column_name) for r in got} == direct.keys()
    for r in got:
        d = direct[r.dataset, r.column_name]
        assert (r.n, r.min, r.max, r.time_min, r.time_max) == (d.n, d.min, d.max, d.time_min, d.time_max)
        assert r.mean == d.mean or math.isclose(r.mean, d.mean)


def test_damaged_copies_are_told_from_reordered_ones(spark):
    rows = [("a", 1, 1.0), ("a", 2, None), ("b", None, 2.0), ("b", None, 2.0), ("c", 5, 5.0), ("d", 1, None)]
    make = lambda r: spark.createDataFrame(r, "dataset string, k int, x double")
    store = scratch_dir()
    releases.replicate(spark, make(rows[::-1]), [f"{store}/good", f"{store}/again"])
    # made-up damage: a repeated row is lost, a value moves to another column, a dataset is gone, another is empty
    bad = make([("a", 1, 1.0), ("a", None, 2.0), ("b", None, 2.0)])
    bad.write.partitionBy("dataset").parquet(f"{store}/bad/rows")
    make(rows).select("dataset").distinct().where("dataset <> 'c'").write.parquet(f"{store}/bad/names")
    got = {(r.store, r.dataset): (r.n_rows, r.status) for r in releases.check_replicas(make(rows), {s: f"{store}/{s}" for s in ("good", "bad")}).collect()}
    assert got == {("good", "a"): (2, "same"), ("good", "b"): (2, "same"), ("good", "c"): (1, "same"), ("good", "d"): (1, "same"),
                   ("bad", "a"): (2, "changed"), ("bad", "b"): (1, "changed"), ("bad", "c"): (None, "missing"), ("bad", "d"): (0, "changed")}
