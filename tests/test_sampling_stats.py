"""Repeatable sampling, approximate quartiles and statistics documents."""

from __future__ import annotations

import json
import math
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tidepool.plans import submissions
from tidepool.operators import stats


def test_sample_rows_exact_sizes_and_repeatable(spark):
    rows = [("hot", i) for i in range(3000)] + [("mid", i) for i in range(60)] + [("small", i) for i in range(7)]
    rows += [("dup", 1), ("dup", 2)]
    df = spark.createDataFrame(rows, "g string, k int").withColumn("payload", F.col("k") * 2)
    a = submissions.sample_rows(df, "g", ["k"], n=50)
    b = submissions.sample_rows(df, "g", ["k"], n=50)
    ra = sorted((r.g, r.k, r.payload) for r in a.collect())
    rb = sorted((r.g, r.k, r.payload) for r in b.collect())
    assert ra == rb
    counts = {}
    for g, k, p in ra:
        counts[g] = counts.get(g, 0) + 1
        assert p == 2 * k
    assert counts == {"hot": 50, "mid": 50, "small": 7, "dup": 2}
    assert len(set((g, k) for g, k, _ in ra)) == len(ra)


def _duck(root):
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def test_stats_json_matches_described(spark, sf001):
    described = {(r.dataset, r.column_name): r for r in submissions.describe_datasets(spark, sf001).collect()}
    docs = {r.dataset: json.loads(r.stats) for r in submissions.stats_json(spark, sf001).collect()}
    assert {d for d, _ in described} == set(docs)
    for (d, c), r in described.items():
        doc = docs[d][c]
        for key, v in (("count", r.n), ("mean", r.mean), ("std", r.std), ("min", r.min), ("25%", r.q25),
                       ("50%", r.q50), ("75%", r.q75), ("max", r.max)):
            if v is None:
                assert doc[key] is None
            else:
                assert math.isclose(doc[key], v, rel_tol=1e-9, abs_tol=1e-12)
        t = docs[d]["time"]
        assert t["min"] == (r.time_min.strftime("%Y-%m-%dT%H:%M:%S.000Z") if r.time_min else None)


def test_merge_slice_stats_equals_direct(spark):
    rows = [("f1", "c", 1.0), ("f1", "c", 2.0), ("f2", "c", 4.0), ("f3", "c", None), ("f4", "d", 5.0),
            ("f5", "e", None)]
    df = spark.createDataFrame(rows, "file string, cruise string, v double")
    per_file = stats.column_stats(df, ["file", "cruise"], ["v"])
    merged = {r.cruise: r for r in stats.merge_slice_stats(per_file, ["cruise"]).collect()}
    direct = {r.cruise: r for r in stats.column_stats(df, ["cruise"], ["v"]).collect()}
    assert set(merged) == set(direct)
    for k in direct:
        for f in ("n", "mean", "std", "min", "max"):
            a, b = getattr(merged[k], f), getattr(direct[k], f)
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12), (k, f, a, b)


def test_quartiles_of_any_group_equal_percentiles(spark):
    rng = random.Random(8)
    rows = [(None if k % 11 == 0 else k % 4, rng.choice([None, 1.0, rng.gauss(0, 5)]), float(k % 2)) for k in range(3000)] + [(9, None, None), (8, 2.5, None)]
    df = spark.createDataFrame(rows, "g int, x double, y double")
    got = {(r.g, r.column_name): (r.q25, r.q50, r.q75) for r in stats.column_stats(df, ["g"], ["x", "y"], quantiles="exact").collect()}
    want = {}
    for c in ("x", "y"):
        for r in df.groupBy("g").agg(F.percentile(c, [0.25, 0.5, 0.75]).alias("q")).collect():
            want[r.g, c] = tuple(r.q) if r.q else (None,) * 3
    assert got.keys() == want.keys()
    assert all(a == b or math.isclose(a, b, rel_tol=1e-12) for k in want for a, b in zip(got[k], want[k]))
