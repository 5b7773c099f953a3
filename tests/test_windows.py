"""Order-dependent operators against plain Python loops."""

from __future__ import annotations

import random

from tidepool.operators import windows


def test_forward_fill_across_blocks(spark):
    rnd = random.Random(3)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 200, "b": 15, "c": 30}[g]
        lines = rnd.sample(range(1, 5 * n), n)
        for ln in lines:
            val = None if rnd.random() < 0.7 else f"{g}{ln}"
            rows.append((g, ln, val))
    rows.append(("d", 1, None))  # a group with no value at all
    df = spark.createDataFrame(rows, "g string, line int, v string")
    # a tiny block size forces values to be carried across many blocks
    got = {(r.g, r.line): r.v for r in windows.forward_fill(df, "v", ["g"], "line", block=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        last = None
        for _, ln, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            last = v if v is not None else last
            want[(g, ln)] = last
    assert got == want


def test_first_per_key_keeps_first_in_order(spark):
    df = spark.createDataFrame([("x", 3, "late"), ("x", 1, "first"), ("y", 2, "only"), ("x", 2, "mid")],
                               "k string, o int, v string")
    got = {r.k: r.v for r in windows.first_per_key(df, ["k"], ["o"]).collect()}
    assert got == {"x": "first", "y": "only"}


def test_dense_ids_are_consecutive_after_start(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "name string")
    got = {r.name: r.id for r in windows.dense_ids(df, ["name"], "id", start_after=10).collect()}
    assert got == {"a": 11, "b": 12, "c": 13}


def test_running_totals_cross_ranges(spark):
    rows = [(k, None if k % 7 == 0 else k % 5, k % 3) for k in range(500)]
    df = spark.createDataFrame(rows, "k int, g int, w int").repartition(7)
    got = windows.running_total(df, ["g", "k"], "upto", weight="w").collect()
    total = 0
    for row in sorted(got, key=lambda r: (r.g is not None, r.g or 0, r.k)):
        total += row.w
        assert row.upto == total
    assert windows.running_total(df.limit(0), ["k"], "upto").count() == 0
