"""Region classification and nearest-neighbour joins against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tidepool.operators import spatial

TERMS_SCHEMA = "kind string, term_id long, label string, rings array<array<struct<x double, y double>>>"


def ring(*pts):
    pts = list(pts)
    return [{"x": float(x), "y": float(y)} for x, y in pts + [pts[0]]]


REGIONS = {
    # square with a square hole
    1: [ring((0, 0), (10, 0), (10, 10), (0, 10)), ring((4, 4), (6, 4), (6, 6), (4, 6))],
    # concave "C" open to the east
    2: [ring((20, 0), (30, 0), (30, 3), (23, 3), (23, 7), (30, 7), (30, 10), (20, 10))],
    # one region split at the dateline
    3: [ring((170, -10), (180, -10), (180, 10), (170, 10)), ring((-180, -10), (-170, -10), (-170, 10), (-180, 10))],
    # overlaps region 1
    4: [ring((5, 5), (15, 5), (15, 15), (5, 15))],
}


def terms_df(spark):
    rows = [("region", k, f"R{k}", v) for k, v in REGIONS.items()]
    rows += [("region", 9, "Global", None), ("sensor", 1, "CTD", None)]
    return spark.createDataFrame(rows, TERMS_SCHEMA)


def on_segment(px, py, a, b):
    cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
    return (cross == 0 and min(a["x"], b["x"]) <= px <= max(a["x"], b["x"])
            and min(a["y"], b["y"]) <= py <= max(a["y"], b["y"]))


def inside(px, py, rings):
    crossings = 0
    for r in rings:
        for a, b in zip(r, r[1:] + r[:1]):
            if on_segment(px, py, a, b):
                return False
            if (a["y"] > py) != (b["y"] > py):
                xi = (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]
                if px < xi:
                    crossings += 1
    return crossings % 2 == 1


def test_classify_points_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = [(i, rnd.uniform(-5, 35), rnd.uniform(-12, 17)) for i in range(1500)]
    pts += [(2000 + i, rnd.uniform(160, 180), rnd.uniform(-12, 12)) for i in range(300)]
    pts += [(3000 + i, rnd.uniform(-180, -160), rnd.uniform(-12, 12)) for i in range(300)]
    # vertices, edges, hole edges, the dateline seam and null positions
    special = [(0, 0), (10, 5), (5, 0), (4, 5), (5, 4), (5, 5), (5.0, 4.5), (23, 5), (25, 3), (180, 0),
               (-180, 0), (175, 10), (15, 10), (7.5, 7.5), (30, 5), (22, 5), (26, 5)]
    pts += [(5000 + i, float(x), float(y)) for i, (x, y) in enumerate(special)]
    pts += [(6000, None, 1.0), (6001, 1.0, None)]
    df = spark.createDataFrame(pts, "pid long, lon double, lat double")
    got = {(r.pid, r.region_id) for r in spatial.classify_points(df, terms_df(spark)).collect()}
    want = {(pid, k) for pid, x, y in pts if x is not None and y is not None
            for k, rings in REGIONS.items() if inside(x, y, rings)}
    assert got == want
    assert (5000 + 5, 1) not in got and (5000 + 5, 4) not in got  # (5, 5) is a vertex of 1's hole and of 4
    assert (5000 + 13, 1) in got and (5000 + 13, 4) in got         # overlap gives both regions


def test_nearest_in_group_matches_brute_force(spark):
    rnd = random.Random(11)
    right, left = [], []
    for g in range(6):
        n = 400 if g == 0 else 40  # group 0 is heavy
        for j in range(n):
            right.append((g, float(j), rnd.uniform(-60, 60), rnd.uniform(-179, 179)))
    # a far-away cloud for group 5 so that most left rows need the widest level
    right += [(5, 1000.0 + j, 80.0 + j * 0.01, 170.0) for j in range(5)]
    # two points at the same distance: the earlier time wins
    right += [(6, 5.0, 1.0, 0.0), (6, 3.0, -1.0, 0.0)]
    for i in range(700):
        g = i % 8  # group 7 has no right rows
        left.append((i, g, rnd.uniform(-70, 70), rnd.uniform(-180, 180)))
    left.append((9999, 6, 0.0, 0.0))
    l_df = spark.createDataFrame(left, "id long, g int, lat double, lon double")
    r_df = spark.createDataFrame(right, "g int, t double, lat double, lon double")
    got = {r.id: (r.nn_t, r.dist) for r in spatial.nearest_in_group(
        l_df, r_df, group=["g"], left_key=["id"], order=["t"], payload=["t"]).collect()}
    by_group = {}
    for g, t, la, lo in right:
        by_group.setdefault(g, []).append((t, la, lo))
    want = {}
    for i, g, la, lo in left:
        cands = by_group.get(g)
        if not cands:
            continue
        best = min((math.hypot(la - cla, lo - clo), t) for t, cla, clo in cands)
        want[i] = (best[1], best[0])
    assert set(got) == set(want)
    for k, (t, d) in want.items():
        assert math.isclose(got[k][1], d, rel_tol=1e-12, abs_tol=1e-12)
        assert got[k][0] == t
    assert got[9999][0] == 3.0


def test_classify_points_plan_has_no_cartesian_product(spark):
    df = spark.range(100).select(F.col("id"), (F.col("id") % 30).cast("double").alias("lon"),
                                 (F.col("id") % 12).cast("double").alias("lat"))
    plan = spatial.classify_points(df, terms_df(spark))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_nearest_in_group_meets_few_points_of_a_dense_cloud(spark, monkeypatch):
    kept, stored = [], spatial.stored

    def counting(df, name):
        found = stored(df, name)
        kept.append(found.count() if name == "nearest_cells" else 0)
        return found

    monkeypatch.setattr(spatial, "stored", counting)
    rnd = random.Random(3)
    right = [(1, float(i % 50), 10 + rnd.randrange(900) / 10000, 20 + rnd.randrange(900) / 10000) for i in range(4000)]
    left = [(i, 1, 10 + rnd.uniform(-0.02, 0.1), 20 + rnd.uniform(-0.02, 0.1)) for i in range(200)]
    left += [(200 + i, 1, la, lo) for i, (_, _, la, lo) in enumerate(right[:50])]
    got = {r.id: (r.dist, r.nn_t) for r in spatial.nearest_in_group(
        spark.createDataFrame(left, "id long, g int, lat double, lon double"),
        spark.createDataFrame(right, "g int, t double, lat double, lon double"), group=["g"], left_key=["id"], order=["t"], payload=["t"]).collect()}
    for i, _, la, lo in left:
        want = min((math.sqrt((la - y) ** 2 + (lo - x) ** 2), t) for _, t, y, x in right)
        assert math.isclose(got[i][0], want[0], abs_tol=1e-12) and got[i][1] == want[1]
    assert max(kept) <= 10 * len(left)
