"""Spatial joins without Cartesian products.

Point in polygon
    Each region's rings are cut into edges.  The bounding box of every ring is
    covered by square cells, and each (region, cell) pair is classified once
    from the geometry alone: a cell touched by the bounding box of any edge
    is a boundary cell; any other cell holds no edge, so it lies wholly inside
    or wholly outside and the test of its centre decides it.  Both tables
    depend only on the region geometry, never on the data.  Points look up
    their cell with equi-joins (broadcast when an upper bound on the geometry
    tables, computed from the region rows, is small enough): points in interior cells are inside with no
    further work, and only points in boundary cells evaluate the even-odd
    rule over the region's edges with a native ``aggregate``.  A point on any
    edge or vertex is outside.  Holes and split polygons need nothing
    special: the parity of crossings over all rings is the parity of the
    number of rings containing the point.

Nearest neighbour
    Exact planar nearest neighbour within a group (for example a cruise).
    Positions are searched, not rows, from large square cells down to small
    ones.  The extremes of the right points in a cell bound how near and how
    far its nearest point can be, so each position keeps the few cells that
    can hold its nearest one, and only right points in kept cells are read for
    the next size.  What a position meets thus depends on the number of sizes,
    not on how many right points lie around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.geo import cell_index
from ..session import stored

_EDGES_EXPR = """
transform(sequence(0, size(ring) - 1), i -> named_struct(
  'x1', ring[i].x, 'y1', ring[i].y,
  'x2', ring[(i + 1) % size(ring)].x, 'y2', ring[(i + 1) % size(ring)].y))
"""

_PIP_EXPR = """
aggregate(edges, named_struct('n', 0, 'on_edge', false), (acc, e) -> named_struct(
  'n', acc.n + CASE WHEN ((e.y1 > {y}) != (e.y2 > {y}))
                     AND ({x} < (e.x2 - e.x1) * ({y} - e.y1) / (e.y2 - e.y1) + e.x1)
                    THEN 1 ELSE 0 END,
  'on_edge', acc.on_edge OR (
      (e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1) = 0
      AND {x} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
      AND {y} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))),
  acc -> (NOT acc.on_edge) AND acc.n % 2 = 1)
"""


def region_edges(terms: DataFrame) -> DataFrame:
    """(region_id, label, edges) for every region that has rings."""
    rings = (terms.where((F.col("kind") == "region") & F.col("rings").isNotNull())
             .select(F.col("term_id").alias("region_id"), "label", F.explode("rings").alias("ring"))
             .where(F.size("ring") > 0))
    edges = rings.select("region_id", "label", F.expr(_EDGES_EXPR).alias("edges"))
    return edges.groupBy("region_id", "label").agg(F.flatten(F.collect_list("edges")).alias("edges"))


def region_cells(terms: DataFrame, cell: float = 1.0) -> DataFrame:
    """(cx, cy, region_id): cells touching the bounding box of any ring."""
    rings = (terms.where((F.col("kind") == "region") & F.col("rings").isNotNull())
             .select(F.col("term_id").alias("region_id"), F.explode("rings").alias("ring"))
             .where(F.size("ring") > 0))
    bb = rings.select("region_id",
                      F.expr("array_min(transform(ring, p -> p.x))").alias("x0"),
                      F.expr("array_max(transform(ring, p -> p.x))").alias("x1"),
                      F.expr("array_min(transform(ring, p -> p.y))").alias("y0"),
                      F.expr("array_max(transform(ring, p -> p.y))").alias("y1"))
    return (bb.select("region_id",
                      F.explode(F.sequence(cell_index(F.col("x0"), cell), cell_index(F.col("x1"), cell))).alias("cx"),
                      cell_index(F.col("y0"), cell).alias("cy0"), cell_index(F.col("y1"), cell).alias("cy1"))
            .select("region_id", "cx", F.explode(F.sequence("cy0", "cy1")).alias("cy"))
            .distinct())


def edge_cells(terms: DataFrame, cell: float = 1.0) -> DataFrame:
    """(region_id, cx, cy): cells touched by the bounding box of any edge."""
    e = region_edges(terms).select("region_id", F.explode("edges").alias("e"))
    lo_x, hi_x = F.least("e.x1", "e.x2"), F.greatest("e.x1", "e.x2")
    lo_y, hi_y = F.least("e.y1", "e.y2"), F.greatest("e.y1", "e.y2")
    return (e.select("region_id", F.explode(F.sequence(cell_index(lo_x, cell), cell_index(hi_x, cell))).alias("cx"),
                     cell_index(lo_y, cell).alias("cy0"), cell_index(hi_y, cell).alias("cy1"))
            .select("region_id", "cx", F.explode(F.sequence("cy0", "cy1")).alias("cy"))
            .distinct())


def interior_cells(terms: DataFrame, cell: float = 1.0) -> DataFrame:
    """(region_id, cx, cy): cells holding no edge whose centre is inside."""
    free = region_cells(terms, cell).join(edge_cells(terms, cell), ["region_id", "cx", "cy"], "left_anti")
    centre = free.withColumns({"_x": (F.col("cx") + 0.5) * cell, "_y": (F.col("cy") + 0.5) * cell})
    inside = F.expr(_PIP_EXPR.format(x="_x", y="_y"))
    return centre.join(region_edges(terms).drop("label"), "region_id").where(inside).select("region_id", "cx", "cy")


def cell_edges(terms: DataFrame, cell: float = 1.0) -> DataFrame:
    """(region_id, cx, cy, edges): for each cell that holds an edge, the edges
    a ray from any of its points to the east can meet."""
    south, west = F.col("cy") * F.lit(cell), F.col("cx") * F.lit(cell)
    met = F.filter("edges", lambda e: (F.greatest(e["y1"], e["y2"]) >= south) & (F.least(e["y1"], e["y2"]) <= south + cell)
                   & (F.greatest(e["x1"], e["x2"]) >= west))
    return edge_cells(terms, cell).join(region_edges(terms).drop("label"), "region_id").withColumn("edges", met)


def classify_points(points: DataFrame, terms: DataFrame, lon: str = "lon", lat: str = "lat",
                    cell: float = 2.0) -> DataFrame:
    """Every (point, region) pair where the point lies strictly inside the
    region.  Adds ``region_id``; points in no region give no row and points in
    overlapping regions give one row per region.  ``cell`` (degrees) trades
    the size of the geometry tables against the share of points that need
    the edge test.  Points meet regions by cell only, and each cell brings its
    own edges."""
    pts = points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).withColumns({
        "_cx": cell_index(F.col(lon), cell), "_cy": cell_index(F.col(lat), cell)})

    def in_cells(cells):
        j = pts.join(cells, (pts["_cx"] == cells["cx"]) & (pts["_cy"] == cells["cy"]))
        return j.drop("_cx", "_cy", "cx", "cy")

    inside = F.expr(_PIP_EXPR.format(x=f"`{lon}`", y=f"`{lat}`"))
    tested = in_cells(cell_edges(terms, cell)).where(inside).drop("edges")
    return in_cells(interior_cells(terms, cell)).unionByName(tested)


def _open_cells(left: DataFrame, right: DataFrame, group: list[str], axes: int) -> DataFrame:
    """Pairs of occupied cells (``_l0``, ... and ``_r0``, ...) of a group in
    which a left row can find its nearest right row.  A cell is opened only if
    it may hold a point nearer than the farthest point of the closest cell."""
    lc, rc = [f"_l{i}" for i in range(axes)], [f"_r{i}" for i in range(axes)]
    gaps = [F.abs(F.col(a) - F.col(b)) for a, b in zip(lc, rc)]
    nearest = sum((F.greatest(g - 1, F.lit(0)) * F.greatest(g - 1, F.lit(0)) for g in gaps), F.lit(0))
    farthest = sum(((g + 1) * (g + 1) for g in gaps), F.lit(0))
    pairs = left.select(*group, *lc).distinct().join(right.select(*group, *rc).distinct(), group)
    reach = F.min(farthest).over(Window.partitionBy(*group, *lc))
    opened = pairs.withColumn("_reach", reach).where(nearest <= F.col("_reach")).drop("_reach")
    return left.join(opened, [*group, *lc]).join(right, [*group, *rc]).drop(*lc, *rc)


def _nearest_cells(near: DataFrame, points: DataFrame, group: list[str], at: list[str]) -> DataFrame:
    """The cells (``_iy``, ``_ix``) within the cells (``_oy``, ``_ox``) kept so
    far that can hold the point nearest to each position ``at``."""
    boxes = points.groupBy(*group, "_oy", "_ox", "_iy", "_ix").agg(
        F.min("nn_lat").alias("_y0"), F.max("nn_lat").alias("_y1"), F.min("nn_lon").alias("_x0"), F.max("nn_lon").alias("_x1"))
    lat, lon = (F.col(c) for c in at[-2:])
    gaps = [F.greatest(F.lit(0.0), F.col(f"_{a}0") - v, v - F.col(f"_{a}1")) for a, v in (("y", lat), ("x", lon))]
    reaches = [F.greatest(F.abs(F.col(f"_{a}0") - v), F.abs(F.col(f"_{a}1") - v)) for a, v in (("y", lat), ("x", lon))]
    low, high = (sum((v * v for v in sides), F.lit(0.0)) for sides in (gaps, reaches))
    pairs = near.join(boxes, [*group, "_oy", "_ox"]).select(*at, "_iy", "_ix", low.alias("_low"), high.alias("_high"))
    # a little more than the bound, for rounding
    reach = F.min("_high").over(Window.partitionBy(*at)) * (1 + 1e-12)
    return pairs.withColumn("_reach", reach).where("_low <= _reach").select(*at, F.col("_iy").alias("_oy"), F.col("_ix").alias("_ox"))


def nearest_in_group(left: DataFrame, right: DataFrame, group: list[str], left_key: list[str],
                     order: list[str], payload: list[str], sizes: tuple[float, ...] = (5.0, 0.5, 0.05, 0.005, 0.0005),
                     lat: str = "lat", lon: str = "lon") -> DataFrame:
    """For each left row, the right row of the same group with the smallest
    planar distance in degrees (ties broken by ``order``), as columns
    ``payload`` prefixed ``nn_`` plus ``dist``.  Left rows whose group has no
    right row are dropped.  Left key columns must identify left rows.

    ``sizes`` are the cell sizes in degrees, the largest first; they change
    the cost, not the result."""
    extra = list(dict.fromkeys(c for c in (*order, *payload) if c not in (lat, lon)))
    r_cols = [F.col(c).alias(f"nn_{c}") for c in extra] + [F.col(lat).alias("nn_lat"), F.col(lon).alias("nn_lon")]
    right = stored(right.select(*group, *r_cols), "nearest_points")
    at = [*group, lat, lon]

    def in_cells(size: float | None, names: tuple[str, str]) -> dict:
        return {n: cell_index(F.col(c), size) if size else F.lit(0).cast("long") for n, c in zip(names, ("nn_lat", "nn_lon"))}

    near = left.select(*at).distinct().withColumns({"_oy": F.lit(0).cast("long"), "_ox": F.lit(0).cast("long")})
    for outer, size in zip((None, *sizes), sizes):
        kept = near.select(*group, "_oy", "_ox").distinct()
        points = right.withColumns(in_cells(outer, ("_oy", "_ox"))).join(kept, [*group, "_oy", "_ox"], "left_semi")
        near = stored(_nearest_cells(near, points.withColumns(in_cells(size, ("_iy", "_ix"))), group, at), "nearest_cells")
    best = F.min(F.struct("dist", *[f"nn_{c}" for c in extra], "nn_lat", "nn_lon")).alias("b")
    dist = F.sqrt(F.pow(F.col(lat) - F.col("nn_lat"), 2) + F.pow(F.col(lon) - F.col("nn_lon"), 2))
    pairs = near.join(right.withColumns(in_cells(sizes[-1], ("_oy", "_ox"))), [*group, "_oy", "_ox"])
    of_position = pairs.withColumn("dist", dist).groupBy(*at).agg(best).select(*at, "b.*")
    of_row = left.select(*dict.fromkeys([*left_key, *at])).join(of_position, at).groupBy(*left_key).agg(best)
    return left.join(of_row.select(*left_key, "b.*"), left_key)


def near_on_sphere(left: DataFrame, right: DataFrame, group: list[str], left_at=("lat", "lon"),
                   right_at=("near_lat", "near_lon"), size: float = 0.25) -> DataFrame:
    """Each left row with right rows of its group, always including the nearest
    along a great circle, at any distance and across poles and seam.

    Positions are points of the unit sphere, sorted into cubes of edge
    ``size``.  The sphere meets a few hundred cubes, so comparing the occupied
    cubes of a group does not grow with its rows."""
    def cubes(df, at, prefix):
        lat, lon = (F.radians(c) for c in at)
        xyz = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
        return df.withColumns({f"{prefix}{i}": F.floor(v / size).cast("int") for i, v in enumerate(xyz)})

    return _open_cells(cubes(left, left_at, "_l"), cubes(right, right_at, "_r"), group, 3)
