"""Gridded satellite and model products: the long cell table, file
selection, composites, completeness, near-real-time versus reprocessed
copies, re-issues, gaps, climatologies and co-location with ship data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions.geo import wrap_lon
from ..functions.time import anchored_period, calendar_columns, composite_period, day_number
from ..operators import cleaning, incremental, stats
from ..session import fresh_dir, stored
from ..sources import paths, sinks
from ..sources.tables import read_table
from . import casts as cast_plans
from . import underway as underway_plans

CELL_COLUMNS = ["product", "level", "time", "lat", "lon", "value", "year", "month", "week", "dayofyear"]


def _slices(spark, root):
    return read_table(spark, root, "grid_slices")


def cells(spark: SparkSession, root: str, keep_file: bool = False) -> DataFrame:
    return cleaning.grid_cells(_slices(spark, root), keep_file=keep_file)


def process_grids(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Flatten gridded files to cells written by product, level, year and
    month, with per-file slice statistics."""
    p = {k: f"{out}/{k}" for k in ("cells", "slice_stats")}
    c = cells(spark, root, keep_file=True)
    sinks.write_partitioned(c, p["cells"], ["product", "level", "year", "month"], sort=["time", "lat", "lon"])
    stored = spark.read.parquet(p["cells"])
    stats.column_stats(stored, ["source_file", "product", "level"], ["value"], time_col="time").write.mode(
        "overwrite").parquet(p["slice_stats"])
    return p


def gridded_product_cells(spark: SparkSession, root: str) -> DataFrame:
    """Process the gridded files (see :func:`process_grids`) and return the cells."""
    p = process_grids(spark, root, fresh_dir(spark, "grid_cells"))
    return spark.read.parquet(p["cells"]).select(*CELL_COLUMNS)


MODEL_AXES = ("time", "depth", "lat", "lon")
MODEL_COLUMNS = ["product", "level", "tile", "time", "depth", "lat", "lon", "surface", "field", "year", "month", "week", "dayofyear"]


def load_model_files(files: DataFrame, table: str) -> None:
    """Flatten model files into ``table``: one row per time, depth, lat and
    lon, masked points included, with the variables ``surface`` (repeated at
    every depth) and ``field``.  The days that a file brings replace the stored
    days of its product, level and tile; other days stay."""
    points = cleaning.flatten_grid(files.select("product", "level", "tile", *MODEL_AXES, "surface", "field"), MODEL_AXES,
                                   {"surface": ("time", "lat", "lon"), "field": MODEL_AXES})
    placed = points.withColumns({"lon": wrap_lon(F.col("lon")), "date": F.col("time").cast("date"), **calendar_columns(F.col("time"))})
    sinks.write_partitioned(placed, table, ["product", "level", "tile", "date"], dynamic=True)


def file_index(slices: DataFrame) -> DataFrame:
    """Per file and issue: product, level, tile and file-name date (no arrays)."""
    return slices.select("source_file", "product", "level", "issued",
                         paths.tile(F.col("source_file")).alias("tile"),
                         paths.ydoy_date(F.col("source_file")).alias("date"))


def files_in_range(spark: SparkSession, root: str, product: str = "par", start: str = "2020-02-25",
                   end: str = "2020-03-05", inclusive: bool = True) -> DataFrame:
    """Files of a product whose name date lies in [start, end] (or [start, end))."""
    f = file_index(_slices(spark, root).where(F.col("product") == product)).select("source_file", "date").distinct()
    hi = F.col("date") <= F.lit(end).cast("date") if inclusive else F.col("date") < F.lit(end).cast("date")
    return f.where((F.col("date") >= F.lit(start).cast("date")) & hi)


def composite_periods(spark: SparkSession, root: str) -> DataFrame:
    """Day number and 8-day composite period of every file date."""
    d = file_index(_slices(spark, root)).select("date").where(F.col("date").isNotNull()).distinct()
    start, end = composite_period(F.col("date"), 8)
    return d.select("date", day_number(F.col("date")).cast("int").alias("day_number"),
                    start.alias("period_start"), end.alias("period_end"))


def check_grid_complete(spark: SparkSession, root: str) -> DataFrame:
    """Files lacking lat/lon cells present in their product grid: the
    reference grid of a (product, level, tile) is every lat value crossed with
    every lon value seen on any of its files' axes.  A file with an empty or
    null axis lacks all of them."""
    g = cleaning.latest_issue(_slices(spark, root)).select(
        "source_file", "product", "level", paths.tile(F.col("source_file")).alias("tile"), "lat", "lon")
    key = ["product", "level", "tile"]
    values = lambda axis: g.select(*key, F.explode(axis).alias("v")).distinct().groupBy(*key).agg(F.count("v").alias(f"n_{axis}"))
    own = lambda axis: F.size(F.array_distinct(F.array_compact(F.coalesce(axis, F.array().cast("array<double>")))))
    missing = F.col("n_lat") * F.col("n_lon") - own("lat").cast("bigint") * own("lon")
    return (g.join(values("lat"), key).join(values("lon"), key)
            .select("source_file", missing.alias("n_missing")).where(F.col("n_missing") > 0))


def compare_nrt_rep_cells(spark: SparkSession, root: str, rel_tol: float = 1e-6) -> DataFrame:
    """Cell-by-cell comparison of the nrt and rep copies of the days that have
    files of both, whether or not those files hold unmasked cells."""
    day = ["product", "tile", "date"]
    slices = _slices(spark, root)
    days = file_index(slices).groupBy(*day).agg(F.count_distinct("level").alias("n")).where("n = 2").select(*day)
    files = slices.withColumns({"tile": paths.tile(F.col("source_file")), "date": paths.ydoy_date(F.col("source_file"))})
    both = cleaning.grid_cells(files.join(days, day, "left_semi").drop("tile", "date"))
    rep = both.where(F.col("level") == "rep").select("product", "time", "lat", "lon", F.col("value").alias("value_rep"))
    nrt = both.where(F.col("level") == "nrt").select("product", "time", "lat", "lon", F.col("value").alias("value_nrt"))
    j = rep.join(nrt, ["product", "time", "lat", "lon"], "full_outer")
    a, b = F.col("value_rep"), F.col("value_nrt")
    status = (F.when(b.isNull(), "only_rep").when(a.isNull(), "only_nrt")
              .when(F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)), "differs"))
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "product", "time", "lat", "lon", "value_rep", "value_nrt", "status")


def overwrite_reissued(spark: SparkSession, cells_df: DataFrame, table: str, days: DataFrame | None = None) -> None:
    """Replace only some day partitions of a cell table partitioned by
    product, level and date: those in ``cells_df`` and in ``days``."""
    if days is not None:
        cells_df = with_empty_days(cells_df, days)
    sinks.write_partitioned(cells_df, table, ["product", "level", "date"], sort=["lat", "lon"], dynamic=True)


def with_empty_days(cells_df: DataFrame, days: DataFrame) -> DataFrame:
    """The cells, and for each day without any a row that has only the day.
    An overwrite reaches a partition only through a row; readers take the rows
    whose value is not null."""
    none_left = days.join(cells_df.select(*days.columns).distinct(), days.columns, "left_anti")
    return cells_df.unionByName(none_left, allowMissingColumns=True)


def overwrite_reissued_days(spark: SparkSession, root: str) -> DataFrame:
    """Latest issue of every file, with its number of issues.  The stored cell
    table is first written from each file's first issue, then the days of
    re-issued files are overwritten in place by the latest issue's cells
    (dynamic partition overwrite), leaving other days untouched."""
    s = _slices(spark, root)
    idx = file_index(s)
    latest = idx.groupBy("source_file").agg(F.max("issued").alias("issued"), F.count(F.lit(1)).alias("n_issues"))
    out = latest.join(idx, ["source_file", "issued"]).select(
        "source_file", "product", "level", "tile", "date", "issued", "n_issues")
    table = fresh_dir(spark, "grid_days")
    first = s.join(idx.groupBy("source_file").agg(F.min("issued").alias("issued")), ["source_file", "issued"],
                   "left_semi")
    first_cells = cleaning.grid_cells(first.groupBy("source_file").agg(F.max("issued").alias("issued")).join(
        first, ["source_file", "issued"]), keep_file=True).withColumn("date", F.col("time").cast("date"))
    overwrite_reissued(spark, first_cells, table)
    reissued_days = out.where(F.col("n_issues") > 1).select("product", "level", "date").distinct()
    new_cells = (cleaning.grid_cells(s, keep_file=True).withColumn("date", F.col("time").cast("date"))
                 .join(reissued_days, ["product", "level", "date"], "left_semi"))
    overwrite_reissued(spark, new_cells, table, reissued_days)
    return out


def supersede_nrt_days(spark: SparkSession, root: str) -> DataFrame:
    """One combined view per (product, tile, date): rep when a rep file exists,
    else nrt, with the file's latest issue."""
    idx = file_index(_slices(spark, root))
    latest = idx.groupBy("source_file").agg(F.max("issued").alias("issued"))
    f = idx.join(latest, ["source_file", "issued"], "left_semi")
    rep_days = f.where(F.col("level") == "rep").select("product", "tile", "date").distinct()
    keep = f.where(F.col("level") == "rep").unionByName(
        f.where(F.col("level") == "nrt").join(rep_days, ["product", "tile", "date"], "left_anti"))
    return keep.select("product", "tile", "date", "level", "source_file")


def missing_product_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with no file between a product stream's first and last file date."""
    f = file_index(_slices(spark, root)).where(F.col("date").isNotNull())
    return incremental.missing_days(f, ["product", "level", "tile"])


def grid_monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Mean reprocessed value per product, calendar month and one-degree cell."""
    c = cells(spark, root).where(F.col("level") == "rep")
    return (c.groupBy("product", "month", F.floor("lat").cast("int").alias("cell_lat"),
                      F.floor("lon").cast("int").alias("cell_lon"))
            .agg(F.avg("value").alias("value_mean"), F.count(F.lit(1)).alias("n"),
                 F.count_distinct("year").alias("n_years")))


def weekly_grid_composites(spark: SparkSession, root: str) -> DataFrame:
    """Mean value of every cell per seven-day period, over the days it has.
    Days are counted as bits of the week, so one aggregation with map-side
    combining gives both columns."""
    date = F.col("time").cast("date")
    c = cells(spark, root).select("product", "level", anchored_period(date).alias("period_start"), date.alias("date"),
                                  "lat", "lon", "value")
    day = F.pow(F.lit(2), F.date_diff("date", "period_start")).cast("int")
    return c.groupBy("product", "level", "period_start", "lat", "lon").agg(
        F.avg("value").alias("value_mean"), F.coalesce(F.bit_count(F.bit_or(day)), F.lit(0)).cast("bigint").alias("n_days"))


def grid_daily_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Each reprocessed cell value with the monthly climatology of its product
    and one-degree cell (as in :func:`grid_monthly_climatology`) and the
    difference.  The climatology is a window over its own cell, so the cells
    are read once and no join is needed; a window holds the values of one
    calendar month of one degree cell across all years."""
    c = cells(spark, root).where(F.col("level") == "rep").withColumns(
        {"cell_lat": F.floor("lat").cast("int"), "cell_lon": F.floor("lon").cast("int")})
    clim = F.avg("value").over(Window.partitionBy("product", "month", "cell_lat", "cell_lon"))
    return c.select("product", "time", "lat", "lon", "value", clim.alias("climatology")).withColumn(
        "anomaly", F.col("value") - F.col("climatology"))


#: Width of a bucket of grid cells, as a multiple of the distance within which a cell is near.
BUCKET_WIDTH = 8


def near_buckets(degrees: Column, half: float) -> Column:
    """The buckets, one or two, that hold all values within ``half`` of the given one."""
    bucket = lambda value: F.floor(value / (BUCKET_WIDTH * half)).cast("long")
    return F.sequence(bucket(degrees - half), bucket(degrees + half))


def colocate(left: DataFrame, grid: DataFrame, half: float = 0.125, keys=("source_file", "line_no"),
             value: str = "sst") -> DataFrame:
    """Each left row matched to the same-day grid cell whose centre lies within
    ``half`` degrees in both lat and lon (smallest cell lat, then lon, among
    several).  Cells are joined by day and bucket, and the exact test follows.
    Buckets are wide, so few rows lie near an edge and go to more than one:
    spread evenly, 16 rows make 25 probes.  The left rows and the matches are
    stored, so a few matches find their rows by a broadcast and the left rows
    are not moved again."""
    size = BUCKET_WIDTH * half
    left = stored(left, "colocated_rows")
    g = grid.select(F.col("time").cast("date").alias("date"), F.col("lat").alias("cell_lat"),
                    F.col("lon").alias("cell_lon"), F.col("value").alias(value),
                    F.floor(F.col("lat") / size).cast("long").alias("_by"),
                    F.floor(F.col("lon") / size).cast("long").alias("_bx"))
    l = left.withColumn("date", F.col("time").cast("date"))
    l = l.withColumn("_by", F.explode(near_buckets(F.col("lat"), half))).withColumn(
        "_bx", F.explode(near_buckets(F.col("lon"), half)))
    j = l.join(g, ["date", "_by", "_bx"]).where(
        (F.abs(F.col("lat") - F.col("cell_lat")) <= half) & (F.abs(F.col("lon") - F.col("cell_lon")) <= half))
    keys = list(keys)
    best = stored(j.groupBy(*keys).agg(F.min(F.struct("cell_lat", "cell_lon", value)).alias("b")), "colocated_cells")
    return left.join(best, keys).select(*left.columns, "b.cell_lat", "b.cell_lon", f"b.{value}")


def colocate_underway_with_grid(spark: SparkSession, root: str) -> DataFrame:
    """Underway records with the same-day reprocessed SST cell containing them."""
    left = underway_plans.clean(spark, root).select("source_file", "line_no", "time", "lat", "lon", "temperature")
    grid = cells(spark, root).where((F.col("product") == "sst") & (F.col("level") == "rep"))
    return colocate(left, grid)


def colocate_bottles_with_grid(spark: SparkSession, root: str) -> DataFrame:
    """Bottle samples, timed by the nearest ship-track point of their cruise,
    with the same-day reprocessed chlorophyll cell whose centre lies within
    0.125 degrees (smallest cell lat, then lon, among several)."""
    bottles = cast_plans.georeference_bottles(spark, root).select(
        "cruise", "station", "cast", "rosette", "time", "lat", "lon", "pressure", "nitrate")
    grid = cells(spark, root).where((F.col("product") == "chl") & (F.col("level") == "rep"))
    return colocate(bottles, grid, keys=("cruise", "station", "cast", "rosette"), value="chl")
