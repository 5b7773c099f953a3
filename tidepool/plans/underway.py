"""Ship underway records: the clean table, trajectories, cruise coverage,
per-file and per-cruise statistics and regional climatologies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import cleaning, spatial, stats
from ..session import fresh_dir
from ..sources import sinks
from ..functions.text import norm_token
from ..functions.time import from_day_and_clock, trunc_ntz
from ..sources.tables import read_table

UNDERWAY_VARIABLES = ["temperature", "salinity"]


def clean(spark: SparkSession, root: str, readings: bool = True, minutes: bool = False) -> DataFrame:
    return cleaning.clean_underway(read_table(spark, root, "underway_log"), readings, minutes)


def underway_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean underway observations, written sorted by cruise and time to a new
    folder and read back."""
    out = fresh_dir(spark, "underway_clean")
    sinks.write_sorted(clean(spark, root), out, ["cruise", "time", "source_file", "line_no"])
    return spark.read.parquet(out)


def trajectories(positions: DataFrame) -> DataFrame:
    """Mean position per cruise and left-closed one-minute bin, labelled by
    the bin start; empty bins give no row."""
    return (positions.groupBy("cruise", trunc_ntz(F.col("time")).alias("time"))
            .agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count(F.lit(1)).alias("n_points")))


def underway_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """One-minute cruise trajectories, stored in a published table."""
    pos = cleaning.underway_positions(read_table(spark, root, "underway_log"), readings=())
    return store_trajectories(spark, trajectories(pos), fresh_dir(spark, "trajectories"))


def store_trajectories(spark: SparkSession, new: DataFrame, table: str, touched: DataFrame | None = None) -> DataFrame:
    """Publish a version of the trajectory table in which the cruises in
    ``touched`` (by default those of ``new``) have only their new trajectory;
    all other stored cruises stay."""
    merged = sinks.replace_by_key(sinks.read_published(spark, table), new, ["cruise"], touched)
    sinks.publish(spark, merged, table, sort=["cruise", "time"])
    return sinks.read_published(spark, table)


def replace_cruise_trajectories(spark: SparkSession, root: str, split_year: int = 2020) -> DataFrame:
    """Store trajectories built from records before ``split_year``, then
    replace, cruise by cruise, those of cruises with records from
    ``split_year`` on by trajectories built from all records.  The new table
    is published only once completely written."""
    log = read_table(spark, root, "underway_log")
    table = fresh_dir(spark, "trajectories")
    old = trajectories(cleaning.underway_positions(log.where(F.col("year") < split_year), readings=()))
    store_trajectories(spark, old, table)
    pos = cleaning.underway_positions(log, readings=())
    touched = (log.where(F.col("year") >= split_year)
               .select(cleaning.norm_token(F.col("cruise")).alias("cruise")).distinct())
    return store_trajectories(spark, trajectories(pos.join(touched, "cruise", "left_semi")), table, touched)


def _registered(clean_df: DataFrame, cruises: DataFrame) -> DataFrame:
    """Attach cruise_id to rows whose cruise is registered (name, ignoring case)."""
    reg = cruises.select("cruise_id", "name", F.upper("name").alias("cruise"))
    return clean_df.join(reg, "cruise")


def new_cruises(spark: SparkSession, root: str) -> DataFrame:
    """Cruise tokens found in stored underway data but absent from the catalog."""
    log = read_table(spark, root, "underway_log")
    cruises = read_table(spark, root, "cruises")
    tokens = cleaning.drop_copies(
        log.select(cleaning.norm_token(F.col("cruise")).alias("cruise"), "source_file", "line_no"))
    known = cruises.select(F.upper("name").alias("cruise"))
    return (tokens.join(known, "cruise", "left_anti")
            .groupBy("cruise").agg(F.count(F.lit(1)).alias("n_rows")))


def cruises_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Registered cruises that have underway data, by the year they started."""
    cruises = read_table(spark, root, "cruises")
    counts = clean(spark, root, readings=False).groupBy("cruise").agg(F.count(F.lit(1)).alias("n_points"))
    reg = cruises.select("cruise_id", "name", F.year("start_time").alias("year"), F.upper("name").alias("cruise"))
    return counts.join(reg, "cruise").select("year", "cruise_id", "name", "n_points")


def cruise_coverage(usable: DataFrame) -> DataFrame:
    """Per registered cruise: time range, 4-decimal bounding box and count."""
    r4 = lambda c: F.bround(c, 4)
    return (usable.groupBy("cruise_id", "name")
            .agg(F.min("time").alias("time_min"), F.max("time").alias("time_max"),
                 r4(F.min("lat")).alias("lat_min"), r4(F.max("lat")).alias("lat_max"),
                 r4(F.min("lon")).alias("lon_min"), r4(F.max("lon")).alias("lon_max"),
                 F.count(F.lit(1)).alias("n_points")))


def register_cruises(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Cruise registration from underway records: coverage rows, each cruise's
    trajectory (replacing any earlier one), cruise-region links and the
    tokens that match no registered cruise, each written under ``out``."""
    log = read_table(spark, root, "underway_log")
    cruises = read_table(spark, root, "cruises")
    terms = read_table(spark, root, "catalog_terms")
    paths = {k: f"{out}/{k}" for k in ("positions", "coverage", "trajectories", "regions", "unmatched")}
    # the raw log is parsed and de-duplicated once; the four outputs read the
    # staged positions, written by cruise and time
    staged = cleaning.underway_positions(log.where(F.col("lat").between(-90, 90)), readings=()).select(
        "source_file", "line_no", "cruise", "time", "lat", "lon")
    sinks.write_sorted(staged, paths["positions"], ["cruise", "time"])
    pos = spark.read.parquet(paths["positions"])
    usable = _registered(pos, cruises)
    cruise_coverage(usable).write.mode("overwrite").parquet(paths["coverage"])
    traj = trajectories(usable.select("cruise", "time", "lat", "lon"))
    traj = traj.join(cruises.select("cruise_id", F.upper("name").alias("cruise")), "cruise")
    merged = sinks.replace_by_key(sinks.read_published(spark, paths["trajectories"]),
                                  traj.select("cruise_id", "time", "lat", "lon"), ["cruise_id"])
    sinks.publish(spark, merged, paths["trajectories"], sort=["cruise_id", "time"])
    links = spatial.classify_points(usable.select("cruise_id", "lat", "lon"), terms)
    links.select("cruise_id", "region_id").distinct().write.mode("overwrite").parquet(paths["regions"])
    # a token counts wherever it stands, also on rows without a usable position
    tokens = cleaning.drop_copies(log.select("source_file", "line_no", norm_token(F.col("cruise")).alias("cruise")))
    unmatched = (tokens.join(cruises.select(F.upper("name").alias("cruise")), "cruise", "left_anti")
                 .groupBy("cruise").agg(F.count(F.lit(1)).alias("n_rows")))
    unmatched.write.mode("overwrite").parquet(paths["unmatched"])
    return paths


def ingest_cruises(spark: SparkSession, root: str) -> DataFrame:
    """Register cruise coverage from underway records; see :func:`register_cruises`."""
    paths = register_cruises(spark, root, fresh_dir(spark, "cruise_ingest"))
    return spark.read.parquet(paths["coverage"])


def tag_cruise_regions(spark: SparkSession, root: str) -> DataFrame:
    """Registered cruises linked to the ocean regions their tracks cross."""
    pts = _registered(clean(spark, root, readings=False), read_table(spark, root, "cruises"))
    inside = spatial.classify_points(pts.select("cruise_id", "lat", "lon"), read_table(spark, root, "catalog_terms"))
    return inside.select("cruise_id", "region_id").distinct()


def slice_stats_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and salinity statistics per source file, for later merging."""
    return stats.column_stats(clean(spark, root), ["source_file"], UNDERWAY_VARIABLES, time_col="time").select(
        "source_file", "column_name", "n_rows", "time_min", "time_max", "n", "mean", "std", "min", "max")


def merge_slice_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-cruise statistics merged from per-file statistics, without a rescan."""
    per_file = stats.column_stats(clean(spark, root), ["source_file", "cruise"], UNDERWAY_VARIABLES)
    return stats.merge_slice_stats(per_file, ["cruise"])


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table statistics of the clean underway table."""
    return stats.table_stats(clean(spark, root), ["lat", "lon", "temperature", "salinity"])


def describe_cruises_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per cruise: exact counts, means, deviations and extremes with
    approximate quartiles, suitable for tables of any size."""
    return stats.column_stats(clean(spark, root), ["cruise"], UNDERWAY_VARIABLES, quantiles="approx")


def underway_region_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean temperature and salinity per ocean region, ignoring values
    flagged bad (4)."""
    c = clean(spark, root)
    kept = c.select(
        "lat", "lon", F.year("time").alias("year"), F.month("time").alias("month"),
        F.when(F.coalesce(F.col("temperature_flag"), F.lit(0)) != 4, F.col("temperature")).alias("temperature"),
        F.when(F.coalesce(F.col("salinity_flag"), F.lit(0)) != 4, F.col("salinity")).alias("salinity"))
    inside = spatial.classify_points(kept, read_table(spark, root, "catalog_terms"))
    return (inside.groupBy("region_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("temperature").alias("temperature_mean"),
                 F.avg("salinity").alias("salinity_mean")))


def georeference_wind_records(spark: SparkSession, root: str) -> DataFrame:
    """Wind records, which carry only a clock time, with the ship positions
    recorded in the same minute of the same cruise (one row per pair).  Both
    tables are dealt once, by cruise and minute: copies meet there, and so do
    the rows to join."""
    at = from_day_and_clock(*[F.col(c).cast("int") for c in ("year", "jday", "hour", "minute", "second", "msec")])
    wind = read_table(spark, root, "wind_log").select(
        "source_file", "line_no", norm_token(F.col("cruise")).alias("cruise"), at.alias("at"),
        trunc_ntz(at).alias("time"), "wind_true_speed", "wind_true_heading").where(F.col("time").isNotNull())
    wind = cleaning.drop_copies(wind, by=("cruise", "time")).drop("at")
    track = clean(spark, root, readings=False, minutes=True).select(
        F.col("source_file").alias("track_file"), F.col("line_no").alias("track_line"), "cruise",
        F.col("minute").alias("time"), "lat", "lon")
    return wind.join(track, ["cruise", "time"]).select(
        "source_file", "line_no", "track_file", "track_line", "cruise", "time", "lat", "lon", "wind_true_speed",
        "wind_true_heading")
