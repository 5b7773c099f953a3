"""Mesoscale eddy detections: combined tracks and regional census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.geo import great_circle_km
from ..functions.numbers import finite
from ..functions.time import from_julian_days
from ..operators import cleaning, spatial
from ..sources.tables import read_table

TRACK_COLUMNS = ["polarity", "track", "time", "lat", "lon", "amplitude", "speed_radius", "speed_average",
                 "contour_lat0", "contour_lon0", "age_days", "year", "month", "week", "dayofyear"]


def eddy_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Cyclonic and anticyclonic detections in one table with track age."""
    return cleaning.eddy_tracks(read_table(spark, root, "eddy_obs")).select(*TRACK_COLUMNS)


def eddy_region_census(spark: SparkSession, root: str) -> DataFrame:
    """Eddy detections and distinct tracks per region, polarity and month."""
    t = (cleaning.eddy_detections(read_table(spark, root, "eddy_obs"), measures=())
         .select("polarity", "track", "lat", "lon", F.year("time").alias("year"), F.month("time").alias("month")))
    inside = spatial.classify_points(t, read_table(spark, root, "catalog_terms"))
    return (inside.groupBy("region_id", "polarity", "year", "month")
            .agg(F.count(F.lit(1)).alias("n_obs"), F.count_distinct("polarity", "track").alias("n_tracks")))


def eddy_track_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per eddy track: first and last detection, number of detections, age in
    days, path length in km along consecutive detections (great circle),
    and mean amplitude and speed radius.  The window spans one track, whose
    length is bounded by an eddy's lifetime."""
    t = eddy_tracks(spark, root).select("polarity", "track", "time", "lat", "lon", "amplitude", "speed_radius")
    w = Window.partitionBy("polarity", "track").orderBy("time", "lat", "lon")
    step = great_circle_km(F.lag("lat").over(w), F.lag("lon").over(w), F.col("lat"), F.col("lon"))
    return (t.withColumn("step_km", step).groupBy("polarity", "track")
            .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                 F.count(F.lit(1)).alias("n_obs"),
                 F.coalesce(F.sum("step_km"), F.lit(0.0)).alias("path_km"),
                 F.avg("amplitude").alias("amplitude_mean"), F.avg("speed_radius").alias("speed_radius_mean"))
            .withColumn("age_days", F.timestamp_diff("DAY", F.col("first_time"), F.col("last_time")).cast("int"))
            .select("polarity", "track", "first_time", "last_time", "n_obs", "age_days", "path_km",
                    "amplitude_mean", "speed_radius_mean"))


def float_profiles_by_eddy(spark: SparkSession, root: str) -> DataFrame:
    """Each float profile with the nearest eddy centre of its day, and whether
    it was taken inside that eddy's speed radius.  Ties go to the smaller
    polarity, then track, then the earlier detection."""
    profiles = cleaning.float_profiles_clean(read_table(spark, root, "float_profiles")).where(F.size("pres") > 0).select(
        "platform", F.col("cycle_number").alias("cycle"), from_julian_days(F.col("juld")).alias("time"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    centres = cleaning.eddy_detections(read_table(spark, root, "eddy_obs"), measures=("speed_radius",)).where(
        finite(F.col("lat")) & finite(F.col("lon"))).select(
        F.col("time").cast("date").alias("date"), "polarity", "track", F.col("time").alias("seen"), "speed_radius",
        F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"))
    near = spatial.near_on_sphere(profiles.withColumn("date", F.col("time").cast("date")), centres, ["date"])
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"), radius_km=6371.0)
    best = near.withColumn("distance_km", km).groupBy("platform", "cycle", "time", "lat", "lon").agg(
        F.min(F.struct("distance_km", "polarity", "track", "seen", "speed_radius")).alias("b"))
    return best.select("platform", "cycle", "time", "lat", "lon", "b.polarity", "b.track", "b.speed_radius",
                       "b.distance_km", (F.col("b.distance_km") <= F.col("b.speed_radius")).alias("inside"))
