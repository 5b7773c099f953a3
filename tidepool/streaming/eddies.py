"""Continuous ingestion of daily eddy detection files with current track ages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import cleaning
from ..session import cut_lineage, fresh_dir, work_root
from ..sources import buckets, sinks
from ..sources.tables import read_table, table_path
from .common import read_or_empty, run_available, single_file_glob

DETECTION_SCHEMA = ("source_file string, polarity int, track long, time timestamp_ntz, lat double, lon double, "
                    "month date, batch_id long")
TRACK = ("polarity", "track")
TRACK_SCHEMA = "polarity int, track long, t_min timestamp_ntz, t_max timestamp_ntz"


def eddy_stream(spark: SparkSession, source: str, schema, out: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Store new detections (``out``/detections, by month and batch) and keep a
    per-track summary of first and last detection (``out``/tracks, in hash
    buckets).  A batch adds only detections not stored by earlier batches, and
    rewrites the buckets of the tracks it extends; min and max merges make a
    replayed batch harmless."""
    work_root(spark)
    det_path = f"{out}/detections"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        d = (cleaning.drop_copies(batch.select(
                "source_file", cleaning.paths.polarity(F.col("source_file")).alias("polarity"), "track",
                F.col("obs_time").alias("time"), F.col("latitude").alias("lat"),
                cleaning.wrap_lon(F.col("longitude")).alias("lon")))
             .withColumns({"month": F.trunc(F.col("time").cast("date"), "month"),
                          "batch_id": F.lit(batch_id).cast("long")}))
        # the months a batch covers: a short list, used to prune stored partitions
        months = [r[0] for r in d.select("month").distinct().collect()]
        earlier = (read_or_empty(spark, det_path, DETECTION_SCHEMA)
                   .where(F.col("month").isin(months) & (F.col("batch_id") != batch_id)))
        new = d.join(earlier.select("source_file", "track"), ["source_file", "track"], "left_anti")
        sinks.write_partitioned(new, det_path, ["month", "batch_id"], dynamic=True)
        ext = cut_lineage(d.groupBy(*TRACK).agg(F.min("time").alias("t_min"), F.max("time").alias("t_max")))
        touched = buckets.touched(ext, *TRACK)
        merged = (buckets.read(spark, f"{out}/tracks", "tracks", TRACK_SCHEMA, touched).unionByName(ext).groupBy(*TRACK)
                  .agg(F.min("t_min").alias("t_min"), F.max("t_max").alias("t_max")))
        buckets.apply(spark, f"{out}/tracks", {"tracks": buckets.Change(merged, TRACK, touched)})

    run_available(spark, stream, handle, checkpoint, "eddy_ingest")


def current_tracks(spark: SparkSession, out: str) -> DataFrame:
    """Stored detections with the age of their track over all batches."""
    det = spark.read.parquet(f"{out}/detections")
    tr = buckets.read(spark, f"{out}/tracks", "tracks", TRACK_SCHEMA)
    age = F.timestamp_diff("DAY", F.col("t_min"), F.col("t_max")).cast("int")
    return det.join(tr, ["polarity", "track"]).select("polarity", "track", "time", "lat", "lon",
                                                      age.alias("age_days"))


def stream_eddy_tracks(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "eddy_stream")
    schema = read_table(spark, root, "eddy_obs").schema
    eddy_stream(spark, single_file_glob(table_path(root, "eddy_obs")), schema, base, f"{base}/checkpoint")
    return current_tracks(spark, base)
