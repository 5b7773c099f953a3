"""Continuous ingestion of underway sensor files into the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning
from ..session import fresh_dir, work_root
from ..sources import buckets
from ..sources.tables import read_table, table_path
from .common import run_available, single_file_glob

CLEAN_SCHEMA = ("source_file string, line_no int, cruise string, time timestamp_ntz, lat double, lon double, "
                "temperature double, salinity double, temperature_flag int, salinity_flag int")


def ingest_underway_stream(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Clean underway rows as their files land and merge them into ``table``,
    whose source files lie in hash buckets.  Each batch rewrites only the
    buckets of its files, with their stored rows plus the new ones, one row per
    (source_file, line_no): late or repeated rows count once and a replayed
    batch leaves the same table."""
    work_root(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = buckets.touched(batch, "source_file")
        kept = buckets.read(spark, table, "rows", CLEAN_SCHEMA, touched)
        # a row delivered twice is cleaned to the same values both times
        merged = cleaning.drop_copies(kept.unionByName(cleaning.clean_underway(batch)))
        buckets.apply(spark, table, {"rows": buckets.Change(merged, ("source_file",), touched)})

    run_available(spark, stream, handle, checkpoint, "underway_ingest")


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """The clean table, as of the last batch."""
    return buckets.read(spark, table, "rows", CLEAN_SCHEMA)


def stream_ingest_underway(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored underway log into a fresh clean table and return it."""
    base = fresh_dir(spark, "underway_stream")
    schema = read_table(spark, root, "underway_log").schema
    ingest_underway_stream(spark, single_file_glob(table_path(root, "underway_log")), schema,
                           f"{base}/table", f"{base}/checkpoint")
    return current_rows(spark, f"{base}/table")
