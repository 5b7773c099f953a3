"""Continuous maintenance of ledgered file status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import cut_lineage, fresh_dir, work_root
from ..sources import buckets, sinks
from ..sources.tables import read_table, table_path
from .common import run_available, single_file_glob

FILE = ("table_name", "original_name")
STATUS_SCHEMA = "table_name string, original_name string, status string, attempts long, ledger_id long"


def status_stream(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Keep ``table`` equal to the file status over all ledger rows read so
    far.  A stateful streaming aggregation keeps, per file, the row with the
    greatest ledger_id and the row count in the checkpointed state store, so a
    restart neither loses nor double counts rows.  The status rows lie in hash
    buckets; a batch rewrites only the buckets of its files."""
    work_root(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    agg = (reader.parquet(source).groupBy("table_name", "original_name")
           .agg(F.max_by(F.struct("ledger_id", "path", "error_str"), "ledger_id").alias("l"),
                F.count(F.lit(1)).alias("attempts")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        status = (F.when(F.col("l.error_str").isNotNull(), "retry")
                  .when(F.col("l.path").isNull(), "pending").otherwise("done"))
        upd = batch.select("table_name", "original_name", status.alias("status"), "attempts",
                           F.col("l.ledger_id").alias("ledger_id"))
        upd = cut_lineage(upd)
        touched = buckets.touched(upd, *FILE)
        merged = sinks.replace_by_key(buckets.read(spark, table, "status", STATUS_SCHEMA, touched), upd, list(FILE))
        buckets.apply(spark, table, {"status": buckets.Change(merged, FILE, touched)})

    run_available(spark, agg, handle, checkpoint, "ledger_status", output_mode="update")


def current_status(spark: SparkSession, table: str) -> DataFrame:
    """The status of every file, as of the last batch."""
    return buckets.read(spark, table, "status", STATUS_SCHEMA)


def stream_ledger_status(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "ledger_stream")
    schema = read_table(spark, root, "file_ledger").schema
    status_stream(spark, single_file_glob(table_path(root, "file_ledger")), schema, f"{base}/status",
                  f"{base}/checkpoint")
    return current_status(spark, f"{base}/status")
