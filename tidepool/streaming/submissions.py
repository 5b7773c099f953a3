"""Continuous ingestion of submitted data sheets into observations and catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.text import trim_ws
from ..operators import cleaning
from ..operators.cleaning import SUBMITTED_NUMERIC
from ..plans import submissions as plans
from ..session import fresh_dir, stored, work_root
from ..sources import buckets, sinks
from ..sources.buckets import Change
from ..sources.tables import read_table, table_path
from .common import run_available, single_file_glob

OBSERVATIONS = ("dataset string, line_no int, time timestamp_ntz, " + ", ".join(f"{c} double" for c in SUBMITTED_NUMERIC)
                + ", submission string, cruise_name string")
#: Catalog tables with a row or more for each dataset, and the column that names it.
PER_DATASET = {"variables": "submission", "dataset_regions": "dataset", "stats": "dataset"}


def ingest_submission_stream(spark: SparkSession, source: str, schema, tables: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Add submitted rows as they arrive to the store ``out``: the clean
    observations and all catalog tables, changed together by each batch.

    Sheets, cruises and terms are read from the folder ``tables`` anew for each
    batch.  Rows whose submission lacks a sheet wait in the store, and enter
    with the first batch after it has come.  A row counts once however often it
    arrives, so a batch may be replayed.  A batch writes its new observations
    and the catalog rows of its own datasets; only the tables that follow from
    the sheets alone are written whole.
    """
    work_root(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    names = [c.split()[0] for c in OBSERVATIONS.split(", ")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        sheets, var_sheets, cruises, terms = (read_table(spark, tables, t) for t in (
            "dataset_sheets", "variable_sheets", "cruises", "catalog_terms"))
        waiting = buckets.read(spark, out, "waiting", OBSERVATIONS)
        earlier = buckets.read(spark, out, "submissions", "submission string")
        held_back = buckets.read(spark, out, "failed", "submission string, reason string").select("submission")
        arrived = stored(batch.select("submission").union(held_back).distinct(), "arrived")
        seen = stored(earlier.union(arrived).distinct(), "seen")
        failed = stored(plans.incomplete(seen, sheets, var_sheets), "failed")
        complete = lambda df, among: df.join(among, "submission", "left_semi").join(failed, "submission", "left_anti")

        # the store keeps its datasets by name, so one trimmed name is one dataset
        current = complete(arrived, arrived).select("submission", trim_ws(F.col("submission")).alias("dataset"))
        touched = buckets.touched(current, "dataset")
        kept = buckets.read(spark, out, "observations", OBSERVATIONS, touched)
        rows = stored(cleaning.drop_copies(cleaning.clean_submitted(batch, keep_extra=True).select(names).unionByName(waiting)), "arrived_rows")
        new = complete(rows, arrived).join(kept.select("dataset", "line_no"), ["dataset", "line_no"], "left_anti")

        datasets = current.select("dataset").distinct()
        observations = stored(kept.join(datasets, "dataset", "left_semi").unionByName(new).drop("submission"), "changed_datasets")
        described = plans.observation_tables(observations, complete(var_sheets, arrived), terms)
        changes = {"observations": Change(new, ("dataset",), append=True),
                   "waiting": Change(rows.join(failed, "submission", "left_semi")), "submissions": Change(seen), "failed": Change(failed)}
        for name, table in plans.sheet_tables(complete(sheets, seen), complete(var_sheets, seen), cruises).items():
            changes[name] = Change(table)
        for name, key in PER_DATASET.items():
            table = described[name].withColumn("_dataset", trim_ws(F.col(key)))
            old = buckets.read(spark, out, name, table.schema, touched)
            merged = sinks.replace_by_key(old, table, ["_dataset"], datasets.withColumnRenamed("dataset", "_dataset"))
            changes[name] = Change(merged, ("_dataset",), touched)
        buckets.apply(spark, out, changes)

    run_available(spark, reader.parquet(source), handle, checkpoint, "submission_ingest")


def stored_observations(spark: SparkSession, out: str) -> DataFrame:
    return buckets.read(spark, out, "observations", OBSERVATIONS).select(plans.CLEAN_COLUMNS)


def stream_ingest_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored submissions into a fresh store and return its observations."""
    base = fresh_dir(spark, "submission_stream")
    schema = read_table(spark, root, "submitted_rows").schema
    ingest_submission_stream(spark, single_file_glob(table_path(root, "submitted_rows")), schema, root, f"{base}/store", f"{base}/checkpoint")
    return stored_observations(spark, f"{base}/store")
