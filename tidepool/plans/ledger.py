"""File-ledger reports for continuously loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import incremental
from ..sources.tables import read_table

HOURLY_TABLE = "wind_nrt_hourly"


def _ledger(spark, root):
    return read_table(spark, root, "file_ledger")


def ledger_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Done, retry or pending for every ledgered file, from its latest row."""
    return incremental.file_status(_ledger(spark, root))


def ledger_day_completeness(spark: SparkSession, root: str, table: str = HOURLY_TABLE) -> DataFrame:
    """Whether all 24 hourly files of each tile and day are done."""
    return incremental.day_completeness(incremental.file_status(_ledger(spark, root)), table).select(
        "table_name", "tile", "day", "n_done", "complete")


def ledger_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Per table, the date continuous loading resumes from."""
    return incremental.high_water_mark(_ledger(spark, root))


def continuously_updated_tables(spark: SparkSession, root: str) -> DataFrame:
    """Which continuously loaded tables are current."""
    led = _ledger(spark, root)
    return incremental.current_tables(led, incremental.file_status(led))
