"""Bookkeeping for continuously loaded tables: file status from ledger
rows, day completeness, resume dates and gaps in daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..sources import paths

HOURS_PER_DAY = 24


def file_status(ledger: DataFrame) -> DataFrame:
    """Per (table_name, original_name): the status of the row with the greatest
    ledger_id - 'retry' with an error, 'pending' without path or error, else
    'done' - and the number of ledger rows of the file."""
    latest = (ledger.groupBy("table_name", "original_name")
              .agg(F.max_by(F.struct("ledger_id", "path", "error_str"), "ledger_id").alias("l"),
                   F.count(F.lit(1)).alias("attempts")))
    status = (F.when(F.col("l.error_str").isNotNull(), "retry")
              .when(F.col("l.path").isNull(), "pending").otherwise("done"))
    return latest.select("table_name", "original_name", status.alias("status"), "attempts",
                         F.col("l.ledger_id").alias("ledger_id"))


def day_completeness(status: DataFrame, table: str) -> DataFrame:
    """Per (tile, day) of an hourly table: distinct hours done and whether all
    24 are."""
    s = status.where(F.col("table_name") == table).select(
        "table_name", "original_name", "status",
        paths.tile(F.col("original_name")).alias("tile"),
        paths.ymd_date(F.col("original_name")).alias("day"),
        paths.ymd_hour(F.col("original_name")).alias("hour"))
    return (s.groupBy("table_name", "tile", "day")
            .agg(F.count_distinct(F.when(F.col("status") == "done", F.col("hour"))).alias("n_done"))
            .withColumn("complete", F.col("n_done") == HOURS_PER_DAY))


def high_water_mark(ledger: DataFrame) -> DataFrame:
    """Per table, the data date from which loading must resume: the latest
    staged-but-not-ingested date if any, else the latest of the last ingested
    and last failed dates (failures default to 1900-01-01)."""
    d = ledger.withColumn("data_date", paths.ymd_date(F.col("original_name")))
    agg = d.groupBy("table_name").agg(
        F.max(F.when(F.col("staged").isNotNull() & F.col("ingested").isNull(), F.col("data_date"))).alias("staged"),
        F.max(F.when(F.col("ingested").isNotNull(), F.col("data_date"))).alias("ingested"),
        F.max(F.when(F.col("error_str").isNotNull(), F.col("data_date"))).alias("failed"))
    other = F.greatest(F.col("ingested"), F.coalesce(F.col("failed"), F.lit("1900-01-01").cast("date")))
    return agg.select("table_name",
                      F.when(F.col("staged").isNotNull(), F.col("staged")).otherwise(other).alias("resume_date"),
                      F.when(F.col("staged").isNotNull(), "staged").otherwise("ingested").alias("reason"))


def current_tables(ledger: DataFrame, status: DataFrame) -> DataFrame:
    """Per table: last ingestion time, latest ingested data date and files done."""
    d = ledger.withColumn("data_date", paths.ymd_date(F.col("original_name")))
    a = d.groupBy("table_name").agg(
        F.max("ingested").alias("last_ingested"),
        F.max(F.when(F.col("ingested").isNotNull(), F.col("data_date"))).alias("last_data_date"))
    done = status.groupBy("table_name").agg(
        F.count_distinct(F.when(F.col("status") == "done", F.col("original_name"))).alias("n_files_done"))
    return a.join(done, "table_name", "left").select(
        "table_name", "last_ingested", "last_data_date", F.coalesce("n_files_done", F.lit(0)).alias("n_files_done"))


def missing_days(dates: DataFrame, key: list[str], date_col: str = "date") -> DataFrame:
    """Days without a row between each key's first and last date."""
    f = dates.select(*key, date_col).distinct()
    span = f.groupBy(*key).agg(F.min(date_col).alias("_d0"), F.max(date_col).alias("_d1"))
    expected = span.select(*key, F.explode(F.sequence("_d0", "_d1", F.expr("INTERVAL 1 DAY"))).alias(date_col))
    return expected.join(f, [*key, date_col], "left_anti")
